"""What the text classifiers share: folds, bounded samples of labelled rows, sparse rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import Words, packed, pieces

#: Classifiers learn from at most this many labelled documents, picked by a hash of their id.
SAMPLE_ROWS = 8000


def fold_of(doc_id: Column, folds: int) -> Column:
    """A document's fold: the crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int = SAMPLE_ROWS,
                    keep: Column | None = None) -> DataFrame:
    """The documents of at most ``limit`` labelled rows, with the column ``label``.

    Rows are taken in the order of a hash of their id, so that the choice is even and repeatable.
    ``keep`` restricts the label rows, for instance to the training folds. Null labels are left
    out; of repeated label rows the largest label counts.
    """
    rows = labels.where(F.col(label).isNotNull())
    if keep is not None:
        rows = rows.where(keep)
    chosen = (rows.groupBy("doc_id").agg(F.max(label).alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return docs.join(F.broadcast(chosen), "doc_id").withColumn(label, F.col("_label")).drop("_label")


def collected(rows: DataFrame, encode: Callable[[pa.RecordBatch], dict], columns: dict[str, pa.DataType]) -> pa.Table:
    """Encode a bounded sample inside Spark tasks and bring the small result to the driver."""
    schema = pa.schema(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                yield pa.RecordBatch.from_pydict(encode(piece), schema)

    kinds = {pa.binary(): "binary", pa.int32(): "int", pa.int64(): "long", pa.string(): "string", pa.float64(): "double"}
    return rows.mapInArrow(run, ", ".join(f"`{k}` {kinds[v]}" for k, v in columns.items())).toArrow()


def by_row(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """Cut ``values`` at the bounds ``first`` and pack each part."""
    return packed([values[a:b] for a, b in zip(first, first[1:])])


def flat(column: pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Packed rows as one array and its row bounds."""
    rows = [np.frombuffer(x, dtype) for x in column.to_pylist()]
    first = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int64)
    return (np.concatenate(rows) if rows else np.empty(0, dtype)), first


def counts_by_row(words: Words, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's distinct hashed words and how often they occur: bounds, buckets, counts."""
    key = words.owner.astype(np.int64) * buckets + (words.hashes & np.uint64(buckets - 1)).astype(np.int64)
    key, count = np.unique(key, return_counts=True)
    first = np.searchsorted(key, np.arange(len(words.counts) + 1) * buckets)
    return first, (key % buckets).astype(np.int32), count.astype(np.float32)


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (one or two dimensions) between consecutive bounds; 0 for empty rows."""
    out = np.zeros((len(first) - 1, *values.shape[1:]), values.dtype)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        out[full] = np.add.reduceat(values, first[full], axis=0)
    return out


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def calibrate(margin: np.ndarray, label: np.ndarray, steps: int = 100) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (Platt's method, by Newton steps).

    The smoothed targets keep both values finite when the classes are separable.
    """
    if not len(label) or label.min() == label.max():
        return 1.0, 0.0
    n1, n0 = label.sum(), (1 - label).sum()
    target = np.where(label == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    middle, width = float(margin.mean()), float(margin.std()) or 1.0
    x = np.stack([(margin - middle) / width, np.ones_like(margin)], 1).astype(np.float64)

    def loss(fit: np.ndarray) -> float:
        z = x @ fit
        return float((np.logaddexp(0, z) - target * z).sum())

    fit = np.array([1.0, 0.0])
    for _ in range(steps):
        p = logistic(x @ fit)
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2), x.T @ (p - target))
        while loss(fit - step) > loss(fit) and np.abs(step).max() > 1e-9:
            step /= 2
        fit = fit - step
        if np.abs(step).max() < 1e-7:
            break
    return float(fit[0] / width), float(fit[1] - fit[0] * middle / width)
