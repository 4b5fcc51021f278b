"""Quality classifier: a factorisation machine over hashed words, text structure and metadata.

Each document is a sparse vector x: its hashed words, one bin for each structure statistic and one
for each metadata column. The score adds to a linear part the interaction of every pair of inputs,
<v_i, v_j> x_i x_j with short vectors v. Since the sum over pairs equals half of
(sum v x)^2 - sum (v x)^2, scoring takes time linear in the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from quarry.llm.training import by_row, calibrate, collected, counts_by_row, flat, logistic, row_sums
from quarry.llm.words import Words, pieces

WORD_BUCKETS = 1 << 16
FACTORS = 8
BINS = 16
STATISTICS = 10


@dataclass
class QualityModel:
    """Weights of a fitted machine; ``cuts`` has the bin limits of each statistic."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray
    cuts: np.ndarray
    slope: float = 1.0
    offset: float = 0.0


def structure(words: Words, texts: int) -> np.ndarray:
    """Statistics of each text: length, word length, and shares of kinds of characters and lines."""
    data, first = words.data, words.offsets
    size = np.maximum(np.diff(first), 1)
    lines = data == 0x0A

    def share(mask: np.ndarray) -> np.ndarray:
        return row_sums(mask.astype(np.float64), first) / size

    punctuation = np.isin(np.arange(256), list(b".,;:!?'\"()-"))
    letters = np.isin(np.arange(256) | 0x20, np.arange(0x61, 0x7B)) | (np.arange(256) >= 0x80)
    digits = np.isin(np.arange(256), list(b"0123456789"))
    blank = np.isin(np.arange(256), [0x20, *range(9, 14)])
    other = ~(punctuation | letters | digits | blank)
    n = np.maximum(words.counts, 1)
    pair = np.unique(words.owner.astype(np.uint64) << np.uint64(40) | words.hashes >> np.uint64(24))
    distinct = np.bincount((pair >> np.uint64(40)).astype(np.int64), minlength=texts)
    same = np.zeros(len(words.hashes))
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (words.owner[1:] == words.owner[:-1])
    length = (words.end - words.start).astype(np.float64)
    return np.stack([
        np.log1p(words.counts), row_sums(length, words.first) / n, distinct / n,
        row_sums(same, words.first) / n, share(other[data]), share(punctuation[data]), share(digits[data]),
        share(lines), row_sums((length > 20).astype(np.float64), words.first) / n,
        share((data >= 0x41) & (data <= 0x5A)),
    ], 1)


def _encode(piece: pa.RecordBatch, metadata: tuple[str, ...]) -> tuple:
    words = Words(piece.column("text"))
    first, bucket, count = counts_by_row(words, WORD_BUCKETS)
    value = np.log1p(count)
    norm = np.sqrt(row_sums(value * value, first))
    value = value / np.repeat(np.maximum(norm, 1e-6), np.diff(first)).astype(np.float32)
    stats = structure(words, piece.num_rows)
    columns = [piece.column(c).cast(pa.float64()).fill_null(-1).to_numpy(zero_copy_only=False) for c in metadata]
    return first, bucket, value, np.concatenate([stats, *[np.sign(c)[:, None] * np.log1p(np.abs(c))[:, None] for c in columns]], 1)


def _with_bins(first, bucket, value, stats, cuts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Append to each row one input for the bin of each statistic."""
    n, k = stats.shape
    bins = np.stack([np.searchsorted(cuts[j], stats[:, j], side="right") + WORD_BUCKETS + j * BINS for j in range(k)], 1)
    at = np.repeat(first[1:], k)
    return (first + np.arange(n + 1) * k, np.insert(bucket, at, bins.ravel().astype(np.int32)),
            np.insert(value, at, np.full(n * k, 1 / np.sqrt(k), np.float32)))


def margins(model: QualityModel, first: np.ndarray, inputs: np.ndarray, value: np.ndarray) -> np.ndarray:
    v = model.factors[inputs] * value[:, None]
    pairs = 0.5 * (row_sums(v, first) ** 2 - row_sums(v * v, first)).sum(1)
    return model.bias + row_sums(model.linear[inputs] * value, first) + pairs


def fit_quality(sample: DataFrame, label: str, metadata: tuple[str, ...] = (), epochs: int = 12, rate: float = 0.08,
                penalty: float = 2e-5, seed: int = 5) -> QualityModel:
    """Fit the machine on a bounded sample with ``text``, ``metadata`` and a 0/1 ``label``.

    A fifth of the sample is kept aside to calibrate the probabilities. Without rows of both
    labels, every score is the share of label 1 (0.5 without rows).
    """
    def encode(piece: pa.RecordBatch) -> dict:
        first, bucket, value, stats = _encode(piece, metadata)
        return {"bucket": by_row(bucket, first), "value": by_row(value, first), "stats": by_row(stats.ravel(), np.arange(piece.num_rows + 1) * stats.shape[1]),
                "label": piece.column(label).cast(pa.int32())}

    got = collected(sample.select("text", label, *metadata), encode, {"bucket": pa.binary(), "value": pa.binary(), "stats": pa.binary(), "label": pa.int32()})
    k = STATISTICS + len(metadata)
    size = WORD_BUCKETS + k * BINS
    rng = np.random.default_rng(seed)
    y = got["label"].to_numpy().astype(np.float64)
    model = QualityModel(0.0, np.zeros(size, np.float32), rng.normal(0, 0.02, (size, FACTORS)).astype(np.float32), np.zeros((k, BINS - 1)))
    if not len(y) or y.min() == y.max():
        share = (y.sum() + 1) / (len(y) + 2)
        model.factors[:] = 0
        model.bias = float(np.log(share / (1 - share)))
        return model
    bucket, first = flat(got["bucket"], np.int32)
    value, _ = flat(got["value"], np.float32)
    stats = flat(got["stats"], np.float64)[0].reshape(-1, k)
    model.cuts = np.quantile(stats, np.arange(1, BINS) / BINS, axis=0).T
    first, bucket, value = _with_bins(first, bucket, value, stats, model.cuts)
    order = rng.permutation(len(y))
    aside, train = order[: len(y) // 5], order[len(y) // 5:]
    model.bias = float(np.log(y[train].mean() / (1 - y[train].mean()))) if 0 < y[train].mean() < 1 else 0.0
    seen = [np.full(size, 1e-2, np.float32), np.full((size, FACTORS), 1e-2, np.float32)]
    for _ in range(max(epochs, 400 * 128 // len(train))):  # small samples need as many steps as large ones
        rng.shuffle(train)
        for a in range(0, len(train), 128):
            rows = train[a:a + 128]
            _step(model, seen, [bucket[first[r]:first[r + 1]] for r in rows], [value[first[r]:first[r + 1]] for r in rows], y[rows], rate, penalty)
    rows = aside if 0 < y[aside].sum() < len(aside) else order
    parts = np.concatenate([[0], np.cumsum(np.diff(first)[rows])])
    model.slope, model.offset = calibrate(margins(model, parts, np.concatenate([bucket[first[r]:first[r + 1]] for r in rows]),
                                                  np.concatenate([value[first[r]:first[r + 1]] for r in rows])), y[rows])
    return model


def _step(model: QualityModel, seen: list[np.ndarray], inputs: list, values: list, y: np.ndarray, rate: float, penalty: float) -> None:
    """One AdaGrad step on a few rows."""
    first = np.concatenate([[0], np.cumsum([len(x) for x in inputs])])
    x, value = np.concatenate(inputs), np.concatenate(values)
    v = model.factors[x]
    total = row_sums(v * value[:, None], first)
    error = ((logistic(margins(model, first, x, value)) - y) / len(y)).astype(np.float32)
    row = np.repeat(np.arange(len(y)), np.diff(first))
    part = error[row] * value
    touched, at = np.unique(x, return_inverse=True)
    slope = part[:, None] * (total[row] - v * value[:, None])
    for weights, past, g in (
        (model.linear, seen[0], np.bincount(at, part, len(touched))),
        (model.factors, seen[1], np.stack([np.bincount(at, slope[:, f], len(touched)) for f in range(FACTORS)], 1)),
    ):
        g = (g + penalty * weights[touched]).astype(np.float32)
        past[touched] += (g * len(y)) ** 2
        weights[touched] -= rate * g * len(y) / np.sqrt(past[touched])
    model.bias -= rate * float(error.sum())


def score_quality(docs: DataFrame, model: QualityModel, metadata: tuple[str, ...] = (), name: str = "score") -> DataFrame:
    """``docs`` with a probability of good quality from each whole text, in the column ``name``.

    Null and empty texts are scored too, from their structure and metadata alone. A column of
    that name is replaced; other columns pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            for piece in pieces(batch):
                first, bucket, value, stats = _encode(piece, metadata)
                margin = margins(m, *_with_bins(first, bucket, value, stats, m.cuts))
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(logistic(m.slope * margin + m.offset), pa.float64())],
                                                 names=[*piece.schema.names, name])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(name, DoubleType())]))
