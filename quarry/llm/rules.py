"""Quality rules: counts that any text must satisfy, then a calibrated linear classifier.

The base rules look at length and repetition. What passes them is judged by logistic regression
over hashed words and hashed character n-grams, trained on labelled rows and calibrated to
probabilities, which are compared with a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from quarry.llm.training import by_row, calibrate, collected, flat, logistic, row_sums
from quarry.llm.words import Words, mix, pieces, windows

WORD_BUCKETS = 1 << 17
GRAM_BUCKETS = 1 << 16
#: Bytes in a character n-gram.
GRAMS = (2, 4)
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Texts with fewer words fail, as do those with a larger share of words in repeated windows.
LEAST_WORDS = 50
MOST_REPEATED = 0.5
#: Texts are kept from this probability of good quality on.
LEAST_QUALITY = 0.3
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_LINES = np.arange(256) == 0x0A


def base_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """The counts that the base rules read, for each text. A null text counts as empty.

    ``n_dup_lines`` counts lines with a word that equal an earlier line of the text;
    ``n_repeat_words`` the words inside windows of three words that occur twice or more in it.
    """
    code_points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    filled = np.zeros(len(words.data) + 1, np.int64)
    filled[words.start + 1] = 1
    filled = np.cumsum(filled)
    lines = Words(texts, _LINES)
    own = lines.owner
    real = filled[lines.end] > filled[lines.start]
    real |= np.isin(lines.start, words.start)
    own, line = own[real], lines.hashes[real]
    distinct = np.unique(line ^ mix(own.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
    start, window = windows(words.hashes, words.first, 3)
    key = window ^ mix(words.owner[start].astype(np.uint64) + np.uint64(1))
    _, at, often = np.unique(key, return_inverse=True, return_counts=True)
    again = start[often[at] > 1]
    step = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(step, again, 1)
    np.add.at(step, again + 3, -1)
    n = len(words.counts)
    return {
        "n_words": words.counts.astype(np.int64),
        "word_chars": row_sums(code_points[words.end] - code_points[words.start], words.first),
        "n_symbols": row_sums(SYMBOLS[words.data].astype(np.int64), words.offsets),
        "n_dup_lines": np.bincount(own, minlength=n) - np.bincount(own[distinct], minlength=n),
        "n_repeat_words": row_sums((np.cumsum(step)[:-1] > 0).astype(np.int64), words.first),
    }


def fails_base(counts: dict[str, np.ndarray]) -> np.ndarray:
    return (counts["n_words"] < LEAST_WORDS) | (counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"])


@dataclass
class RulesModel:
    """A weight for each bucket of words and n-grams, and the calibration of their sum."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0


def _inputs(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets and row bounds of the words, then of the n-grams of each length."""
    yield (words.hashes & np.uint64(WORD_BUCKETS - 1)).astype(np.int32), words.first
    data = words.data.astype(np.uint32)
    size = np.diff(words.offsets)
    for k, n in enumerate(GRAMS):
        gram = np.zeros(max(len(data) - n + 1, 0), np.uint32)
        for i in range(n):
            gram = gram << np.uint32(8) | data[i:i + len(gram)]
        count = np.maximum(size - n + 1, 0)
        bucket = ((gram * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int32) + WORD_BUCKETS + k * GRAM_BUCKETS
        inside = np.repeat(words.offsets[1:], size)[:len(gram)] - np.arange(len(gram)) >= n
        yield bucket[inside], np.concatenate([[0], np.cumsum(count)])


def _means(weights: np.ndarray, words: Words) -> np.ndarray:
    """For each text, the sum over kinds of input of its mean weight."""
    return sum(row_sums(weights[x], first) / np.maximum(np.diff(first), 1) for x, first in _inputs(words))


def fit_rules(sample: DataFrame, label: str, epochs: int = 10, rate: float = 1.0, seed: int = 9) -> RulesModel:
    """Fit and calibrate on a bounded sample with ``text`` and a 0/1 ``label``.

    Without rows of both labels, every text gets the share of label 1 (0.5 without rows).
    """
    def encode(piece: pa.RecordBatch) -> dict:
        words = Words(piece.column("text"))
        parts = [(x, first) for x, first in _inputs(words)]
        rows, shares = [], []
        for i in range(piece.num_rows):
            each = [np.unique(x[first[i]:first[i + 1]], return_counts=True) for x, first in parts]
            rows.append(np.concatenate([u for u, _ in each]).astype(np.int32).tobytes())
            shares.append(np.concatenate([c / max(c.sum(), 1) for _, c in each]).astype(np.float32).tobytes())
        return {"input": pa.array(rows, pa.binary()), "share": pa.array(shares, pa.binary()), "label": piece.column(label).cast(pa.int32())}

    got = collected(sample.select("text", label), encode, {"input": pa.binary(), "share": pa.binary(), "label": pa.int32()})
    y = got["label"].to_numpy().astype(np.float64)
    part = (y.sum() + 1) / (len(y) + 2)
    model = RulesModel(np.zeros(WORD_BUCKETS + len(GRAMS) * GRAM_BUCKETS, np.float32), float(np.log(part / (1 - part))))
    if not len(y) or y.min() == y.max():
        return model
    inputs, first = flat(got["input"], np.int32)
    share, _ = flat(got["share"], np.float32)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(y))
    aside, train = order[: len(y) // 5], order[len(y) // 5:]
    past = np.full_like(model.weights, 1e-8)

    def margins(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        x = np.concatenate([inputs[first[r]:first[r + 1]] for r in rows])
        s = np.concatenate([share[first[r]:first[r + 1]] for r in rows])
        bounds = np.concatenate([[0], np.cumsum(np.diff(first)[rows])])
        return x, s, bounds, row_sums(model.weights[x] * s, bounds) + model.bias

    for _ in range(max(epochs, 400 * 64 // len(train))):
        rng.shuffle(train)
        for a in range(0, len(train), 64):
            rows = train[a:a + 64]
            x, s, bounds, margin = margins(rows)
            error = logistic(margin) - y[rows]
            touched, at = np.unique(x, return_inverse=True)
            g = np.bincount(at, s * np.repeat(error, np.diff(bounds)), len(touched)).astype(np.float32)
            past[touched] += g * g
            model.weights[touched] -= rate * g / np.sqrt(past[touched])
            model.bias -= 0.01 * float(error.mean())
    rows = aside if 0 < y[aside].sum() < len(aside) else order
    model.slope, model.offset = calibrate(margins(rows)[3], y[rows])
    return model


def apply_rules(docs: DataFrame, model: RulesModel, least_quality: float = LEAST_QUALITY) -> DataFrame:
    """``docs`` with the base counts, ``base_failed``, ``quality`` and the verdict ``kept``.

    Null and empty texts have no words, so they fail the base rules. Columns of these names are
    replaced; others pass through.
    """
    names = [*COUNTS, "base_failed", "quality", "kept"]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(*names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            for piece in pieces(batch):
                words = Words(piece.column("text"))
                counts = base_counts(piece.column("text"), words)
                quality = logistic(m.slope * (_means(m.weights, words) + m.bias) + m.offset).astype(np.float64)
                failed = fails_base(counts)
                yield pa.RecordBatch.from_arrays([*piece.columns, *map(pa.array, counts.values()), pa.array(failed), pa.array(quality), pa.array(~failed & (quality >= least_quality))],
                                                 names=[*piece.schema.names, *names])

    kinds = [*[LongType()] * len(COUNTS), BooleanType(), DoubleType(), BooleanType()]
    return docs.mapInArrow(run, StructType([*docs.schema.fields, *map(StructField, names, kinds)]))
