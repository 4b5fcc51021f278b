"""Toxicity: a convolutional text classifier with a threshold for each language.

Words are hashed to short embeddings; a word's embedding is the sum of those of the whole word and
of its beginnings, so that unseen forms of a known stem are understood. Filters of widths 1, 2 and 3 slide over them, each keeps its
largest response in the text, and a linear layer turns these into a margin. The network is trained
in numpy: since only the largest response of a filter passes a gradient back, a step touches few
words. Margins become probabilities by a calibration for each language, which is told from the text
alone, so that one threshold serves all languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from quarry.llm.language import LanguageModel, predict
from quarry.llm.training import by_row, calibrate, collected, flat, logistic
from quarry.llm.words import PUNCTUATION, Words, mix, pieces

BUCKETS = 1 << 18
#: Bytes of the beginnings that are hashed besides the whole word.
STEMS = (4, 6)
EMBEDDING = 8
#: The number of filters, the least share and the epochs did best on three folds of the training rows.
FILTERS = 16
WIDTHS = (1, 2, 3)
#: Buckets that occur in a smaller share of the training texts, or in under three, stay at zero.
LEAST_SHARE = 1 / 100
#: Languages with fewer labelled texts of either kind share the common calibration.
LEAST_LABELS = 20


@dataclass
class ToxicityModel:
    embedding: np.ndarray
    filters: dict[int, np.ndarray]
    shift: dict[int, np.ndarray]
    output: np.ndarray
    bias: float
    language: LanguageModel
    #: Slope and offset for each language index; -1 has the common ones.
    scale: dict[int, tuple[float, float]] = field(default_factory=lambda: {-1: (1.0, 0.0)})


def _buckets(words: Words) -> np.ndarray:
    """For each word the buckets of the whole word and of its beginnings."""
    stems = [words.span_hashes(words.start, np.minimum(words.start + n, words.end)) + np.uint64(n) for n in STEMS]
    return (np.stack([words.hashes, *map(mix, stems)], 1) & np.uint64(BUCKETS - 1)).astype(np.int32)


def _pooled(model: ToxicityModel, inputs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Largest response of every filter in every text; texts shorter than a filter give 0."""
    texts, out, at = len(first) - 1, [], 0
    table = model.embedding[inputs].sum(1) @ np.concatenate([model.filters[w][s] for w in WIDTHS for s in range(w)], 1)
    for width in WIDTHS:
        response = np.full((len(inputs) + 1, FILTERS), 0, np.float32)
        valid = max(len(inputs) - width + 1, 0)
        for slot in range(width):
            response[:valid] += table[slot:slot + valid, at:at + FILTERS]
            at += FILTERS
        response[:valid] += model.shift[width]
        for back in range(1, width):  # windows that would run into the next text
            ends = first[1:] - back
            response[ends[(ends >= 0) & (ends >= first[:-1])]] = 0
        pool = np.zeros((texts, FILTERS), np.float32)
        full = np.flatnonzero(np.diff(first))
        if len(full):
            pool[full] = np.maximum.reduceat(response[:-1], first[full], axis=0)
        out.append(np.maximum(pool, 0))
    return np.concatenate(out, 1)


def fit_toxicity(sample: DataFrame, label: str, language: LanguageModel, epochs: int = 24, rate: float = 0.05, seed: int = 11) -> ToxicityModel:
    """Train on a bounded sample with ``text`` and a 0/1 ``label``; a quarter of it calibrates.

    Without rows of both labels, every score is the share of label 1 (0.5 without rows).
    """
    def encode(piece: pa.RecordBatch) -> dict:
        words = Words(piece.column("text"), PUNCTUATION, lower=True)
        return {"words": by_row(_buckets(words), words.first), "language": predict(language, piece.column("text"))[0].astype(np.int32),
                "label": piece.column(label).cast(pa.int32())}

    got = collected(sample.select("text", label), encode, {"words": pa.binary(), "language": pa.int32(), "label": pa.int32()})
    y, spoken = got["label"].to_numpy().astype(np.float64), got["language"].to_numpy()
    inputs, first = flat(got["words"], np.int32)
    inputs, first = inputs.reshape(-1, 1 + len(STEMS)), first // (1 + len(STEMS))
    rng = np.random.default_rng(seed)
    new = lambda *size: rng.normal(0, 0.3, size).astype(np.float32)
    model = ToxicityModel(np.zeros((BUCKETS, EMBEDDING), np.float32), {w: new(w, EMBEDDING, FILTERS) for w in WIDTHS},
                          {w: np.zeros(FILTERS, np.float32) for w in WIDTHS}, new(len(WIDTHS) * FILTERS), 0.0, language)
    share = (y.sum() + 1) / (len(y) + 2)
    model.bias = float(np.log(share / (1 - share)))
    if not len(y) or y.min() == y.max():
        return model
    texts = np.zeros(BUCKETS, np.int64)
    for a, b in zip(first, first[1:]):
        texts[np.unique(inputs[a:b])] += 1
    frequent = texts >= max(3, LEAST_SHARE * len(y))
    model.embedding[frequent] = new(int(frequent.sum()), EMBEDDING)
    order = rng.permutation(len(y))
    aside, train = order[: len(y) // 4], order[len(y) // 4:]
    seen = {"e": np.full((BUCKETS, EMBEDDING), 1e-3, np.float32), "o": np.full_like(model.output, 1e-3),
            **{w: np.full_like(model.filters[w], 1e-3) for w in WIDTHS}, **{-w: np.full_like(model.shift[w], 1e-3) for w in WIDTHS}}
    for _ in range(max(epochs, 300 * 32 // len(train))):
        rng.shuffle(train)
        for a in range(0, len(train), 32):
            _step(model, seen, frequent, [inputs[first[r]:first[r + 1]] for r in train[a:a + 32]], y[train[a:a + 32]], rate)
    rows = aside if 0 < y[aside].sum() < len(aside) else order
    margin = np.array([(_pooled(model, inputs[first[r]:first[r + 1]], np.array([0, first[r + 1] - first[r]])) @ model.output)[0] for r in rows]) + model.bias
    model.scale[-1] = calibrate(margin, y[rows])
    for k in range(len(language.languages)):
        own = spoken[rows] == k
        if min(y[rows][own].sum(), (1 - y[rows][own]).sum()) >= LEAST_LABELS:
            model.scale[k] = calibrate(margin[own], y[rows][own])
    return model


def _step(model: ToxicityModel, seen: dict, frequent: np.ndarray, texts: list[np.ndarray], y: np.ndarray, rate: float) -> None:
    """One AdaGrad step on a few texts; only the strongest window of each filter has a gradient."""
    best: dict[int, np.ndarray] = {}
    pooled = np.zeros((len(texts), len(WIDTHS) * FILTERS), np.float32)
    embedded = [model.embedding[x].sum(1) for x in texts]
    for j, width in enumerate(WIDTHS):
        best[width] = np.zeros((len(texts), FILTERS, width, 1 + len(STEMS)), np.int32)
        for i, x in enumerate(texts):
            if len(x) >= width:
                valid = len(x) - width + 1
                response = sum(embedded[i][s:s + valid] @ model.filters[width][s] for s in range(width)) + model.shift[width]
                at = response.argmax(0)
                best[width][i] = x[at[:, None] + np.arange(width)]
                pooled[i, j * FILTERS:(j + 1) * FILTERS] = np.maximum(response[at, np.arange(FILTERS)], 0)
    error = ((logistic(pooled @ model.output + model.bias) - y) / len(y)).astype(np.float32)

    def move(weights: np.ndarray, past: np.ndarray, g: np.ndarray) -> None:
        past += g * g
        weights -= rate * g / np.sqrt(past)

    back = error[:, None] * model.output * (pooled > 0)
    where, change = [], []
    for j, width in enumerate(WIDTHS):
        g = back[:, j * FILTERS:(j + 1) * FILTERS]
        vectors = model.embedding[best[width]].sum(3)
        for s in range(width):
            where.append(best[width][:, :, s].ravel())
            change.append(np.repeat((g[:, :, None] * model.filters[width][s].T[None]).reshape(-1, EMBEDDING), 1 + len(STEMS), 0))
        move(model.filters[width], seen[width], np.einsum("if,ifse->sef", g, vectors))
        move(model.shift[width], seen[-width], g.sum(0))
    touched, at = np.unique(np.concatenate(where), return_inverse=True)
    change = np.concatenate(change)
    g = np.stack([np.bincount(at, change[:, e], len(touched)) for e in range(EMBEDDING)], 1).astype(np.float32)
    keep = frequent[touched]
    touched, g = touched[keep], g[keep]
    seen["e"][touched] += g * g
    model.embedding[touched] -= rate * g / np.sqrt(seen["e"][touched])
    move(model.output, seen["o"], pooled.T @ error)
    model.bias -= rate * float(error.sum())


def score_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """``docs`` with a probability of toxic content from each whole text, in the column ``name``.

    Null and empty texts have no words and get the score of the linear layer alone. A column of
    that name is replaced; others pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        scale = np.array([m.scale.get(k, m.scale[-1]) for k in [*range(len(m.language.languages)), -1]])
        for batch in batches:
            for piece in pieces(batch):
                words = Words(piece.column("text"), PUNCTUATION, lower=True)
                margin = _pooled(m, _buckets(words), words.first) @ m.output + m.bias
                own = scale[predict(m.language, piece.column("text"))[0]]
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(logistic(own[:, 0] * margin + own[:, 1]), pa.float64())],
                                                 names=[*piece.schema.names, name])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(name, DoubleType())]))
