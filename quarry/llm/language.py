"""Language identification with string kernels.

A text is the set of byte n-grams (n = 1, 2, 3) that occur in it at all. For each n, the kernel of
two texts is the number of shared n-grams over the geometric mean of their counts; the blended
spectrum kernel is the mean over n. One-versus-rest kernel ridge regression is fitted in the space
that a bounded set of landmark texts spans (Nystrom's approximation). Since the kernel is linear in
the presence vectors, the fitted regression folds into one matrix, and a batch of texts is scored
by one product with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from quarry.llm.training import collected, row_sums
from quarry.llm.words import pieces, text_bytes

#: Hash buckets of the n-grams of 1, 2 and 3 bytes.
SPECTRUM = (1 << 8, 1 << 12, 1 << 14)
LANDMARKS = 384
UNKNOWN = "und"
#: With fewer landmarks of a language, or fewer n-grams of 3 bytes in a text, familiarity is not judged.
LEAST_LANDMARKS = 20
LEAST_GRAMS = 20
ROWS = 256


@dataclass
class LanguageModel:
    """Known languages, and for each n-gram bucket its weight for each of them.

    ``usual`` has the share of each language's landmarks in which an n-gram of 3 bytes occurs.
    """

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    usual: np.ndarray


def presence(texts: pa.Array) -> np.ndarray:
    """Which n-gram buckets occur in each text, as rows of 0 and 1."""
    data, offsets = text_bytes(texts)
    upper = (data >= 0x41) & (data <= 0x5A)
    data = data.astype(np.uint32) + 32 * upper.astype(np.uint32)
    size = np.diff(offsets)
    owner = np.repeat(np.arange(len(size), dtype=np.int64) * sum(SPECTRUM), size)
    left = np.repeat(offsets[1:], size) - np.arange(len(data))
    found = np.zeros(len(size) * sum(SPECTRUM), np.uint8)
    gram, at = data, 0
    for n, buckets in enumerate(SPECTRUM, 1):
        if n > 1:
            gram = gram[:-1] << np.uint32(8) | data[n - 1:] if len(gram) else gram
        bucket = gram if n == 1 else (gram * np.uint32(2654435761)) >> np.uint32(33 - buckets.bit_length())
        whole = left[:len(gram)] >= n
        found[(owner[:len(gram)] + at + bucket)[whole]] = 1
        at += buckets
    return found.reshape(len(size), sum(SPECTRUM))


def spectra(found: np.ndarray) -> np.ndarray:
    """Presence rows scaled so that their inner products are the blended kernel."""
    out, at = found.astype(np.float32), 0
    for buckets in SPECTRUM:
        part = out[:, at:at + buckets]
        part /= np.sqrt(np.maximum(part.sum(1, keepdims=True), 1) * len(SPECTRUM))
        at += buckets
    return out


def fit_languages(sample: DataFrame, label: str = "lang", ridge: float = 1e-3, seed: int = 3) -> LanguageModel:
    """Learn the values of ``label`` from a bounded sample with ``text``.

    Texts without a letter and rows without a label teach nothing. An empty sample gives a model
    that knows no language and answers ``und``.
    """
    def encode(piece: pa.RecordBatch) -> dict:
        bits = [np.packbits(presence(piece.column("text").slice(i, ROWS)), axis=1) for i in range(0, piece.num_rows, ROWS)]
        return {"bits": pa.array([r.tobytes() for b in bits for r in b], pa.binary()), "label": piece.column(label)}

    got = collected(sample.where(sample[label].isNotNull()).select("text", label), encode, {"bits": pa.binary(), "label": pa.string()})
    labels = np.array(got["label"].to_pylist(), dtype=object)
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((sum(SPECTRUM), 0), np.float32), np.zeros(0, np.float32), np.zeros((SPECTRUM[2], 0), np.float32))
    packed = np.frombuffer(b"".join(got["bits"].to_pylist()), np.uint8).reshape(len(labels), -1)
    rng = np.random.default_rng(seed)
    each = max(1, LANDMARKS // len(languages))
    chosen = np.concatenate([rng.permutation(np.flatnonzero(labels == x))[:each] for x in languages])
    found = np.unpackbits(packed[chosen], axis=1)
    landmarks = spectra(found)
    of = [found[labels[chosen] == x, -SPECTRUM[2]:] for x in languages]
    usual = np.stack([x.mean(0) if len(x) >= LEAST_LANDMARKS else np.ones(SPECTRUM[2]) for x in of], 1).astype(np.float32)
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    inputs = np.concatenate([spectra(np.unpackbits(packed[i:i + ROWS], axis=1)) @ landmarks.T for i in range(0, len(labels), ROWS)]) @ root
    inputs = np.concatenate([inputs, np.ones((len(labels), 1))], 1)
    wanted = np.where(labels[:, None] == np.array(languages, dtype=object)[None], 1.0, -1.0)
    fit = np.linalg.solve(inputs.T @ inputs + ridge * len(labels) * np.diag([*[1.0] * (inputs.shape[1] - 1), 0.0]) + 1e-9 * np.eye(inputs.shape[1]), inputs.T @ wanted)
    return LanguageModel(languages, (landmarks.T @ (root @ fit[:-1])).astype(np.float32), fit[-1].astype(np.float32), usual)


def has_letter(texts: pa.Array) -> np.ndarray:
    """True for each text with a letter of any script."""
    data, offsets = text_bytes(texts)
    ascii_letter = row_sums((((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A)).astype(np.int64), offsets) > 0
    for i in np.flatnonzero(~ascii_letter):
        ascii_letter[i] = any(map(str.isalpha, texts[i].as_py() or ""))
    return ascii_letter


def predict(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The index of each text's most likely language (-1: none) and a score from 0 to 1."""
    if not len(texts) or not model.languages:
        return np.full(len(texts), -1), np.zeros(len(texts))
    margin = np.concatenate([spectra(presence(texts.slice(i, ROWS))) @ model.weights for i in range(0, len(texts), ROWS)]) + model.bias
    known = has_letter(texts)
    return np.where(known, margin.argmax(1), -1), np.where(known, np.clip((margin.max(1) + 1) / 2, 0, 1), 0.0).astype(np.float64)


def familiarity(model: LanguageModel, texts: pa.Array, language: np.ndarray) -> np.ndarray:
    """How usual the n-grams of each text are in the language given by its index, from 0 to 1.

    The score of ``predict`` only compares the known languages with each other; this gets low for
    texts in any other language. Numbers and addresses are left out, as they belong to no language.
    It is 1 where there is too little to judge by, and 0 without a language.
    """
    out = np.zeros(len(texts))
    for i in range(0, len(texts) if model.languages else 0, ROWS):
        plain = pc.replace_substring_regex(texts.slice(i, ROWS), r"\S*[0-9@]\S*", "")
        found = presence(plain)[:, -SPECTRUM[2]:].astype(np.float32)
        size, own = found.sum(1), language[i:i + ROWS]
        mean = (found @ model.usual)[np.arange(len(own)), own] / np.maximum(size, 1)
        out[i:i + ROWS] = np.where(own < 0, 0, np.where(size < LEAST_GRAMS, 1, mean))
    return out


def identify(docs: DataFrame, model: LanguageModel, names: tuple[str, ...] = ("lang_pred", "score")) -> DataFrame:
    """``docs`` with the language of each whole text and its score; a third name adds its familiarity.

    A text that is null or has no letter gets ``und`` and 0. Columns of these names are replaced;
    others pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(*names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.array([*shared.value.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for piece in pieces(batch):
                best, score = predict(shared.value, piece.column("text"))
                more = [pa.array(familiarity(shared.value, piece.column("text"), best), pa.float64())] if len(names) > 2 else []
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(known[best], pa.string()), pa.array(score, pa.float64()), *more],
                                                 names=[*piece.schema.names, *names])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(names[0], StringType()), *(StructField(name, DoubleType()) for name in names[1:])]))
