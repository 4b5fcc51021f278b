"""Whitening of embeddings along their leading principal components.

The components are found by Chebyshev-filtered subspace iteration. The covariance matrix is never formed:
each pass over the vectors multiplies it with a narrow block, as the centred data times the block and back.
Between passes the driver holds only such blocks. A Chebyshev polynomial of the covariance, built up by its
recurrence, is small on the unwanted part of the spectrum and grows fast above it, so that the block turns
towards the leading components. It ends when the residuals certify them.

Vectors are kept as whole numbers of 1/1024, so that sums over any number of them are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.llm.vectors import dimension, matrix

COMPONENTS = 8
#: Entries are taken in steps of one part in so many.
STEPS = 1024
#: Vectors with an entry of this many steps or more, about two million, take no part.
LARGEST = 1 << 31
#: Residuals of certified components, as a share of the largest eigenvalue.
TOLERANCE = 1e-13
#: Passes over the data after which the search gives up.
MOST_PASSES = 2000
#: One filter magnifies no direction more than this against the unwanted ones, or others would drown in its rounding errors.
GROWTH = 1e8
#: Each task sends one partial result to the driver, all of them together about this many bytes at most.
PARTIAL_BYTES = 64_000_000
SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def in_steps(rows: DataFrame, size: int, key: str, vector: str) -> DataFrame:
    """Usable vectors in whole steps, many to a row: ``ids`` (64 bits each) and ``steps`` (32 bits each)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries, at = matrix(batch.column(1), size)
            steps = np.floor(entries * STEPS)
            good = (np.abs(steps) < LARGEST).all(1)
            ids = batch.column(0).to_numpy()[at[good]]
            yield pa.RecordBatch.from_pydict({"ids": [ids.tobytes()], "steps": [steps[good].astype(np.int32).tobytes()]}, pa.schema([("ids", pa.binary()), ("steps", pa.binary())]))

    return rows.select(F.col(key).cast("long"), vector).mapInArrow(run, "ids binary, steps binary")


def total(blocks: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all blocks of vectors (one row each), or zeros of its shape."""
    zero = part(np.zeros((0, size), np.int32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = zero.copy()
        for batch in batches:
            for steps in batch.column("steps"):
                own += part(np.frombuffer(steps.as_buffer(), np.int32).reshape(-1, size))
        yield pa.RecordBatch.from_pydict({"own": [own.tobytes()]}, pa.schema([("own", pa.binary())]))

    few = blocks.select("steps").coalesce(max(1, PARTIAL_BYTES // max(zero.nbytes, 1)))
    return sum((np.frombuffer(x, zero.dtype).reshape(zero.shape) for x in few.mapInArrow(run, "own binary").toArrow()["own"].to_pylist()), zero)


def spectrum_floor(multiply: Callable[[np.ndarray], np.ndarray], size: int, rng: np.random.Generator, steps: int = 10) -> float:
    """About the smallest eigenvalue of a positive semidefinite matrix, from a few Lanczos steps."""
    basis, rows = [rng.normal(size=size)], []
    basis[0] /= np.linalg.norm(basis[0])
    for _ in range(min(steps, size)):
        image = multiply(basis[-1][:, None])[:, 0]
        known = np.array(basis)
        rows.append(np.pad(known @ image, (0, steps - len(basis))))
        rest = image - known.T @ (known @ image)
        rest -= known.T @ (known @ rest)
        left = np.linalg.norm(rest)
        if left <= 1e-10 * np.linalg.norm(image):
            left = 0.0
            break
        basis.append(rest / left)
    small = np.array(rows)[:, :len(rows)]
    values, vectors = np.linalg.eigh(small, UPLO="L")
    return max(0.0, float(values[0] - left * abs(vectors[-1, 0])))


def leading_eigenvectors(multiply: Callable[[np.ndarray], np.ndarray], size: int, count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a positive semidefinite matrix, falling, and their unit eigenvectors.

    ``multiply`` gives the matrix times a block of columns; nothing else is asked of the matrix.
    """
    rng, passes = np.random.default_rng(seed), 0
    low = spectrum_floor(multiply, size, rng)
    basis = np.linalg.qr(rng.normal(size=(size, min(size, 2 * count + 8))))[0]
    image = multiply(basis)
    while True:
        product = basis.T @ image
        values, turn = np.linalg.eigh((product + product.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residual = np.linalg.norm(image[:, :count] - basis[:, :count] * values[:count], axis=0).max()
        if residual <= TOLERANCE * values[0]:
            return values[:count], basis[:, :count]
        if passes > MOST_PASSES:
            raise ArithmeticError(f"components not certified after {passes} passes: residual {residual:.3g}, largest eigenvalue {values[0]:.3g}")
        # What lies between low and the block's smallest value is damped.
        low = min(low, max(values[-1], 0.0))
        middle, half = (values[-1] + low) / 2, max((values[-1] - low) / 2, 1e-6 * values[0])
        degree = max(1, int(np.log(GROWTH) / np.arccosh(max((values[0] - middle) / half, 1.01))))
        before, now = basis, (image - middle * basis) / half
        for _ in range(degree - 1):
            before, now = now, 2 * (multiply(now) - middle * now) / half - before
        basis = np.linalg.qr(now)[0]
        image = multiply(basis)
        passes += degree


def whiten(rows: DataFrame, components: int = COMPONENTS, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each vector's place along the leading components, scaled to unit variance: one row for each of them.

    ``explained`` is the component's share of all variance, ``deviation`` the exact squared distance from
    the mean, both times ``n``, in steps (null if it doesn't fit a long), and ``identity_error`` the largest
    entry by which the covariance of the result departs from the identity.

    Vectors that are null, hold null or non-finite entries or have an unusual length take no part. Components
    without variance are left out, so equal vectors, a single one or an empty table give no rows. Repeated
    rows count each. Other columns are ignored.
    """
    size = dimension(rows, vector)
    nothing = rows.sparkSession.createDataFrame([], SCHEMA)
    if not size:
        return nothing
    blocks = stored(in_steps(rows, size, key, vector), "vectors")
    sums = total(blocks, size, lambda x: np.append(x.sum(0, dtype=np.int64), len(x)))
    n, sums = int(sums[-1]), sums[:-1]
    offset = sums // max(n, 1)
    rest = (sums - offset * n) / max(n, 1)

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - offset) - rest

    variance = float(total(blocks, size, lambda x: np.square(centred(x)).sum(keepdims=True)).sum()) / max(n, 1)
    if not variance:
        return nothing

    def multiply(block: np.ndarray) -> np.ndarray:
        return total(blocks, size, lambda x: centred(x).T @ (centred(x) @ block)) / n

    values, axes = leading_eigenvectors(multiply, size, min(components, size))
    some = values > 1e-11 * variance
    values, axes = values[some], axes[:, some] / np.sqrt(values[some])

    def moments(x: np.ndarray) -> np.ndarray:
        white = centred(x) @ axes
        return np.vstack([white.T @ white, white.sum(0)]) / n

    both = total(blocks, size, moments)
    error = float(np.abs(both[:-1] - np.outer(both[-1], both[-1]) - np.eye(len(values))).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        many = len(values)
        for batch in batches:
            for ids, steps in zip(batch.column("ids"), batch.column("steps")):
                x = np.frombuffer(steps.as_buffer(), np.int32).reshape(-1, size)
                # Exact modulo 2**64, which is the true value wherever that fits.
                apart = np.square(x * np.int64(n) - sums).sum(1)
                fits = (np.square(centred(x) * n).sum(1) < 2.0**63 * (1 + 1e-9)) & (apart >= 0)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(np.frombuffer(ids.as_buffer(), np.int64), many)), pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(x) * many, n)), pa.array(np.repeat(apart, many), mask=np.repeat(~fits, many)), pa.array((centred(x) @ axes).ravel()),
                    pa.array(np.tile(values / variance, len(x))), pa.array(np.full(len(x) * many, error))], names=[c.split()[0] for c in SCHEMA.split(", ")])

    return blocks.mapInArrow(run, SCHEMA)
