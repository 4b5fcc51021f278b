"""Embedding columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dimension(rows: DataFrame, vector: str) -> int:
    """The length that most vectors have, the smaller one if two are as frequent; 0 without vectors."""
    sizes = rows.where(F.col(vector).isNotNull()).groupBy(F.size(vector).alias("size")).count()
    most = sizes.orderBy(F.desc("count"), "size").first()
    return most["size"] if most else 0


def matrix(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors of a list column in double precision, and the rows where they stand.

    Vectors that are null, have another length than ``size`` or hold null or non-finite entries are left out.
    """
    length = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False)
    fits = np.flatnonzero(length == size)
    entries = column.take(pa.array(fits)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(fits), size)
    finite = np.isfinite(entries).all(1)
    return entries[finite], fits[finite]
