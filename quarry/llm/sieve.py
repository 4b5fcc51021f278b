"""A sieve of fixed size that lets through rows whose id may be wanted, before a join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the sieve: 4 MB, however many ids it holds. With more ids it lets more through.
BITS = 1 << 25


class Sieve:
    """Lets through every id in a column of ``ids`` and few others."""

    def __init__(self, ids: DataFrame, column: str):
        # The bits are set by an aggregation, so the driver gets at most BITS / 32 numbers.
        words = (ids.select(self.place(column).alias("_bit")).groupBy(F.shiftright("_bit", 5).cast("int").alias("word"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, cast(_bit % 32 as int))")).alias("bits")).toArrow())
        table = np.zeros(BITS // 32, np.uint32)
        table[words["word"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)
        self.bits = ids.sparkSession.sparkContext.broadcast(table)

    @staticmethod
    def place(column: str) -> Column:
        """Where the sieve looks for an id. Tasks get this column last."""
        return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(BITS))

    def sift(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """The rows whose id may be wanted, without the last column, their ``place``."""
        at = batch.column(batch.num_columns - 1).to_numpy()
        wanted = self.bits.value[at >> 5] >> (at & 31).astype(np.uint32) & 1 == 1
        return batch.select(batch.schema.names[:-1]).filter(pa.array(wanted))


def sifted(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """``rows`` without most of those whose ``column`` isn't in ``ids``."""
    sieve = Sieve(ids, column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(sieve.sift, batches)

    return rows.select("*", sieve.place(column).alias("_place")).mapInArrow(run, rows.schema)
