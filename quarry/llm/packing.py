"""Packing token runs into sequences of a fixed length.

Only the histogram of run lengths matters for how to pack. Its configuration linear program asks how
often to use each pattern, a multiset of lengths that fits a sequence, so that all runs are covered by
the fewest sequences. It is solved by multiplicative weights: the weight of a length falls as it gets
covered, and a knapsack program finds the pattern worth most at the current weights. Pattern counts are
rounded down; the runs left over, a few for each pattern, are packed best fit first. The
plan is a small table from which every run computes its own sequence and place.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.storage import stored

CAPACITY = 2048
#: Share of the scarcest length in a pattern that one step covers, and how fast weights fall.
STEP, FALL = 0.5, 0.5
#: Patterns taken from one knapsack program: the best ones for so many of the longest open lengths.
PATTERNS = 32


def token_runs(encoded: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Cut documents (doc_id, ids) into runs of at most ``capacity`` ids; only the first may be shorter.

    Returns doc_id, piece, start, length and ids. A document without ids has no run.
    """
    n = (F.octet_length("ids") / 4).cast("long")
    count = F.ceil(n / capacity).cast("int")
    rows = encoded.select("doc_id", "ids", n.alias("_n"), count.alias("_count")).where("_count > 0")
    rows = rows.withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("_count") - 1)))
    lead = F.col("_n") - (F.col("_count") - 1) * capacity
    start = F.when(F.col("piece") == 0, 0).otherwise(lead + (F.col("piece") - 1) * capacity).cast("long")
    rows = rows.withColumn("start", start).withColumn("length", F.when(F.col("piece") == 0, lead).otherwise(capacity).cast("long"))
    return rows.select("doc_id", "piece", "start", "length", F.substring("ids", F.col("start").cast("int") * 4 + 1, F.col("length").cast("int") * 4).alias("ids"))


def _knapsack(value: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The most value that fits each room, and the length to place first (-1: leave one token free)."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if k := fits[room]:
            worth = best[room - lengths[:k]] + value[:k]
            at = int(worth.argmax())
            if worth[at] > best[room]:
                best[room], choice[room] = worth[at], at
    return best, choice


def _pattern(first: int, choice: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """How often each length stands in the best pattern that has the length number ``first``."""
    uses, room = np.zeros(len(lengths), np.int64), capacity - lengths[first]
    uses[first] = 1
    while room > 0:
        if choice[room] >= 0:
            uses[choice[room]] += 1
            room -= lengths[choice[room]]
        else:
            room -= 1
    return uses


def pack_histogram(lengths: np.ndarray, counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """Patterns with how many sequences use each; together they hold exactly the given runs.

    ``lengths`` are distinct, ascending and between 1 and ``capacity``.
    """
    lengths, counts = np.asarray(lengths, np.int64), np.asarray(counts, np.int64)
    weight, open_ = np.ones(len(lengths)), np.ones(len(lengths))
    amount: dict[bytes, float] = {}
    while (open_ > 0).any():
        _, choice = _knapsack(np.where(open_ > 0, weight * lengths, 0), lengths, capacity)
        for i, first in enumerate(np.flatnonzero(open_ > 0)[::-1][:PATTERNS]):
            uses = _pattern(first, choice, lengths, capacity)
            used = uses > 0
            if (uses > counts).any() or (open_[used] <= 0).any():
                if i == 0:  # lengths with fewer runs than one pattern needs are left for the last step
                    open_[uses > counts] = 0
                continue
            part = uses / counts
            step = min(float((open_[used] / part[used]).min()), max(STEP * float((1 / part[used]).min()), 1.0))
            amount[uses.tobytes()] = amount.get(uses.tobytes(), 0) + step
            open_ = open_ - part * step
            open_[open_ < 1e-9] = 0
            weight *= np.exp(-FALL * part * step)
    plan, left = [], counts.copy()
    for key, x in sorted(amount.items(), key=lambda item: -item[1]):
        uses = np.frombuffer(key, np.int64)
        times = min(int(x + 1e-6), int((left[uses > 0] // uses[uses > 0]).min()))
        if times:
            left -= times * uses
            plan.append((times, {int(lengths[i]): int(uses[i]) for i in np.flatnonzero(uses)}))
    rooms: list[tuple[int, int]] = []  # free space and number of each open sequence, ascending
    loads: list[dict[int, int]] = []
    for i in np.flatnonzero(left)[::-1]:
        size = int(lengths[i])
        for _ in range(int(left[i])):
            at = bisect_left(rooms, (size, -1))
            room, number = rooms.pop(at) if at < len(rooms) else (capacity, len(loads))
            if number == len(loads):
                loads.append({})
            loads[number][size] = loads[number].get(size, 0) + 1
            if room > size:
                insort(rooms, (room - size, number))
    return plan + [(1, load) for load in loads]


def pack_runs(runs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``runs`` with ``sequence_id`` and ``offset``, so that each sequence is filled without gaps.

    ``runs`` has a column ``length`` from 1 to ``capacity``; its other columns are kept, and columns
    named like the new ones are replaced.
    """
    runs = runs.drop("sequence_id", "offset", "_part", "_own")
    schema = runs.withColumn("_part", F.lit(0)).withColumn("_own", F.lit(0).cast("long")).schema

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the runs of each length within the partition."""
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            length = batch.column("length").to_numpy()
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            own = np.empty(len(length), np.int64)
            own[order] = np.arange(len(length)) - np.searchsorted(ranked, ranked) + seen[ranked]
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(length), part, np.int32)), pa.array(own)], names=[*batch.schema.names, "_part", "_own"])

    numbered = stored(runs.mapInArrow(number, schema), "runs")
    counts = numbered.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    base = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    histogram = counts.groupBy("length").agg(F.sum("_n").alias("n")).orderBy("length").toPandas()  # at most `capacity` rows
    slots, sequence, taken = [], 0, {}
    for times, load in pack_histogram(histogram["length"].to_numpy(), histogram["n"].to_numpy(), capacity) if len(histogram) else []:
        offset = 0
        for length, uses in load.items():
            slots.append((length, taken.get(length, 0), sequence, uses, offset))
            taken[length] = taken.get(length, 0) + uses * times
            offset += length * uses
        sequence += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 5)
    shared = runs.sparkSession.sparkContext.broadcast(table)
    names = runs.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find each run's pattern by its length and number, and from there its sequence and offset."""
        slot = shared.value
        key = slot[:, 0] << 48 | slot[:, 1]
        for batch in batches:
            length, at = batch.column("length").to_numpy(), batch.column("_own").to_numpy()
            own = slot[np.searchsorted(key, length << 48 | at, side="right") - 1]
            rank = at - own[:, 1]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(own[:, 2] + rank // np.maximum(own[:, 3], 1)), pa.array(own[:, 4] + rank % np.maximum(own[:, 3], 1) * length)],
                                             names=[*names, "sequence_id", "offset"])

    final = runs.withColumn("sequence_id", F.lit(0).cast("long")).withColumn("offset", F.lit(0).cast("long")).schema
    return (numbered.join(base, ["length", "_part"]).withColumn("_own", F.col("_own") + F.col("_before"))
            .select(*names, "_own").mapInArrow(place, final))
