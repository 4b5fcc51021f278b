"""Building blocks shared by the operators: skew-safe pairing, global numbering, scalars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.session import checkpoint_dir

# Members of a group that one task pairs with one another.
GROUP_ROWS = 2000
# Rows of one key that one task joins.
KEY_ROWS = 100_000
# Deletes the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scalar_row(df: DataFrame) -> Row:
    """The single row of a global aggregate (one row by construction)."""
    rows = df.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one row, got {len(rows)}")
    return rows[0]


def parts_by_key(df: DataFrame, key: str, rows: int) -> DataFrame:
    """For each value of ``key``, over how many tasks its rows are spread: one for each ``rows`` rows."""
    return df.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / rows).cast("int").alias("_parts"))


def pairs_within_groups(df: DataFrame, group: str, member: str, left_cols=(), right_cols=(),
                        rows: int = GROUP_ROWS) -> DataFrame:
    """All pairs (a, b) of rows sharing ``group`` with ``a.member < b.member``.

    Output columns: ``group``, ``<member>1``, ``<member>2`` plus ``left_cols``/``right_cols``
    suffixed ``1``/``2``. Every group is divided into blocks of about ``rows`` members by a hash
    of the member, and each left block meets each right block in a task of its own, so a task's
    work does not grow with the group.
    """
    block = F.pmod(F.xxhash64(F.col(member)), F.col("_parts")).cast("int")
    tagged = df.join(parts_by_key(df, group, rows), group).withColumn("_block", block)
    every = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    left = tagged.select(F.col(group), F.col("_block").alias("_a"), every.alias("_b"),
                         F.col(member).alias(f"{member}1"), *[F.col(c).alias(f"{c}1") for c in left_cols])
    right = tagged.select(F.col(group), every.alias("_a"), F.col("_block").alias("_b"),
                          F.col(member).alias(f"{member}2"), *[F.col(c).alias(f"{c}2") for c in right_cols])
    return (
        left.join(right, [group, "_a", "_b"])
        .where(F.col(f"{member}1") < F.col(f"{member}2"))
        .drop("_a", "_b")
    )


def salt_many(many: DataFrame, key: str, spread: str, parts: DataFrame) -> DataFrame:
    """The heavy side of a join, each key's rows spread by a hash of ``spread`` and partitioned so.

    ``parts`` comes from ``parts_by_key``. Done once before a loop, the partitioning survives a
    checkpoint, so later joins shuffle only the other side.
    """
    salt = F.pmod(F.xxhash64(F.col(spread)), F.coalesce(F.col("_parts"), F.lit(1))).cast("int")
    salted = many.join(parts, key, "left").withColumn("_salt", salt).drop("_parts")
    return salted.repartition(key, "_salt")


def join_salted(salted: DataFrame, few: DataFrame, key: str, parts: DataFrame) -> DataFrame:
    """Join the output of ``salt_many`` with ``few``, copied once for each part of its key."""
    copies = F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_parts"), F.lit(1)) - 1))
    return salted.join(few.join(parts, key, "left").withColumn("_salt", copies).drop("_parts"), [key, "_salt"]).drop("_salt")


def stable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows and partitions twice, and to keep
    iterative plans short. Survives executor loss, unlike a local checkpoint. The shuffles that led
    to the rows are deleted as soon as these are stored, so a loop needs no more disk with each round.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # The setting counts when a frame is made, not when it runs.
        return df.select("*").checkpoint(eager=True)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def with_row_number(df: DataFrame, order_cols, name: str = "row_number", start: int = 1) -> DataFrame:
    """Number rows 1..n in a total order without moving all rows to one task.

    The rows are range-partitioned by the sort, tagged with their partition and position,
    and materialised. A per-partition count (one row per partition) gives each partition its
    offset, which is broadcast back.
    """
    spark = df.sparkSession
    ordered = stable(df.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), 33)
    counts = ordered.groupBy(part.alias("_p")).count().orderBy("_p").collect()
    offsets, running = [], start
    for r in counts:
        offsets.append((int(r["_p"]), running))
        running += int(r["count"])
    if not offsets:
        return ordered.drop("_mid").withColumn(name, F.lit(None).cast("long"))
    off_df = spark.createDataFrame(offsets, "_p long, _off long")
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        ordered.withColumn("_p", part)
        .join(F.broadcast(off_df), "_p")
        .withColumn(name, F.col("_off") + local)
        .drop("_p", "_off", "_mid")
    )


def rank_top(df: DataFrame, order_cols, k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in a total order with their 1-based position.

    The limit runs first (a bounded top-k per partition), so the numbering window sees at
    most ``k`` rows.
    """
    top = df.orderBy(*order_cols).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order_cols)))
