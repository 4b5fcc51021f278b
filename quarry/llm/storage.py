"""Intermediate tables in the shared folder of the job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.session import output_dir

#: Rows that Python workers get at a time. Texts may be long, and every core holds such a batch twice.
BATCH_ROWS = 1000
_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh shared folder and read it back.

    Later steps read the files instead of repeating the work, also after an executor was lost.
    The folder stays, since the returned frame is read lazily.
    """
    spark, path = df.sparkSession, output_dir(df.sparkSession, name)
    usual = spark.conf.get(_BATCH_CONF)
    spark.conf.set(_BATCH_CONF, str(BATCH_ROWS))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_BATCH_CONF, usual)
    return spark.read.schema(df.schema).parquet(path)
