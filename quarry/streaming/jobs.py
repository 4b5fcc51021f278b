"""Incremental jobs on Structured Streaming: rows arrive as appended files in any order and split.

Each job reads its input folder as a file stream and keeps its progress in a checkpoint folder,
so a stopped job restarts where it left off. State is kept by micro-batch id, which makes a replayed
batch harmless. Every row therefore counts
exactly once, whatever the batch boundaries, and late rows are processed like any other.
"""

from __future__ import annotations

import logging
import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import corpus, graph, similarity
from quarry.operators.cleaning import validate_credentials
from quarry.streaming.state import MergedTable, VersionedTable

log = logging.getLogger(__name__)


def _stream(spark: SparkSession, source: str, schema: str, max_files: int | None = None) -> DataFrame:
    """A file stream over ``source``: a folder of Parquet files, or one file (its folder, filtered)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(path):
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


def _run(writer, available_now: bool = True):
    """Start a stream writer and, for catch-up runs, wait until the input seen so far is done."""
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


class DegreeDifferenceStream:
    """Out-minus-in degree per node, and the histogram of nodes per value, kept current."""

    SCHEMA = "src long, dst long, weight int"

    def __init__(self, spark: SparkSession, source: str, work_dir: str):
        self.spark = spark
        self.source = source
        self.checkpoint = posixpath.join(work_dir, "checkpoint")
        self.nodes = MergedTable(spark, posixpath.join(work_dir, "nodes"), "node long, diff long",
                                 lambda rows: rows.groupBy("node").agg(F.sum("diff").alias("diff")))
        self.histogram = VersionedTable(spark, posixpath.join(work_dir, "histogram"), "diff long, node_count long")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self.nodes.add(graph.degree_difference(batch), batch_id)
        nodes = self.nodes.read(below=batch_id + 1)
        self.histogram.write(nodes.groupBy("diff").agg(F.count(F.lit(1)).alias("node_count")), batch_id)

    def run(self, max_files: int | None = None, available_now: bool = True):
        rows = _stream(self.spark, self.source, self.SCHEMA, max_files)
        return _run(rows.writeStream.foreachBatch(self.merge).option("checkpointLocation", self.checkpoint),
                    available_now)

    def result(self) -> DataFrame:
        return self.histogram.read()


class BigramRatioStream:
    """Per-bigram sums of frequent rows, and the current top list, kept current."""

    SCHEMA = "bigram string, year int, occurrences long, books long"

    def __init__(self, spark: SparkSession, source: str, work_dir: str, min_occurrences: int = 300,
                 min_books: int = 12, k: int = 15):
        self.spark, self.source = spark, source
        self.params = (min_occurrences, min_books, k)
        self.checkpoint = posixpath.join(work_dir, "checkpoint")
        self.sums = MergedTable(spark, posixpath.join(work_dir, "sums"),
                                "bigram string, occurrences long, books long", corpus.ratio_sums)
        self.top = VersionedTable(spark, posixpath.join(work_dir, "top"), "bigram string, occur_per_book double")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        lo_occ, lo_books, k = self.params
        self.sums.add(corpus.ratio_sums(corpus.frequent_rows(batch, lo_occ, lo_books)), batch_id)
        self.top.write(corpus.top_ratio(self.sums.read(below=batch_id + 1), k), batch_id)

    def run(self, max_files: int | None = None, available_now: bool = True):
        rows = _stream(self.spark, self.source, self.SCHEMA, max_files)
        return _run(rows.writeStream.foreachBatch(self.merge).option("checkpointLocation", self.checkpoint),
                    available_now)

    def result(self) -> DataFrame:
        return self.top.read()


class SimilarPagesStore:
    """The current neighbour page per (film_id, page): the latest successful fetch wins."""

    SCHEMA = ("fetch_id long, film_id long, page int, fetched_at timestamp, total_results int, "
              "results array<struct<id:long,title:string>>")
    STATE = "film_id long, page int, fetch_id long, fetched_at timestamp, n_results int"

    def __init__(self, spark: SparkSession, source: str, work_dir: str):
        self.spark, self.source = spark, source
        self.checkpoint = posixpath.join(work_dir, "checkpoint")
        self.table = MergedTable(spark, posixpath.join(work_dir, "pages"), self.STATE, self._latest)

    @staticmethod
    def _latest(pages: DataFrame) -> DataFrame:
        best = pages.groupBy("film_id", "page").agg(F.max(F.struct("fetched_at", "fetch_id", "n_results")).alias("w"))
        return best.select("film_id", "page", "w.fetch_id", "w.fetched_at", "w.n_results")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self.table.add(similarity.current_pages(batch), batch_id)

    def run(self, max_files: int | None = None, available_now: bool = True):
        rows = _stream(self.spark, self.source, self.SCHEMA, max_files)
        return _run(rows.writeStream.foreachBatch(self.merge).option("checkpointLocation", self.checkpoint),
                    available_now)

    def result(self) -> DataFrame:
        return self.table.read()


class SignupValidationStream:
    """Validates submissions as they arrive: OK rows to the accepted folder, the rest to quarantine.

    Two file-sink queries share the source; the file sink's own log makes each row land once.
    Passwords are dropped before anything is written.
    """

    SCHEMA = "signup_id long, username string, password string, submitted_at timestamp, client string"

    def __init__(self, spark: SparkSession, source: str, work_dir: str):
        self.spark, self.source = spark, source
        self.work = work_dir
        self.accepted = posixpath.join(work_dir, "accepted")
        self.quarantine = posixpath.join(work_dir, "quarantine")

    def run(self, max_files: int | None = None, available_now: bool = True):
        judged = validate_credentials(_stream(self.spark, self.source, self.SCHEMA, max_files))
        queries = []
        for path, cond in ((self.accepted, F.col("status") == "OK"), (self.quarantine, F.col("status") != "OK")):
            writer = (judged.filter(cond).writeStream.format("parquet").option("path", path)
                      .option("checkpointLocation", posixpath.join(self.work, "checkpoint-" + posixpath.basename(path))))
            queries.append(_run(writer, available_now))
        return queries

    def result(self) -> DataFrame:
        schema = "signup_id long, username string, submitted_at timestamp, client string, codes array<int>, status string"
        parts = []
        for path in (self.accepted, self.quarantine):
            try:
                parts.append(self.spark.read.schema(schema).parquet(path))
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":  # nothing written yet
                    raise
                parts.append(self.spark.createDataFrame([], schema))
        return parts[0].unionByName(parts[1]).select("signup_id", "username", "status", "codes")
