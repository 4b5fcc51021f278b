"""Tables that micro-batches keep current, as one Parquet folder per batch.

A ``VersionedTable`` holds a whole small result per batch, the newest of which counts. A
``MergedTable`` holds keyed state that grows: each batch adds its changes, and reading merges them.
Batch ``b`` reads only versions below ``b`` and writes into a fresh attempt folder. A replayed batch
(after a crash between the write and the stream's own commit) thus writes an identical attempt, so
merging is idempotent, nothing is ever deleted, and the streaming checkpoint's exactly-once progress
carries over to the table.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="
ATTEMPT_PREFIX = "a="
COMMIT_MARKER = "_SUCCESS"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root
        self.schema = schema

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def _committed(self, fs, jvm, version_dir) -> list[str]:
        out = []
        for st in fs.listStatus(version_dir):
            if st.isDirectory() and st.getPath().getName().startswith(ATTEMPT_PREFIX):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), COMMIT_MARKER)):
                    out.append(st.getPath().getName())
        return sorted(out)

    def versions(self) -> dict[int, str]:
        """Committed versions and the folder of one committed attempt of each."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return {}
        out = {}
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(VERSION_PREFIX):
                attempts = self._committed(fs, jvm, st.getPath())
                if attempts:
                    v = int(name[len(VERSION_PREFIX):])
                    out[v] = posixpath.join(self.root, name, attempts[0])
        return out

    def read(self, below: int | None = None) -> DataFrame:
        """The newest committed version (below ``below`` when given), or an empty table."""
        vs = self.versions()
        keys = sorted(v for v in vs if below is None or v < below)
        if not keys:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(vs[keys[-1]])

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``version`` into a new attempt folder and return it."""
        path = posixpath.join(self.root, f"{VERSION_PREFIX}{version}", f"{ATTEMPT_PREFIX}{uuid.uuid4().hex[:12]}")
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(self.schema).parquet(path)


class MergedTable(VersionedTable):
    """State whose rows ``merge`` combines to one per key, whatever the grouping of the changes.

    Version ``b`` holds the changes of the last 2**k batches, where 2**k is the largest power of two that
    divides b + 1. After n batches, reading takes at most log2(n) + 1 folders, and a change has been
    written at most as often, so a small batch mostly rewrites small folders.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, merge: Callable[[DataFrame], DataFrame]):
        super().__init__(spark, root, schema)
        self.merge = merge

    def _merged(self, after: int, upto: int, changes: list[DataFrame]) -> DataFrame:
        """The changes of the batches from ``after`` to ``upto`` - 1, and ``changes``."""
        folders = self.versions()
        while upto > after:
            if upto - 1 not in folders:
                raise FileNotFoundError(f"batch {upto - 1} is missing in {self.root}")
            changes = [*changes, self.spark.read.schema(self.schema).parquet(folders[upto - 1])]
            upto -= upto & -upto
        if not changes:
            return self.spark.createDataFrame([], self.schema)
        return self.merge(reduce(DataFrame.unionByName, changes))

    def add(self, changes: DataFrame, batch: int) -> None:
        """Store the changes of ``batch``, merged with those of the batches that its version covers."""
        self.write(self._merged(batch + 1 - (batch + 1 & -(batch + 1)), batch, [changes]), batch)

    def read(self, below: int | None = None) -> DataFrame:
        """One row per key after all batches (those below ``below`` when given)."""
        return self._merged(0, max(self.versions(), default=-1) + 1 if below is None else below, [])
