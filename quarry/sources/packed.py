"""Tables in one file of fixed-width binary records, and link graphs stored that way.

``spark.read.format("packed").schema("src int, dst int").load(path)`` reads little-endian values without
header or padding, many ranges of bytes at once. Writing goes in two steps: tasks write their rows to files of
their own, and the commit joins these in the order of the partitions, so a failed task leaves no trace.

A packed graph is a file of edges, a file of out-degrees by node id, and a JSON manifest that names both
relative to its own folder.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

from quarry.operators.graph import degree_index

#: Numpy types of the column types that can be packed.
WIDTHS = {"smallint": "<i2", "int": "<i4", "bigint": "<i8", "float": "<f4", "double": "<f8"}
#: Bytes that one task reads, and that are copied at a time when files are joined.
RANGE_BYTES = 32 << 20
BATCH_BYTES = 1 << 20
#: Largest node id that fits an edge record.
LARGEST_ID = 2**31 - 1


def record_type(schema: StructType) -> np.dtype:
    """The layout of a record with the columns of ``schema``."""
    kinds = {f.name: f.dataType.simpleString() for f in schema.fields}
    odd = [name for name, kind in kinds.items() if kind not in WIDTHS]
    if odd:
        raise ValueError(f"columns without a fixed width: {odd}")
    return np.dtype([(name, WIDTHS[kind]) for name, kind in kinds.items()])


def opened(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a path or URI and the path there."""
    return pyarrow.fs.FileSystem.from_uri(path)


class PackedFile(DataSource):
    """Spark's ``packed`` format. Option ``records`` gives the number of records that a file must have."""

    @classmethod
    def name(cls) -> str:
        return "packed"

    def reader(self, schema: StructType) -> DataSourceReader:
        return PackedReader(self.options["path"], record_type(schema), self.options.get("records"))

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        return PackedWriter(self.options["path"], record_type(schema))


@dataclass
class Range(InputPartition):
    start: int
    stop: int


class PackedReader(DataSourceReader):
    def __init__(self, path: str, record: np.dtype, records: str | None):
        self.path, self.record, self.records = path, record, records

    def partitions(self) -> list[Range]:
        fs, path = opened(self.path)
        size, width = fs.get_file_info(path).size, self.record.itemsize
        if size is None:
            raise FileNotFoundError(self.path)
        if size % width or (self.records is not None and size != int(self.records) * width):
            raise ValueError(f"{self.path} has {size} bytes, which are not {self.records or 'whole'} records of {width}")
        step = RANGE_BYTES // width * width
        return [Range(a, min(a + step, size)) for a in range(0, size, step)] or [Range(0, 0)]

    def read(self, partition: Range) -> Iterator[pa.RecordBatch]:
        fs, path = opened(self.path)
        step = BATCH_BYTES // self.record.itemsize * self.record.itemsize
        with fs.open_input_file(path) as file:
            for start in range(partition.start, partition.stop, step):
                rows = np.frombuffer(file.read_at(min(step, partition.stop - start), start), self.record)
                yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(rows[c])) for c in self.record.names], names=list(self.record.names))


@dataclass
class Part(WriterCommitMessage):
    partition: int
    path: str


class PackedWriter(DataSourceArrowWriter):
    """Writes each partition to a file beside the target; the commit joins them there."""

    def __init__(self, path: str, record: np.dtype):
        self.path, self.record = path, record
        self.parts = f"{path}.parts-{uuid.uuid4().hex[:12]}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Part:
        number, name = TaskContext.get().partitionId(), f"{self.parts}/{uuid.uuid4().hex}"
        fs, path = opened(name)
        fs.create_dir(posixpath.dirname(path))
        with fs.open_output_stream(path) as file:
            for batch in iterator:
                if any(c.null_count for c in batch.columns):
                    raise ValueError("a null has no packed form")
                rows = np.empty(batch.num_rows, self.record)
                for column, values in zip(self.record.names, batch.columns):
                    rows[column] = values.to_numpy()
                file.write(rows.tobytes())
        return Part(number, name)

    def commit(self, messages: list[Part | None]) -> None:
        fs, path = opened(self.path)
        if fs.get_file_info(path).type != pyarrow.fs.FileType.NotFound:
            self.abort(messages)
            raise FileExistsError(self.path)
        fs.create_dir(posixpath.dirname(path))
        with fs.open_output_stream(path) as file:
            for part in sorted((m for m in messages if m), key=lambda m: m.partition):
                with fs.open_input_stream(opened(part.path)[1]) as rows:
                    while block := rows.read(RANGE_BYTES):
                        file.write(block)
        self.abort(messages)

    def abort(self, messages: list[Part | None]) -> None:
        """Remove the folder of parts, which this writer made."""
        fs, path = opened(self.parts)
        if fs.get_file_info(path).type == pyarrow.fs.FileType.Directory:
            fs.delete_dir(path)


def write_packed_graph(links: DataFrame, folder: str) -> str:
    """Write ``links`` (src, dst) as a packed graph into a new folder and return its manifest's path.

    Every row is an edge, repeats and self-loops included. The degree file has all ids from 0 to the largest,
    in order. An id that doesn't fit an edge record fails the write. The manifest comes last, so a folder
    with one is complete.
    """
    spark = links.sparkSession
    spark.dataSource.register(PackedFile)
    fits = lambda c: F.when(F.col(c).between(0, LARGEST_ID), F.col(c)).otherwise(F.raise_error(F.format_string(f"{c} %s is no node id", F.col(c)))).cast("int").alias(c)
    links.select(fits("src"), fits("dst")).write.format("packed").mode("append").save(posixpath.join(folder, "edges.bin"))
    degrees, counts = degree_index(links)
    ordered = degrees.select(F.col("node").alias("id"), "out_degree").orderBy("id")
    ordered.write.format("packed").mode("append").save(posixpath.join(folder, "degrees.bin"))
    counts["max_node"] = counts["node_count"] - 1
    manifest = posixpath.join(folder, "graph.json")
    fs, path = opened(manifest)
    with fs.open_output_stream(path) as file:
        file.write(json.dumps({"edge_path": "edges.bin", "index_path": "degrees.bin", **counts}, indent=1).encode())
    return manifest


def read_packed_graph(spark: SparkSession, manifest: str) -> tuple[DataFrame, DataFrame]:
    """Edges (src, dst) and degrees (id, out_degree) of the packed graph that ``manifest`` describes.

    A file whose length contradicts the manifest fails the read.
    """
    spark.dataSource.register(PackedFile)
    fs, path = opened(manifest)
    with fs.open_input_stream(path) as file:
        graph = json.loads(file.read())

    def table(name: str, schema: str, records: int) -> DataFrame:
        return spark.read.format("packed").schema(schema).option("records", records).load(posixpath.join(posixpath.dirname(manifest), graph[name]))

    return table("edge_path", "src int, dst int", graph["edge_count"]), table("index_path", "id bigint, out_degree bigint", graph["node_count"])
