"""A compact file format for tokenised corpora.

Token ids are replaced by their rank of frequency, so that frequent ones are small numbers. A number
takes one to four bytes; their counts stand apart as control bytes, each for four numbers. A table with
one row for every control byte then gives the lengths of four numbers at once, and a block is decoded
by a few numpy operations. Blocks of documents lie in ascending order of doc_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.encoding import encoder
from quarry.llm.storage import stored
from quarry.llm.words import pieces

#: A block is closed when it has this many ids.
BLOCK_IDS = 1 << 18
BLOCK_SCHEMA = "part int, start long, n_ids long, docs binary, counts binary, control binary, data binary"
#: For every control byte the lengths of its four numbers.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Unsigned 32-bit numbers as control bytes and data bytes."""
    x = numbers.astype(np.uint32)
    size = 1 + (x >= 1 << 8).astype(np.int64) + (x >= 1 << 16) + (x >= 1 << 24)
    start = np.cumsum(size) - size
    data = np.zeros(int(size.sum()), np.uint8)
    for i in range(4):
        more = size > i
        data[start[more] + i] = (x[more] >> np.uint32(8 * i)).astype(np.uint8)
    code = np.zeros(-(-len(x) // 4) * 4, np.uint8)
    code[:len(x)] = size - 1
    return (code.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8).tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``pack`` was given."""
    size = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    start = np.cumsum(size) - size
    raw = np.frombuffer(data, np.uint8)
    out = raw[start].astype(np.uint32)
    for i in range(1, int(size.max(initial=1))):
        more = np.flatnonzero(size > i)
        out[more] |= raw[start[more] + i].astype(np.uint32) << np.uint32(8 * i)
    return out


def id_bytes(tokenizer: str) -> int:
    """Bytes that hold any id of the tokenizer: 2 or 4."""
    return 2 if encoder(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 else 4


def encode_texts(docs: DataFrame, tokenizer: str, end_id: int | None = None, width: int = 4) -> DataFrame:
    """doc_id, n_ids and ids (little-endian, unsigned, ``width`` bytes each) of every whole text.

    ``tokenizer`` is the path of a tokenizer file that every executor can open. ``end_id`` is
    appended to each document. A null text is an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                ids, first = encoder(tokenizer).encode(piece.column("text"))
                if end_id is not None:
                    ids, first = np.insert(ids, first[1:], end_id), first + np.arange(len(first))
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(np.diff(first)),
                                                  pa.Array.from_buffers(pa.binary(), piece.num_rows, [None, pa.py_buffer((first * width).astype(np.int32)), pa.py_buffer(ids.astype(f"<u{width}"))])],
                                                 names=["doc_id", "n_ids", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, n_ids long, ids binary")


def frequency_ranks(encoded: DataFrame, width: int = 4) -> np.ndarray:
    """All ids that occur, most frequent first, ties by id. Bounded by the vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                own = np.bincount(np.frombuffer(b"".join(batch.column("ids").slice(row, 256).to_pylist()), f"<u{width}"), minlength=len(total))
                own[:len(total)] += total
                total = own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    counts = encoded.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    ids, n = counts["id"].to_numpy(), counts["n"].to_numpy()
    return ids[np.lexsort((ids, -n))].astype(np.uint32)


def write_tokens(encoded: DataFrame, path: str, width: int = 4) -> None:
    """Write ``encoded`` (doc_id, ids of ``width`` bytes) under ``path``: ``blocks`` and the table of ``ranks``."""
    spark = encoded.sparkSession
    ranked = frequency_ranks(encoded, width)
    rank = np.zeros(int(ranked.max(initial=0)) + 1, np.uint32)
    rank[ranked] = np.arange(len(ranked))
    shared = spark.sparkContext.broadcast(rank)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, docs, rows, size = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            control, data = pack(shared.value[np.concatenate(rows)] if size else np.empty(0, np.uint32))
            values = (part, start, size, np.array(docs, "<i8").tobytes(), np.array(list(map(len, rows)), "<i8").tobytes(), control, data)
            return pa.RecordBatch.from_pylist([dict(zip((c.split()[0] for c in BLOCK_SCHEMA.split(", ")), values))], pa.schema(
                [("part", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()), *((c, pa.binary()) for c in ("docs", "counts", "control", "data"))]))

        for batch in batches:
            for doc, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                docs.append(doc)
                rows.append(np.frombuffer(ids.as_buffer(), f"<u{width}"))
                size += len(rows[-1])
                if size >= BLOCK_IDS:
                    yield block()
                    start, docs, rows, size = start + size, [], [], 0
        if docs:
            yield block()

    (encoded.select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, BLOCK_SCHEMA).write.parquet(f"{path}/blocks"))
    spark.createDataFrame(pa.table({"rank": pa.array(np.arange(len(ranked))), "id": pa.array(ranked.astype(np.int64))})).write.parquet(f"{path}/ranks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before), n_tokens and ids of every document under ``path``."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    ranks = spark.read.parquet(f"{path}/ranks").orderBy("rank").toArrow()["id"].to_numpy().astype("<u4")
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).toPandas().sort_values("part")
    before = dict(zip(parts["part"], (parts["n"].cumsum() - parts["n"]).astype(int)))
    shared = spark.sparkContext.broadcast((ranks, before))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, before = shared.value
        for batch in batches:
            for i in range(batch.num_rows):
                part, start, size, docs, counts, control, data = (batch.column(c)[i].as_py() for c in range(7))
                first = np.concatenate([[0], np.cumsum(np.frombuffer(counts, "<i8"))])
                ids = ranks[unpack(control, data, size)] if size else np.empty(0, "<u4")
                for a in range(0, len(first) - 1, 4096):
                    own = first[a:a + 4097]
                    yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(docs, "<i8")[a:a + 4096]), pa.array(own[:-1] + start + before[part]), pa.array(np.diff(own)),
                                                      pa.array([ids[x:y].tobytes() for x, y in zip(own, own[1:])], pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def tokenize_to_files(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> DataFrame:
    """Encode ``docs``, write them under ``path`` and return what the files hold."""
    width = id_bytes(tokenizer)
    write_tokens(stored(encode_texts(docs, tokenizer, end_id, width), "ids"), path, width)
    return read_tokens(docs.sparkSession, path)
