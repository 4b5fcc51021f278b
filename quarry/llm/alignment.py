"""How two tokenizers cut the same texts, and which of their tokens go together.

Where tokens of both end at the same byte, a text falls into groups that can be exchanged. Inside a group,
tokens that overlap are linked. How many documents link a pair of tokens tells which partner suits best.

Pairs are counted outside memory. Each task collects the links of some documents into a run: records of pair,
document and number of links, sorted by the first tokenizer's token and then the second's, cut into
parts by the first token and compressed. Runs of a part are merged with a heap, a bounded number at a time,
which adds up the documents of each pair. Since all partners of a token come one after the other, the
best of them is known as soon as the merge has passed it. The counts then go back to the runs, where each document
adds up its own. A pair that every document has costs one record for each run in the merge.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.encoding import encoder
from quarry.llm.storage import stored
from quarry.llm.training import row_sums
from quarry.llm.words import pieces, spread, text_bytes

#: Parts by the first tokenizer's token. Pairs are bounded by the vocabularies, so a fixed number does.
PARTS = 16
#: A run is closed when it has this many links or documents.
RUN_LINKS, RUN_DOCS = 2_000_000, 1 << 20
#: Runs merged at a time.
FAN_IN = 64
#: Pairs compressed together and held in memory for each run of a merge.
BLOCK_PAIRS = 1 << 14
RUN_SCHEMA = "run long, part int, pairs binary, holders binary, docs binary, times binary, documents binary"
RESULT_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
_DOC_BITS = np.uint64(24)
_DOC = np.dtype([("doc_id", "<i8"), ("n_a", "<i8"), ("n_b", "<i8"), ("n_groups", "<i8"), ("n_links", "<i8"), ("groups_sha256", "S64")])


class Spelling:
    """The bytes that each token id stands for."""

    def __init__(self, tokens: list[bytes]):
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.size = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.start = np.cumsum(self.size) - self.size

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return self.data[spread(self.start[ids], self.size[ids])]


@lru_cache(maxsize=2)
def spelling(path: str) -> Spelling:
    """The spelling of a byte-level tokenizer file or of a sentencepiece model with byte tokens."""
    if path.endswith(".model"):
        model = encoder(path).model
        return Spelling([bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(map(model.id_to_piece, range(model.get_piece_size())))])
    # Byte-level vocabularies write visible Latin-1 bytes as themselves and the others as the characters from 256 on.
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letter = dict(zip(map(chr, [*shown, *range(256, 512 - len(shown))]), [*shown, *(b for b in range(256) if b not in shown)]))
    tokens = encoder(path, True).tokenizer
    return Spelling([bytes(letter[c] for c in tokens.id_to_token(i) or "") for i in range(max(tokens.get_vocab().values()) + 1)])


@lru_cache(maxsize=1)
def _numbers(count: int) -> Spelling:
    return Spelling([b"%d," % i for i in range(count)])


def align(texts: pa.Array, first: str, second: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Compare two tokenizers on some texts, each with a blank before it.

    Returns a row for each text (without doc_id) and the links: text number, first and second token. Texts
    that are null or empty, or that the tokens of either don't spell, have no tokens.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
    data, bounds = text_bytes(texts)
    size, sides = np.diff(bounds), []
    good = size > 0
    for path in (first, second):
        ids, at = encoder(path, True).encode(texts) if not path.endswith(".model") else encoder(path).encode(texts)
        same = row_sums(spelling(path).size[ids], at) == size
        own, other = np.repeat(same, np.diff(at)), np.repeat(same, size)
        wrong = spelling(path).spell(ids[own]) != data[other]
        same[same] = row_sums(wrong.astype(np.int64), np.concatenate([[0], np.cumsum(size[same])])) == 0
        good &= same
        sides.append((ids, at))
    many = [np.where(good, np.diff(at), 0) for _, at in sides]
    a, b = (ids[np.repeat(good, np.diff(at))] for ids, at in sides)
    bounds = np.concatenate([[0], np.cumsum(np.where(good, size, 0))])
    end_a, end_b = np.cumsum(spelling(first).size[a]), np.cumsum(spelling(second).size[b])
    ends = np.zeros((2, bounds[-1] + 1), bool)
    ends[0, end_a] = ends[1, end_b] = True
    # Tokens that end before each byte, and groups likewise.
    before = np.cumsum(ends, axis=1) - ends
    both = ends[0] & ends[1]
    group = np.cumsum(both) - both
    link = np.flatnonzero(ends[0] | ends[1])
    close = np.flatnonzero(both)
    text = np.searchsorted(bounds, link) - 1
    rows = np.zeros(len(size), _DOC)
    rows["n_a"], rows["n_b"] = many
    rows["n_groups"] = np.diff(np.searchsorted(close, bounds, side="right"))
    rows["n_links"] = np.diff(np.searchsorted(link, bounds, side="right"))
    # All tokens as decimal numbers, group by group, each followed by its separator.
    upto = [np.concatenate([[0], before[side, close] + 1]) for side in (0, 1)]
    place_a = np.arange(len(a)) + upto[1][group[end_a]]
    place_b = np.arange(len(b)) + upto[0][group[end_b] + 1]
    order, mark = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    order[place_a], order[place_b] = a, b
    mark[place_a[both[end_a]]], mark[place_b[both[end_b]]] = ord("|"), ord(";")
    numbers = _numbers(max(len(spelling(first).size), len(spelling(second).size)))
    written, stop = numbers.spell(order), np.cumsum(numbers.size[order])
    written[stop - 1] = mark
    written, stop = written.tobytes(), np.concatenate([[0], stop])[np.concatenate([[0], np.cumsum(many[0] + many[1])])]
    rows["groups_sha256"] = [hashlib.sha256(written[x:y - 1]).hexdigest() if y > x else "" for x, y in zip(stop.tolist(), stop[1:].tolist())]
    return rows, text, a[before[0, link]], b[before[1, link]]


def squeeze(values: np.ndarray) -> bytes:
    """Compressed numbers, their bytes of equal weight side by side."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes(), 3)


def unsqueeze(packed: bytes, dtype) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def _frames(*columns: np.ndarray) -> list[bytes]:
    """Columns compressed in blocks, each block after its length."""
    out = []
    for values in columns:
        blocks = [squeeze(values[a:a + BLOCK_PAIRS]) for a in range(0, len(values), BLOCK_PAIRS)]
        out.append(b"".join(len(x).to_bytes(4, "little") + x for x in blocks))
    return out


def _blocks(packed: bytes, dtype) -> Iterator[np.ndarray]:
    at = 0
    while at < len(packed):
        size = int.from_bytes(packed[at:at + 4], "little")
        yield unsqueeze(packed[at + 4:at + 4 + size], dtype)
        at += 4 + size


def _whole(packed: bytes, dtype) -> np.ndarray:
    return np.concatenate([np.empty(0, dtype), *_blocks(packed, dtype)])


def merge(runs: list[tuple[bytes, bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge runs of ascending pairs, adding up their holders; gives blocks of pairs and sums in order.

    The heap tells which run's block ends first. Up to there all runs are complete.
    """
    readers = [zip(_blocks(pairs, np.uint64), _blocks(holders, np.uint64)) for pairs, holders in runs]
    heap = []

    def refill(number: int) -> None:
        block = next(readers[number], None)
        if block is not None:
            heapq.heappush(heap, (int(block[0][-1]), number, *block))

    for number in range(len(readers)):
        refill(number)
    while heap:
        limit, ready, rest = heap[0][0], [], []
        while heap:
            last, number, pairs, holders = heapq.heappop(heap)
            cut = np.searchsorted(pairs, limit, side="right")
            ready.append((pairs[:cut], holders[:cut]))
            rest.append((last, number, pairs[cut:], holders[cut:]))
        for last, number, pairs, holders in rest:
            if len(pairs):
                heapq.heappush(heap, (last, number, pairs, holders))
            else:
                refill(number)
        pairs, holders = (np.concatenate(x) for x in zip(*ready))
        order = np.argsort(pairs, kind="stable")
        pairs = pairs[order]
        first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
        yield pairs[first], np.add.reduceat(holders[order], first)


def runs_of_links(docs: DataFrame, first: str, second: str, run_links: int = RUN_LINKS) -> DataFrame:
    """Sorted runs of pair-document records in ``PARTS`` parts; the first part's row also has the documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partners = np.uint64(len(spelling(second).size))
        room = np.uint64(-(-len(spelling(first).size) // PARTS))
        if int(room) * PARTS * int(partners) >= 1 << 40:
            raise ValueError("vocabularies are too large to number their pairs")
        number, rows, keys, links = TaskContext.get().partitionId() << 32, [], [], 0

        def close() -> Iterator[pa.RecordBatch]:
            record, times = np.unique(np.concatenate(keys), return_counts=True)
            pair, doc = record >> _DOC_BITS, (record & ((np.uint64(1) << _DOC_BITS) - np.uint64(1))).astype(np.uint32)
            cuts = np.searchsorted(pair, np.arange(PARTS + 1, dtype=np.uint64) * room * partners)
            for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
                own, holders = np.unique(pair[a:b], return_counts=True)
                values = [number, part, *_frames(own, holders.astype(np.uint64), doc[a:b], times[a:b].astype(np.uint32)), None if part else np.concatenate(rows).tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, [pa.int64(), pa.int32(), *[pa.binary()] * 5])], names=[c.split()[0] for c in RUN_SCHEMA.split(", ")])

        for batch in batches:
            for piece in pieces(batch):
                own, text, a, b = align(piece.column("text"), first, second)
                own["doc_id"] = piece.column("doc_id").to_numpy()
                a = a.astype(np.uint64)
                pair = (a % np.uint64(PARTS) * room + a // np.uint64(PARTS)) * partners + b.astype(np.uint64)
                keys.append(pair << _DOC_BITS | (text + sum(map(len, rows))).astype(np.uint64))
                rows.append(own)
                links += len(pair)
                if links >= run_links or sum(map(len, rows)) >= RUN_DOCS:
                    yield from close()
                    number, rows, keys, links = number + 1, [], [], 0
        if rows:
            yield from close()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, RUN_SCHEMA)


def count_pairs(runs: DataFrame, count: int) -> DataFrame:
    """How many documents hold each pair: a table of ``pairs`` and ``holders`` for each part."""
    def add_up(table: pa.Table) -> pa.Table:
        blocks = [_frames(*block) for block in merge(list(zip(table.column("pairs").to_pylist(), table.column("holders").to_pylist())))]
        pairs, holders = (b"".join(x) for x in zip(*blocks)) if blocks else (b"", b"")
        return pa.table({"run": table.column("run").slice(0, 1), "part": table.column("part").slice(0, 1), "pairs": pa.array([pairs], pa.binary()), "holders": pa.array([holders], pa.binary())})

    merged = runs.select("run", "part", "pairs", "holders")
    while True:
        count = -(-count // FAN_IN)
        merged = merged.groupBy("part", F.pmod(F.xxhash64("run"), F.lit(max(count, 1)))).applyInArrow(add_up, "run long, part int, pairs binary, holders binary")
        if count <= 1:
            return merged


def answers(runs: DataFrame, counts: DataFrame, count: int, partners: int) -> DataFrame:
    """For each run and part the counts of its pairs, doubled, plus 1 where no partner of the first token has more."""
    slices = max(1, -(-count // FAN_IN))

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        pairs, holders = (_whole(known.column(c)[0].as_py(), np.uint64) for c in ("pairs", "holders")) if known.num_rows else [np.empty(0, np.uint64)] * 2
        token = pairs // np.uint64(partners)
        first = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]])) if len(token) else np.empty(0, np.int64)
        most = np.repeat(np.maximum.reduceat(holders, first), np.diff(np.append(first, len(token)))) if len(token) else holders
        value = holders * np.uint64(2) + (holders == most)
        found = [b"".join(_frames(value[np.searchsorted(pairs, _whole(own, np.uint64))])) for own in asked.column("pairs").to_pylist()]
        return pa.table({"run": asked.column("run"), "part": asked.column("part"), "counts": pa.array(found, pa.binary())})

    place = F.pmod(F.xxhash64("run"), F.lit(slices))
    asked = runs.select("run", "part", "pairs", place.alias("slice"))
    known = counts.drop("run").withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))))
    return asked.groupBy("part", "slice").cogroup(known.groupBy("part", "slice")).applyInArrow(answer, "run long, part int, counts binary")


def compare_tokenizers(docs: DataFrame, first: str, second: str, run_links: int = RUN_LINKS) -> DataFrame:
    """How the tokens of two tokenizers go together in each document (doc_id, text).

    ``first`` is the path of a byte-level tokenizer file, ``second`` of a sentencepiece model, both readable
    on every executor. Returns the numbers of tokens, groups and links, a digest of the groups, ``n_best``
    (links to a partner that no other partner of the first token beats) and ``count_sum`` (over all links, how
    many documents hold that pair).

    Texts that are null or empty, or that either tokenizer changes, have no tokens. Rows that share a
    doc_id count as documents of their own. Other columns are ignored.
    """
    runs = stored(runs_of_links(docs, first, second, run_links), "links")
    count = runs.where("part = 0").count()
    counts = stored(count_pairs(runs, count), "pairs")
    answered = answers(runs, counts, count, len(spelling(second).size))

    def add_up(own: pa.Table, answer: pa.Table) -> pa.Table:
        documents = next(x for x in own.column("documents").to_pylist() if x is not None)
        rows = np.frombuffer(documents, _DOC)
        totals = np.zeros((2, len(rows)), np.int64)
        known = dict(zip(answer.column("part").to_pylist(), answer.column("counts")))
        for part, holders, doc, times in zip(own.column("part").to_pylist(), *(own.column(c) for c in ("holders", "docs", "times"))):
            holders, doc, times = _whole(holders.as_py(), np.uint64), _whole(doc.as_py(), np.uint32), _whole(times.as_py(), np.uint32).astype(np.int64)
            value = np.repeat(_whole(known[part].as_py(), np.uint64).astype(np.int64), holders.astype(np.int64))
            np.add.at(totals[0], doc, times * (value & 1))
            np.add.at(totals[1], doc, times * (value >> 1))
        return pa.table({c: pa.array(rows[c].astype(str) if c == "groups_sha256" else rows[c]) for c in _DOC.names} | {"n_best": totals[0], "count_sum": totals[1]})

    return runs.groupBy("run").cogroup(answered.groupBy("run")).applyInArrow(add_up, RESULT_SCHEMA)
