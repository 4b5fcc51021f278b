"""Removing passages that an earlier document has already.

A window of ``length`` words is a repeat if the same words also stand in a document with a smaller
id; every word inside a repeated window goes. Windows are not compared all with all. Each window is
filed under its anchor, the group of words in it with the smallest hash, which is the same wherever
the window stands:

1. Documents are dealt into blocks. Each block sends the distinct hashes of its anchors to as many
   buckets, which answer with those that other blocks have too.
2. Stretches of text around shared anchors are sent to a bucket chosen by the anchor, where a
   ``matcher`` finds for each window the smallest id of a document that has it.
3. The repeated spans return to the blocks, which cut them out of the texts.

Stretches that several documents of a block share are sent once. Windows around an anchor that many
blocks have are spread over more buckets by their own hash, by one formula for every anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quarry.llm.words import Words, mix, pieces, span_hashes, spread, windows

#: Documents are dealt into blocks of about this many bytes of text.
BLOCK_BYTES = 8_000_000
#: Buckets for each block. What a bucket gathers is matched in one go.
BUCKETS = 4
#: An anchor's windows go to one bucket for each so many blocks that have the anchor.
SPREAD = 64
_PLACE = np.uint64((1 << 26) - 1)

#: Gets word hashes, bounds of stretches in them, the document id of each stretch and the window
#: length; gives the smallest document id for each window of each stretch, in order.
Matcher = Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]


def anchors(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window's first word, the place of its anchor and the anchor's hash."""
    gram = length // 3 + 1
    width = length - gram + 1
    start, value = windows(hashes, first, gram)
    grams = np.full(len(hashes), ~np.uint64(0))
    grams[start] = value
    least, span = grams & ~_PLACE | np.arange(len(hashes), dtype=np.uint64), 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    begin = spread(first[:-1], np.maximum(np.diff(first) - length + 1, 0))
    at = (np.minimum(least[begin], least[begin + width - span]) & _PLACE).astype(np.int64) if len(begin) else begin
    return begin, at, grams[at]


def _rows(names: list[str], *columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) if len(c) else pa.array(c, pa.int32() if i < 2 else pa.binary()) for i, c in enumerate(columns)], names=names)


def _cut(bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that groups equal values, and the bounds of the groups."""
    order = np.argsort(bucket, kind="stable")
    return order, np.concatenate([[0], np.flatnonzero(np.diff(bucket[order])) + 1, [len(bucket)]]) if len(bucket) else np.zeros(1, np.int64)


def repeated_spans(blocks: DataFrame, count: int, length: int, matcher: Matcher) -> DataFrame:
    """Spans of repeated words by block: rows of (row key, first word, end) as packed integers."""
    count *= BUCKETS
    def send(table: pa.Table) -> pa.Table:
        block = table.column(-1)[0].as_py()
        found = []
        for piece in pieces(table):
            words = Words(piece.column("text"))
            found.append(np.unique(anchors(words.hashes, words.first, length)[2]))
        keys = np.unique(np.concatenate(found)) if found else np.empty(0, np.uint64)
        bucket = (keys % np.uint64(count)).astype(np.int32)
        order, cuts = _cut(bucket)
        parts = [keys[order[a:b]] for a, b in zip(cuts, cuts[1:])]
        return pa.table({"bucket": pa.array([int(p[0] % np.uint64(count)) for p in parts], pa.int32()), "block": pa.array([block] * len(parts), pa.int32()),
                         "keys": pa.array([p.tobytes() for p in parts], pa.binary())})

    def shared(table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(x, np.uint64) for x in table.column("keys").to_pylist()]
        keys, often = np.unique(np.concatenate(sent), return_counts=True)
        keys, often = keys[often > 1], often[often > 1].astype(np.uint32)
        back, many = [], []
        for own in sent:
            at = np.minimum(np.searchsorted(keys, own), max(len(keys) - 1, 0))
            same = keys[at] == own if len(keys) else np.zeros(len(own), bool)
            back.append(own[same].tobytes())
            many.append(often[at[same]].tobytes())
        return pa.table({"block": table.column("block"), "keys": pa.array(back, pa.binary()), "often": pa.array(many, pa.binary())})

    def stretches(table: pa.Table, answer: pa.Table) -> pa.Table:
        """Stretches of text for the buckets; spans that are repeats within the block go straight on."""
        if not table.num_rows:
            return pa.table({"bucket": pa.array([], pa.int32()), "block": pa.array([], pa.int32()), "spans": pa.array([], pa.binary()), "words": pa.array([], pa.binary())})
        block = table.column(-1)[0].as_py()
        known = np.frombuffer(b"".join(answer.column("keys").to_pylist()), np.uint64)
        often = np.frombuffer(b"".join(answer.column("often").to_pylist()), np.uint32)
        order = np.argsort(known)
        known, often = known[order], often[order]
        # Anchors of two documents of this block are shared as well.
        own = []
        for piece in pieces(table):
            words = Words(piece.column("text"))
            begin, _, key = anchors(words.hashes, words.first, length)
            ids = piece.column("doc_id").to_numpy().astype(np.int64)[words.owner[begin]]
            fresh = np.ones(len(key), bool)
            fresh[1:] = (key[1:] != key[:-1]) | (ids[1:] != ids[:-1])
            own.append((key[fresh], ids[fresh]))
        key, ids = (np.concatenate(x) for x in zip(*own))
        order = np.argsort(key)
        key, ids = key[order], ids[order]
        cut = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.empty(0, np.int64)
        local = key[cut][np.minimum.reduceat(ids, cut) != np.maximum.reduceat(ids, cut)] if len(cut) else key
        parts = []
        for piece in pieces(table):
            words = Words(piece.column("text"))
            begin, _, key = anchors(words.hashes, words.first, length)
            at = np.minimum(np.searchsorted(known, key), max(len(known) - 1, 0))
            outside = known[at] == key if len(known) else np.zeros(len(key), bool)
            take = outside | np.isin(key, local)
            begin, key = begin[take], key[take]
            shares = np.where(outside, often[at] if len(often) else 0, 0)[take].astype(np.uint64) // np.uint64(SPREAD) + np.uint64(1)
            route = key
            if (shares > 1).any():
                route = mix(key + span_hashes(words.hashes, begin, begin + length, 0xD1342543DE82EF95) % shares)
            doc = words.owner[begin]
            new = np.ones(len(begin), bool)
            new[1:] = (begin[1:] != begin[:-1] + 1) | (route[1:] != route[:-1]) | (doc[1:] != doc[:-1])
            lead = np.flatnonzero(new)
            many = np.diff(np.append(lead, len(begin)))
            size = many + length - 1
            base = words.first[doc[lead]]
            parts.append((route[lead], piece.column("doc_id").to_numpy().astype(np.int64)[doc[lead]], piece.column(piece.num_columns - 2).to_numpy()[doc[lead]], begin[lead] - base, size,
                          span_hashes(words.hashes, begin[lead], begin[lead] + size, 0x9FB21C651E98DF25), words.hashes[spread(begin[lead], size)]))
        route, ids, row, start, size, content, text = (np.concatenate(x) for x in zip(*parts))
        # Of equal stretches only those of the smallest document are sent; in the others all is repeated.
        _, group = np.unique(content, return_inverse=True)
        least = np.full(group.max(initial=-1) + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, group, ids)
        later = ids > least[group]
        spans = np.stack([row, start, start + size], 1)[later]
        keep = np.flatnonzero(~later)
        first = np.cumsum(size) - size
        bucket = (route[keep] % np.uint64(count)).astype(np.int32)
        order, cuts = _cut(bucket)
        buckets, packed_spans, packed_words = [block % count], [spans.astype(np.int64).tobytes()], [b""]
        for a, b in zip(cuts, cuts[1:]):
            rows = keep[order[a:b]]
            buckets.append(int(route[rows[0]] % np.uint64(count)))
            packed_spans.append(np.stack([row[rows], start[rows], size[rows], ids[rows]], 1).astype(np.int64).tobytes())
            packed_words.append(text[spread(first[rows], size[rows])].tobytes())
        return pa.table({"bucket": pa.array(buckets, pa.int32()), "block": pa.array([block] * len(buckets), pa.int32()),
                         "spans": pa.array(packed_spans, pa.binary()), "words": pa.array(packed_words, pa.binary())})

    def match(table: pa.Table) -> pa.Table:
        blocks, out = [], []
        sent = []
        for block, spans, text in zip(*(table.column(c).to_pylist() for c in ("block", "spans", "words"))):
            if text:
                rows = np.frombuffer(spans, np.int64).reshape(-1, 4)
                sent.append((np.full(len(rows), block), rows, np.frombuffer(text, np.uint64)))
            elif spans:
                blocks.append(block)
                out.append(spans)
        if sent:
            block, rows, text = (np.concatenate(x) for x in zip(*sent))
            first = np.concatenate([[0], np.cumsum(rows[:, 2])])
            least = _distinct(text, first, rows[:, 3], length, matcher)
            many = rows[:, 2] - length + 1
            owner = np.repeat(np.arange(len(rows)), many)
            begin = spread(rows[:, 1], many)
            hit = least < rows[owner, 3]
            owner, begin = owner[hit], begin[hit]
            order, cuts = _cut(block[owner])
            for a, b in zip(cuts, cuts[1:]):
                own = order[a:b]
                blocks.append(int(block[owner[own[0]]]))
                out.append(_joined(rows[owner[own], 0], begin[own], length).tobytes())
        return pa.table({"block": pa.array(blocks, pa.int32()), "spans": pa.array(out, pa.binary())})

    asked = blocks.groupBy(blocks.columns[-1]).applyInArrow(send, "bucket int, block int, keys binary")
    answers = asked.groupBy("bucket").applyInArrow(shared, "block int, keys binary, often binary")
    texts = blocks.groupBy(blocks.columns[-1]).cogroup(answers.groupBy("block")).applyInArrow(stretches, "bucket int, block int, spans binary, words binary")
    return texts.groupBy("bucket").applyInArrow(match, "block int, spans binary")


def _joined(row: np.ndarray, begin: np.ndarray, length: int) -> np.ndarray:
    """Windows as spans (row, first word, end); neighbours that overlap become one."""
    order = np.lexsort((begin, row))
    row, begin = row[order], begin[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (begin[1:] > begin[:-1] + length)
    lead = np.flatnonzero(new)
    return np.stack([row[lead], begin[lead], begin[np.append(lead[1:], len(row)) - 1] + length], 1).astype(np.int64)


def _distinct(text: np.ndarray, first: np.ndarray, ids: np.ndarray, length: int, matcher: Matcher) -> np.ndarray:
    """Run the matcher over distinct stretches, in the order of the smallest document of each."""
    content = span_hashes(text, first[:-1], first[1:], 0x9FB21C651E98DF25)
    order = np.argsort(ids, kind="stable")
    _, lead, group = np.unique(content[order], return_index=True, return_inverse=True)
    lead = order[lead]
    rank = np.argsort(ids[lead], kind="stable")
    size = np.diff(first)
    chosen = lead[rank]
    least = matcher(text[spread(first[chosen], size[chosen])], np.concatenate([[0], np.cumsum(size[chosen])]), ids[chosen], length)
    many = size[chosen] - length + 1
    place = np.empty(len(rank), np.int64)
    place[rank] = np.cumsum(many) - many
    at = np.empty(len(ids), np.int64)
    at[order] = place[group]
    return least[spread(at, size - length + 1)]


def remove_repeats(docs: DataFrame, length: int, matcher: Matcher) -> DataFrame:
    """``docs`` without the words of repeated windows, plus ``n_words`` and ``n_removed``.

    ``docs`` has doc_id and text; other columns pass through, and columns named like the two counts
    are replaced. The first document that has a passage keeps it. Texts without repeats stay as
    they are, null included; from others the repeated words go, each with the blanks after it.
    Rows with the same doc_id are judged apart, but never as earlier than one another.
    """
    docs = docs.drop("n_words", "n_removed")
    count = docs.agg(F.ceil(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)) / BLOCK_BYTES + 1).cast("int")).first()[0]
    # Both columns stand last and are read by their place, so that names in the input can't clash.
    row, block = (name + "_" * max(map(len, docs.columns)) for name in ("row", "block"))
    blocks = (docs.withColumn(row, F.xxhash64("doc_id", "text"))
              .withColumn(block, F.pmod(F.xxhash64("doc_id"), F.lit(count)).cast("int")))
    spans = repeated_spans(blocks, count, length, matcher)
    schema = StructType([*docs.schema.fields, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    names = docs.columns

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(found.column("spans").to_pylist()), np.int64).reshape(-1, 3)
        rows = rows[np.argsort(rows[:, 0], kind="stable")]
        parts = []
        for piece in pieces(table):
            words = Words(piece.column("text"))
            row = piece.column(piece.num_columns - 2).to_numpy()
            low, high = np.searchsorted(rows[:, 0], row), np.searchsorted(rows[:, 0], row, side="right")
            own = rows[spread(low, high - low)]
            base = np.repeat(words.first[:-1], high - low)
            step = np.zeros(len(words.start) + 1, np.int64)
            np.add.at(step, base + own[:, 1], 1)
            np.add.at(step, base + own[:, 2], -1)
            gone = np.cumsum(step)[:-1] > 0
            removed = np.bincount(words.owner[gone], minlength=len(row))
            text = _without(piece.column("text"), words, gone) if gone.any() else piece.column("text")
            at = names.index("text")
            columns = [piece.column(c) if i != at else text for i, c in enumerate(names)]
            parts.append(pa.table([*columns, pa.array(words.counts.astype(np.int64)), pa.array(removed.astype(np.int64))], names=[*names, "n_words", "n_removed"]))
        return pa.concat_tables(parts) if parts else table.select(names).append_column("n_words", pa.array([], pa.int64())).append_column("n_removed", pa.array([], pa.int64()))

    return blocks.groupBy(blocks.columns[-1]).cogroup(spans.groupBy("block")).applyInArrow(cut, schema)


def _without(texts: pa.Array, words: Words, gone: np.ndarray) -> pa.Array:
    """The texts without some words, each taken out with the separators after it."""
    ends = np.append(words.start[1:], len(words.data))
    last = words.first[1:][words.counts > 0] - 1
    ends[last] = words.offsets[1:][words.counts > 0]
    step = np.zeros(len(words.data) + 1, np.int8)
    np.add.at(step, words.start[gone], -1)
    np.add.at(step, ends[gone], 1)
    keep = np.cumsum(step, dtype=np.int8)[:-1] == 0
    left = np.concatenate([[0], np.cumsum(keep)])[words.offsets]
    new = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(left.astype(np.int64)), pa.py_buffer(words.data[keep]))
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    return pa.compute.if_else(pa.compute.is_null(texts), pa.scalar(None, pa.string()), new.cast(pa.string()))
