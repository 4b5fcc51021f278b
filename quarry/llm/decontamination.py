"""Benchmark decontamination over a positional inverted index.

The index is split by documents: each shard holds the words of a run of whole documents as postings,
that is, for every distinct word the sorted positions where it stands. A phrase is looked up in a
shard by its rarest word: the positions of that word, moved back by its offset in the phrase, are
where the phrase may begin, and the postings of the other words, moved likewise, must contain them.
No posting list ever leaves its shard, so frequent words cost no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.storage import stored
from quarry.llm.words import PUNCTUATION, Words, pieces, span_hashes, spread

#: Consecutive words that make a match; shorter items match as a whole.
WINDOW = 10
#: Benchmark items are searched in groups of at most this many characters, each broadcast once.
GROUP_CHARS = 2_000_000
INDEX_SCHEMA = "docs binary, counts binary, terms binary, starts binary, positions binary"
HIT_SCHEMA = "doc_id long, item_id string, start long, stop long"


def build_index(docs: DataFrame) -> DataFrame:
    """Postings of all words of ``docs`` (doc_id, text), one row for each shard of documents.

    ``docs`` and ``counts`` list the shard's documents and their numbers of words. Positions run on
    through the shard. ``terms`` are sorted word hashes; term ``i`` stands at
    ``positions[starts[i]:starts[i + 1]]``. A null text has no words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                words = Words(piece.column("text"), PUNCTUATION, lower=True)
                order = np.argsort(words.hashes, kind="stable")
                ranked = words.hashes[order]
                first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(ranked) else np.empty(0, np.int64)
                parts = (piece.column("doc_id").to_numpy().astype(np.int64), words.counts.astype(np.int32), ranked[first],
                         np.append(first, len(ranked)).astype(np.int32), order.astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in parts], names=[c.split()[0] for c in INDEX_SCHEMA.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, INDEX_SCHEMA)


class Shard:
    """One row of the index, unpacked."""

    def __init__(self, row: dict):
        self.docs, self.counts = np.frombuffer(row["docs"], np.int64), np.frombuffer(row["counts"], np.int32)
        self.terms, self.starts = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["starts"], np.int32)
        self.positions = np.frombuffer(row["positions"], np.int32)
        self.first = np.concatenate([[0], np.cumsum(self.counts, dtype=np.int64)])

    def lookup(self, terms: np.ndarray) -> np.ndarray:
        """The number of each term in this shard, -1 where it does not occur."""
        at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        return np.where(self.terms[at] == terms, at, -1) if len(self.terms) else np.full(len(terms), -1)

    def phrases(self, terms: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where whole phrases occur: phrase numbers and the positions where they begin.

        Phrase ``i`` is ``terms[first[i]:first[i + 1]]``. Only phrases whose words all occur are
        followed, from their rarest word on.
        """
        length = np.diff(first)
        number = self.lookup(terms)
        often = np.where(number >= 0, np.diff(self.starts)[number] if len(self.terms) else 0, 0)
        live = np.flatnonzero(np.minimum.reduceat(often, first[:-1]) > 0) if len(length) else np.empty(0, np.int64)
        if not len(live):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        word = np.full(len(self.positions), -1, np.int32)  # where a posting list has a position, in one step
        word[self.positions] = np.repeat(np.arange(len(self.terms), dtype=np.int32), np.diff(self.starts))
        rank = np.argsort(often[spread(first[live], length[live])] + np.repeat(np.arange(len(live)), length[live]) * (len(self.positions) + 1), kind="stable")
        bounds = np.concatenate([[0], np.cumsum(length[live])])
        rarest = spread(first[live], length[live])[rank[bounds[:-1]]]
        lists = np.diff(self.starts)[number[rarest]]
        begin = self.positions[spread(self.starts[number[rarest]].astype(np.int64), lists)] - np.repeat(rarest - first[live], lists)
        phrase = np.repeat(live, lists)
        good = (begin >= 0) & (begin + length[phrase] <= len(self.positions))
        phrase, begin = phrase[good], begin[good].astype(np.int64)
        step = 1
        while len(phrase) and (length[phrase] > step).any():
            at = np.searchsorted(live, phrase)
            more = length[phrase] > step
            other = spread(first[live], length[live])[rank[bounds[at] + np.where(more, step, 0)]]
            keep = word[begin + other - first[phrase]] == number[other]
            phrase, begin, step = phrase[keep], begin[keep], step + 1
        doc = np.searchsorted(self.first, begin, side="right")
        inside = begin + length[phrase] <= self.first[doc]
        return phrase[inside], begin[inside]


def item_windows(texts: pa.Array, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of some items as word hashes: the words, their bounds, and each one's item."""
    words = Words(texts, PUNCTUATION, lower=True)
    length = np.minimum(words.counts, window)
    per = np.where(length > 0, words.counts - length + 1, 0)
    item = np.repeat(np.arange(len(per)), per)
    start = spread(words.first[:-1], per)
    first = np.concatenate([[0], np.cumsum(length[item])])
    terms = words.hashes[spread(start, length[item])]
    _, once = np.unique(np.stack([item.astype(np.uint64), span_hashes(terms, first[:-1], first[1:], 0xD1342543DE82EF95)]), axis=1, return_index=True)
    once.sort()
    return terms[spread(first[once], length[item[once]])], np.concatenate([[0], np.cumsum(length[item[once]])]), item[once]


def find_phrases(index: DataFrame, items: DataFrame, window: int = WINDOW, group_chars: int = GROUP_CHARS) -> DataFrame:
    """Exact matches of the items' windows: doc_id, item_id and the hit words start .. stop - 1.

    Matches that overlap or touch are merged for each document and item. The items (item_id, text)
    are searched in groups of at most ``group_chars`` characters (or one item), so that what is sent
    to the executors at a time is bounded; each group is one pass over the index.
    """
    spark = index.sparkSession
    found = spark.createDataFrame([], HIT_SCHEMA)
    for group in _groups(items, group_chars):
        terms, first, item = item_windows(group.column("text").combine_chunks(), window)
        shared = spark.sparkContext.broadcast((terms, first, item, np.array(group.column("item_id").to_pylist(), dtype=object)))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            terms, first, item, names = shared.value
            for batch in batches:
                for row in range(batch.num_rows):
                    shard = Shard(batch.slice(row, 1).to_pylist()[0])
                    phrase, begin = shard.phrases(terms, first)
                    if len(phrase):
                        yield _merged(shard, item[phrase], begin, begin + np.diff(first)[phrase], names)

        found = found.unionAll(index.mapInArrow(run, HIT_SCHEMA))
    return found


def _groups(items: DataFrame, group_chars: int) -> Iterator[pa.Table]:
    """The items in id order, a bounded group at a time."""
    group, size = [], 0
    for row in items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("text is not null").toLocalIterator():
        if group and size + len(row["text"]) > group_chars:
            yield pa.Table.from_pylist(group)
            group, size = [], 0
        group.append(row.asDict())
        size += len(row["text"])
    if group:
        yield pa.Table.from_pylist(group)


def _merged(shard: Shard, item: np.ndarray, begin: np.ndarray, end: np.ndarray, names: np.ndarray) -> pa.RecordBatch:
    """Hits of one shard as spans of words of their documents, without overlaps."""
    doc = np.searchsorted(shard.first, begin, side="right") - 1
    order = np.lexsort((begin, item, doc))
    doc, item, begin, end = doc[order], item[order], begin[order], end[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (begin[1:] > end[:-1])
    at = np.flatnonzero(new)
    stop = np.maximum.reduceat(end, at)
    base = shard.first[doc[at]]
    return pa.RecordBatch.from_arrays([pa.array(shard.docs[doc[at]]), pa.array(names[item[at]], pa.string()), pa.array(begin[at] - base), pa.array(stop - base)],
                                      names=["doc_id", "item_id", "start", "stop"])


def find_near(index: DataFrame, terms: list[str], distance: int) -> DataFrame:
    """Proximity matches: doc_id and the first place where all ``terms`` stand within ``distance`` words.

    ``start`` is the position of the earliest of them; each document appears at most once.
    """
    wanted = np.unique(Words(pa.array(terms), PUNCTUATION, lower=True).hashes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = Shard(batch.slice(row, 1).to_pylist()[0])
                number = shard.lookup(wanted)
                if not len(wanted) or (number < 0).any():
                    continue
                lists = sorted((shard.positions[shard.starts[n]:shard.starts[n + 1]].astype(np.int64) for n in number), key=len)
                rarest = lists[0]
                near = [p[np.searchsorted(rarest, p + distance, side="right") > np.searchsorted(rarest, p - distance)] for p in lists]
                place = np.concatenate(near)
                order = np.argsort(place)
                place, term = place[order], np.repeat(np.arange(len(near)), list(map(len, near)))[order]
                # The latest occurrence of every term up to each place; the earliest of them opens the window.
                low = np.min([np.maximum.accumulate(np.where(term == k, place, -1)) for k in range(len(near))], axis=0)
                doc = np.searchsorted(shard.first, place, side="right") - 1
                good = (low >= shard.first[doc]) & (place - low <= distance)
                doc, low = doc[good], low[good]
                once, at = np.unique(doc, return_index=True)
                yield pa.RecordBatch.from_arrays([pa.array(shard.docs[once]), pa.array(low[at] - shard.first[once])], names=["doc_id", "start"])

    return index.mapInArrow(run, "doc_id long, start long")


def word_counts(index: DataFrame) -> DataFrame:
    """doc_id and n_words of every indexed document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, counts in zip(batch.column("docs").to_pylist(), batch.column("counts").to_pylist()):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(docs, np.int64)), pa.array(np.frombuffer(counts, np.int32).astype(np.int64))], names=["doc_id", "n_words"])

    return index.select("docs", "counts").mapInArrow(run, "doc_id long, n_words long")


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """For every document how many of its words lie in windows of benchmark items, and of which.

    The index is written to the job's shared folder. Returns doc_id, n_words, n_hit, item_ids
    (sorted as text) and contaminated. Repeated item ids count once.
    """
    index = stored(build_index(docs), "postings")
    hits = find_phrases(index, items)
    # Words covered by several items count once: a span counts from the end of what came before it.
    before = Window.partitionBy("doc_id").orderBy("start", "stop", "item_id").rowsBetween(Window.unboundedPreceding, -1)
    own = (hits.withColumn("_to", F.coalesce(F.max("stop").over(before), F.lit(0)))
           .groupBy("doc_id").agg(F.sum(F.greatest(F.col("stop") - F.greatest("start", "_to"), F.lit(0))).alias("n_hit"),
                                  F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    return (word_counts(index).join(own, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
            .withColumn("contaminated", F.col("n_hit") > 0))
