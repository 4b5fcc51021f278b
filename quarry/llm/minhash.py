"""Near-duplicate detection with HyperMinHash signatures.

A document is the set of its word shingles. One hash of each shingle picks a register and competes
there for the smallest value, of which only the number of leading zeros and the next ten bits are kept.
Documents that agree in a band of registers become candidates. Bands miss a few similar pairs, so
documents that share one of their rarest shingles are candidates too, which leaves out no similar pair.
Candidates that hang together form a cluster. Inside it the registers give an estimate of every pair's
similarity, corrected for registers that agree by chance. Pairs that are likely similar are compared on
their full sets first. Of the others only those are left to compare that these links didn't connect and whose
signatures don't prove them too different. Only links confirmed on full sets connect documents.

Documents with equal sets are reduced to one before all this, so copies are never paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.components import components
from quarry.llm.sieve import Sieve, sifted
from quarry.llm.storage import stored
from quarry.llm.training import row_sums
from quarry.llm.words import Words, mix, pieces, span_hashes, spread

SHINGLE = 5
#: Least similarity of two linked documents, in hundredths.
PERCENT = 75
REGISTERS = 128
#: Each band reads six registers.
BANDS = np.random.default_rng(48).integers(0, REGISTERS, (48, 6))
MANTISSA = 10
#: Pairs estimated to be this much less similar than asked, in hundredths, are still compared first.
MARGIN = 10
#: Documents with one set are joined with it in so many parts.
COPY_PARTS = 16
#: Clusters are compared in blocks of about this many shingles.
BLOCK_SHINGLES = 1_000_000
#: Documents send their shingles to be counted in runs of about this many.
RUN_SHINGLES = 500_000
#: Shingles are counted in parts of about this many.
PART_SHINGLES = 2_000_000


def shingle_sets(texts: pa.Array, length: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as sorted hashes, with their bounds.

    A text with fewer words is one shingle; a text without words has none.
    """
    words = Words(texts, lower=True)
    size = np.minimum(words.counts, length)
    per = np.where(size > 0, words.counts - size + 1, 0)
    start = spread(words.first[:-1], per)
    owner = np.repeat(np.arange(len(per)), per)
    value = span_hashes(words.hashes, start, start + size[owner], 0xD1342543DE82EF95)
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], np.searchsorted(owner[new], np.arange(len(per) + 1))


def registers(value: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The signature of each set: a row of registers, 0 where no shingle fell.

    Larger register values stand for smaller hashes.
    """
    part, power = np.frexp((value >> np.uint64(7)).astype(np.float64) + 0.5)
    zeros = 58 - power
    code = (zeros << MANTISSA) + ((1 << MANTISSA) - 1 - ((2 * part - 1) * (1 << MANTISSA)).astype(np.int64))
    out = np.zeros((len(first) - 1) * REGISTERS, np.uint16)
    at = np.repeat(np.arange(len(first) - 1), np.diff(first)) * REGISTERS + (value & np.uint64(REGISTERS - 1)).astype(np.int64)
    np.maximum.at(out, at, code.astype(np.uint16))
    return out.reshape(-1, REGISTERS)


def _chance_agreement() -> np.ndarray:
    """In how many registers two sets without a common shingle agree, by the binary logarithms of their sizes.

    Registers agree if both smallest hashes have as many leading zeros and the same mantissa.
    """
    edge = 2.0 ** -np.arange(1, 58)
    per = 2.0 ** np.arange(40)[:, None] / REGISTERS
    # The chance that the smallest of so many hashes lies in one certain step of the mantissa above each edge.
    step = np.exp(-1.5 * per * edge) * -np.expm1(-per * edge / (1 << MANTISSA))
    return REGISTERS * (1 << MANTISSA) * step @ step.T


CHANCE = _chance_agreement()


def estimated_similarity(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The Jaccard similarity of a set with some others, from their registers and numbers of shingles."""
    used = ((others > 0) | (one > 0)).sum(1)
    agree = ((others == one) & (one > 0)).sum(1)
    chance = CHANCE[int(np.log2(size)), np.log2(sizes).astype(np.int64)]
    return np.clip((agree - chance) / (used - chance), 0, 1)


def least_difference(one: np.ndarray, counts: np.ndarray, others: np.ndarray, other_counts: np.ndarray) -> np.ndarray:
    """The least number of shingles that only one of two sets has, for a set and each of some others.

    ``counts`` tells how many shingles fell to each register. Where they are equal but the registers
    differ, each set has a shingle there that the other lacks.
    """
    apart = np.abs(other_counts - counts)
    return np.where(apart > 0, apart, 2 * (one != others)).sum(1)


def bands(signature: np.ndarray) -> np.ndarray:
    """The keys of every band of every signature.

    An empty register stands for the next one in use, so that bands of small sets are no easier to
    share than those of large ones.
    """
    twice = np.tile(signature > 0, 2)
    nearest = np.where(twice, np.arange(2 * REGISTERS), 2 * REGISTERS)
    nearest = np.minimum.accumulate(nearest[:, ::-1], axis=1)[:, ::-1][:, :REGISTERS]
    full = np.take_along_axis(signature, nearest % REGISTERS, 1).astype(np.uint64) << np.uint64(8) | (nearest % REGISTERS).astype(np.uint64)
    key = np.zeros((len(signature), len(BANDS)), np.uint64)
    for register in BANDS.T:
        key = mix(key + full[:, register] + np.uint64(1))
    return mix(key + np.arange(len(BANDS), dtype=np.uint64))


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, two sums that identify the set, and the registers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                value, first = shingle_sets(piece.column("text"))
                sums = [row_sums(x, first).view(np.int64) for x in (value, mix(value ^ np.uint64(0x5851F42D4C957F2D)))]
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(np.diff(first)), *map(pa.array, sums),
                                                  pa.array([r.tobytes() for r in registers(value, first)], pa.binary())],
                                                 names=["doc_id", "n_shingles", "set_a", "set_b", "registers"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, registers binary")


def key_links(key: np.ndarray, doc: np.ndarray) -> pa.RecordBatch:
    """Rows of ``key``, ``doc`` and ``near`` for documents that have keys.

    The first document of each key stands for it with ``near`` empty, and the others are linked to
    that one, so that a key shared by very many documents sends one row for each batch.
    """
    order = np.lexsort((doc, key))
    key, doc = key[order], doc[order]
    lead = np.ones(len(key), bool)
    lead[1:] = key[1:] != key[:-1]
    near = doc[np.flatnonzero(lead)][np.cumsum(lead) - 1]
    return pa.RecordBatch.from_arrays([pa.array(np.where(lead, key, mix(doc.astype(np.uint64))).view(np.int64)), pa.array(doc), pa.array(near, mask=lead)], names=["key", "doc", "near"])


def band_keys(distinct: DataFrame) -> DataFrame:
    """Links of documents by the bands of their registers, as ``key_links`` gives them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                key = bands(np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS))
                yield key_links(key.ravel(), np.repeat(batch.column("doc_id").to_numpy(), key.shape[1]))

    return distinct.select("doc_id", "registers").mapInArrow(run, "key long, doc long, near long")


def rare_keys(docs: DataFrame, wanted: DataFrame, shingles: int, percent: int = PERCENT) -> DataFrame:
    """Links of the ``wanted`` documents by their rarest shingles, as ``key_links`` gives them.

    A few others may be among them. Two sets with ``percent`` of their union in common share at least that part of each. With all
    shingles in one order, the first one they share is therefore among the first
    ``size - ceil(size * percent / 100) + 1`` of both. The order starts with the rarest, and those that
    occur once link nothing, so that most documents send no key. ``shingles`` is about their number in all.

    Shingles are counted by 32 bits of their hash inside a part chosen by the others. Those that
    look alike count as one, which can only add candidates.
    """
    parts = shingles // PART_SHINGLES + 1
    sieve = Sieve(wanted, "doc_id")

    def send(number: int, ids: list[np.ndarray], sets: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        value, size = np.concatenate([v for v, _ in sets]), np.concatenate([np.diff(f) for _, f in sets])
        part = ((value >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        part, key = part[order], value[order].astype(np.uint32)
        row = np.repeat(np.arange(len(size), dtype=np.uint32), size)[order]
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
        spans = list(zip(cuts, cuts[1:]))
        members = np.stack([np.concatenate(ids), size]).tobytes()
        return pa.RecordBatch.from_arrays([pa.array(part[cuts[:-1]]), pa.array(np.full(len(spans), number)),
                                           pa.array([key[a:b].tobytes() for a, b in spans], pa.binary()), pa.array([row[a:b].tobytes() for a, b in spans], pa.binary()),
                                           pa.array([members] + [None] * (len(spans) - 1), pa.binary())], names=["part", "run", "keys", "rows", "members"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, sets, held = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in map(sieve.sift, batches):
            for piece in pieces(batch):
                ids.append(piece.column("doc_id").to_numpy())
                sets.append(shingle_sets(piece.column("text")))
                held += len(sets[-1][0])
                if held >= RUN_SHINGLES:
                    yield send(number, ids, sets)
                    number, ids, sets, held = number + 1, [], [], 0
        if held:
            yield send(number, ids, sets)

    def shared(table: pa.Table) -> pa.Table:
        keys, rows = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.uint32) for c in ("keys", "rows"))
        bounds = np.concatenate([[0], np.cumsum([len(k) // 4 for k in table.column("keys").to_pylist()])])
        order = np.argsort(keys)
        new = np.flatnonzero(np.diff(keys[order], prepend=keys[order[0]] ^ np.uint32(1)))
        times = np.diff(new, append=len(keys))
        count = np.empty(len(keys), np.uint32)
        count[order] = np.repeat(times, times)
        kept = [a + np.flatnonzero(count[a:b] > 1) for a, b in zip(bounds, bounds[1:])]
        return pa.table({c: table.column(c) for c in ("run", "part", "members")}
                        | {c: pa.array([x[k].tobytes() for k in kept], pa.binary()) for c, x in (("keys", keys), ("rows", rows), ("counts", count))})

    def choose(table: pa.Table) -> pa.Table:
        ids, size = np.frombuffer(next(m for m in table.column("members").to_pylist() if m is not None), np.int64).reshape(2, -1)
        key, row, count = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.uint32) for c in ("keys", "rows", "counts"))
        part = np.repeat(table.column("part").to_numpy(), [len(k) // 4 for k in table.column("keys").to_pylist()])
        key = part.astype(np.uint64) << np.uint64(32) | key
        have = np.bincount(row, minlength=len(ids))
        wanted = size + (-percent * size // 100) + 1 - (size - have)
        some = wanted[row] > 0
        key, row, count = key[some], row[some], count[some]
        order = np.lexsort((key, count, row))
        key, row = key[order], row[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < wanted[row]
        return pa.Table.from_batches([key_links(mix(key[first] ^ np.uint64(0x2545F4914F6CDD1D)), ids[row[first]])])

    sent = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), sieve.place("doc_id")).mapInArrow(runs, "part long, run long, keys binary, rows binary, members binary")
    counted = sent.groupBy("part").applyInArrow(shared, "run long, part long, members binary, keys binary, rows binary, counts binary")
    return counted.groupBy("run").applyInArrow(choose, "key long, doc long, near long")


def candidates(keys: DataFrame) -> DataFrame:
    """Links that connect all documents sharing a key, through the smallest of them."""
    to = F.coalesce("near", F.min(F.when(F.col("near").isNull(), F.col("doc"))).over(Window.partitionBy("key")))
    return keys.withColumn("to", to).where("doc > to").select("doc", "to").distinct()


def confirmed(docs: DataFrame, clusters: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links between similar documents of a cluster, enough of them to connect all that belong together.

    ``clusters`` has doc_id, n_shingles and cluster. Large clusters are cut into blocks, and each
    pair of blocks is a unit of work. Within a unit, a pair is passed over only if both are linked
    already or their sizes or signatures prove them too different.
    """
    # A signature takes as much room as some shingles, which counts where texts are short.
    room = F.sum(F.greatest("n_shingles", F.lit(REGISTERS)))
    parts = clusters.groupBy("cluster").agg(F.ceil(room / BLOCK_SHINGLES).cast("int").alias("parts"), room.alias("size"))
    units = parts.agg(F.coalesce(F.ceil(F.sum(F.col("parts") * F.col("size")) / BLOCK_SHINGLES), F.lit(1)).cast("int")).first()[0]
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    placed = (clusters.join(parts.drop("size"), "cluster").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("doc_id", "cluster", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
              .withColumn("unit", F.pmod(F.xxhash64("cluster", "low", "high"), F.lit(max(units, 1) * 4)).cast("int")))
    # Most documents are in no cluster, so their texts should not be shuffled for the join.
    texts = placed.join(sifted(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), clusters, "doc_id"), "doc_id")

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cluster", "ascending"), ("low", "ascending"), ("high", "ascending"), ("doc_id", "ascending")])
        ids, side = table.column("doc_id").to_numpy(), table.column("own").to_numpy()
        group = np.stack([table.column(c).to_numpy().astype(np.int64) for c in ("cluster", "low", "high")])
        cuts = [0, *(np.flatnonzero((group[:, 1:] != group[:, :-1]).any(0)) + 1), len(ids)]
        sets = [shingle_sets(piece.column("text")) for piece in pieces(table)]
        value = np.concatenate([v for v, _ in sets])
        first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(f) for _, f in sets]))])
        signature = registers(value, first)
        number = np.unique(value, return_inverse=True)[1]
        mark = np.zeros(len(number) + 1, np.int64)
        size, found = np.diff(first), []
        owner = np.repeat(np.arange(len(size)), size)
        counts = np.zeros((len(size), REGISTERS), np.int32)
        np.add.at(counts, (owner, (value & np.uint64(REGISTERS - 1)).astype(np.int64)), 1)
        for a, b in zip(cuts, cuts[1:]):
            joined = np.arange(b - a)
            across = group[1, a] != group[2, a]
            for x in range(a, b - 1):
                near = np.arange(x + 1, b)
                least, most = np.minimum(size[x], size[near]), np.maximum(size[x], size[near])
                near = near[(joined[near - a] != joined[x - a]) & (100 * least >= percent * most) & ((side[near] != side[x]) | (not across))]
                if len(near):
                    apart = least_difference(signature[x], counts[x], signature[near], counts[near])
                    near = near[(100 + percent) * apart <= (100 - percent) * (size[x] + size[near])]
                    likely = 100 * estimated_similarity(signature[x], size[x], signature[near], size[near]) >= percent - MARGIN
                for some in (near[likely], near[~likely]) if len(near) else ():
                    some = some[joined[some - a] != joined[x - a]]
                    if not len(some):
                        continue
                    mark[number[first[x]:first[x + 1]]] = 1
                    both = row_sums(mark[number[spread(first[some], size[some])]], np.concatenate([[0], np.cumsum(size[some])]))
                    mark[number[first[x]:first[x + 1]]] = 0
                    for y in some[100 * both >= percent * (size[x] + size[some] - both)]:
                        if joined[y - a] != joined[x - a]:
                            joined[joined == joined[y - a]] = joined[x - a]
                            found.append((ids[y], ids[x]))
        return pa.table({"doc": pa.array([x for x, _ in found], pa.int64()), "to": pa.array([y for _, y in found], pa.int64())})

    return texts.groupBy("unit").applyInArrow(link, "doc long, to long")


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    ``component_id`` is the smallest id that links lead to, and ``kept`` marks that document.
    Texts without words, null included, are linked with nothing. Rows that share a doc_id count as
    one document with the sets of all.
    """
    signed = stored(signatures(docs), "signatures")
    # Only sets that several documents have are joined, each in several parts, since one may belong to very many.
    classes = (signed.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
               .withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(COPY_PARTS - 1).cast("long")))))
    member = (signed.drop("registers").withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(COPY_PARTS)))
              .join(classes, ["set_a", "set_b", "_part"], "left").withColumn("first_id", F.coalesce("first_id", "doc_id")))
    member = stored(member.select("doc_id", "n_shingles", "first_id"), "classes")
    distinct = signed.where("n_shingles > 0").join(member.where("doc_id = first_id").select("doc_id").distinct(), "doc_id", "left_semi")
    shingles = distinct.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    # Copies that the sieve lets through do no harm, and texts need not be shuffled for a join.
    rare = rare_keys(docs, distinct, shingles, percent)
    clusters = components(candidates(band_keys(distinct).unionByName(rare)))
    clusters = clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")).unionByName(
        clusters.select(F.col("component").alias("doc_id"), F.col("component").alias("cluster")).distinct())
    clusters = stored(clusters.join(member.select("doc_id", "n_shingles"), "doc_id"), "clusters")
    joined = components(confirmed(docs, clusters, percent))
    component = F.coalesce("component", "first_id")
    return (member.join(joined.withColumnRenamed("node", "first_id"), "first_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")))
