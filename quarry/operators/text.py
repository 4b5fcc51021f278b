"""Term and proximity search over a text column.

Tokens are maximal runs of ASCII letters, ASCII digits and characters at or above U+0080, with
ASCII letters lower-cased (see ``quarry.functions.columns.tokens``). Matching runs row by row
on the token array, so a search is a filter plus a count: no shuffle of the text. For many searches over
the same texts, store their postings once and ask these.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions import columns as C
from quarry.operators.common import rank_top, scalar_row, stable


def postings(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc_id, pos, term) for every token occurrence; null or empty text gives no rows."""
    return docs.select(F.col(doc_id), F.posexplode(C.tokens(text)).alias("pos", "term"))


def has_term(text: str, term: str) -> Column:
    return F.array_contains(C.tokens(text), F.lit(C.fold_ascii(term)))


def positions(toks: Column, term: str) -> Column:
    """Sorted 0-based positions of ``term`` in a token array."""
    folded = F.lit(C.fold_ascii(term))
    marked = F.transform(toks, lambda t, i: F.when(t == folded, i))
    return F.filter(marked, lambda i: i.isNotNull())


def near_in(toks: Column, a: str, b: str, distance: int = 5) -> Column:
    """True when some ``a`` and some ``b`` token are 1 to ``distance + 1`` positions apart."""
    pa, pb = positions(toks, a), positions(toks, b)
    return F.exists(pa, lambda x: F.exists(pb, lambda y: F.abs(x - y).between(1, distance + 1)))


def near(text: str, a: str, b: str, distance: int = 5) -> Column:
    return near_in(C.tokens(text), a, b, distance)


def count_term_matches(docs: DataFrame, doc_id: str, text: str, term: str) -> DataFrame:
    """One row: the folded term and the number of distinct documents containing it."""
    hits = docs.filter(has_term(text, term)).select(doc_id).distinct()
    return hits.agg(F.count(F.lit(1)).alias("films")).select(
        F.lit(C.fold_ascii(term)).alias("term"), "films")


def match_near(docs: DataFrame, doc_id: str, text: str, a: str, b: str, distance: int = 5) -> DataFrame:
    """Distinct documents with ``a`` near ``b``. Texts without both words are dropped by a cheap
    substring test on the ASCII-folded text before any tokenizing; the rest are tokenized once."""
    folded = C.ascii_lower(text)
    cheap = folded.contains(C.fold_ascii(a)) & folded.contains(C.fold_ascii(b))
    toks = docs.filter(cheap).select(doc_id, C.tokens(text).alias("_toks"))
    return toks.filter(near_in(F.col("_toks"), a, b, distance)).select(doc_id).distinct()


def indexed_term_matches(stored: DataFrame, doc_id: str, term: str) -> DataFrame:
    """``count_term_matches`` answered from ``postings`` that are stored in the order of their terms.

    The condition reaches the scan, where file and row group statistics skip all other terms.
    """
    hits = stored.where(F.col("term") == C.fold_ascii(term)).select(doc_id).distinct()
    return hits.agg(F.count(F.lit(1)).alias("films")).select(F.lit(C.fold_ascii(term)).alias("term"), "films")


def indexed_near(stored: DataFrame, doc_id: str, a: str, b: str, distance: int = 5) -> DataFrame:
    """``match_near`` answered from stored ``postings``, of which only the two terms' rows are read.

    In the order of their positions, the nearest two uses of different terms are neighbours.
    """
    terms = sorted({C.fold_ascii(a), C.fold_ascii(b)})
    uses = stored.where(F.col("term").isin(terms)).select(doc_id, "pos", "term")
    order = Window.partitionBy(doc_id).orderBy("pos")
    other = F.lit(True) if len(terms) == 1 else F.col("term") != F.lag("term").over(order)
    near_before = (F.col("pos") - F.lag("pos").over(order)).between(1, distance + 1) & other
    return uses.select(doc_id, near_before.alias("_near")).where("_near").select(doc_id).distinct()


def query_terms(query: str) -> list[str]:
    """The different terms of a query, cut like texts, in sorted order."""
    return sorted({C.fold_ascii(t) for t in re.findall("[A-Za-z0-9\u0080-\U0010FFFF]+", query)})


def most_relevant(docs: DataFrame, doc_id: str, text: str, query: str, k: int = 10,
                  saturation: float = 1.2, length_share: float = 0.75) -> DataFrame:
    """The ``k`` documents that have every term of ``query`` and fit it best: (rank, doc_id, relevance).

    Relevance is BM25: rare terms and frequent use count more, long texts less. Rows sharing an id are
    copies and count once. Texts are tokenized once and only their term counts are kept; equal scores
    (to 9 decimals) go by id. A query without terms gives no rows.
    """
    terms = query_terms(query)
    uses = [f"_f{i}" for i in range(len(terms))]
    toks = docs.select(doc_id, C.tokens(text).alias("_toks"))
    counts = toks.select(doc_id, F.size("_toks").alias("_length"), *[
        F.size(positions(F.col("_toks"), term)).alias(f) for f, term in zip(uses, terms)])
    counts = stable(counts.dropDuplicates([doc_id])).where("_length > 0")
    stats = scalar_row(counts.agg(F.count(F.lit(1)).alias("n"), F.avg("_length").alias("length"),
                                  *[F.count_if(F.col(f) > 0).alias(f) for f in uses]))
    relevance = F.lit(0.0)
    norm = saturation * (1 - length_share + length_share * F.col("_length") / F.lit(stats["length"]))
    for f in uses:
        rarity = math.log(1 + (stats["n"] - stats[f] + 0.5) / (stats[f] + 0.5))
        relevance = relevance + rarity * (saturation + 1) * F.col(f) / (F.col(f) + norm)
    matches = counts.where(F.forall(F.array(*[F.col(f) for f in uses]), lambda n: n > 0) if uses else F.lit(False))
    scored = matches.select(doc_id, relevance.alias("relevance"))
    return rank_top(scored, [F.round("relevance", 9).desc(), F.col(doc_id)], k).select("rank", doc_id, "relevance")
