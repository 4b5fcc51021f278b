"""Deduplication of long passages with sparse suffix arrays.

Only suffixes that begin at content-selected places are kept: the anchors, one in every so many
words, which fall on the same words wherever a passage is repeated. The suffixes are sorted, and the
common prefix of neighbours tells how far matches reach to the right of an anchor; comparing the words
before the anchor extends them to the left.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from quarry.llm.repeats import anchors, remove_repeats
from quarry.llm.words import span_hashes

#: Consecutive words that count as a repeated passage.
LENGTH = 50


def first_owners(words: np.ndarray, first: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """The smallest document that has each window of some passages, by a sparse suffix array."""
    begin, anchor, _ = anchors(words, first, length)
    if not len(begin):
        return np.empty(0, np.int64)
    owner = np.repeat(np.arange(len(ids)), np.maximum(np.diff(first) - length + 1, 0))
    places, suffix = np.unique(anchor, return_inverse=True)
    rank = np.append(np.unique(words, return_inverse=True)[1].astype(np.int32) + 1, 0)
    end = first[1:][np.searchsorted(first, places, side="right") - 1]
    reach = places[:, None] + np.arange(length)
    text = rank[np.where(reach < end[:, None], reach, len(words))]
    order = np.lexsort(text.T[::-1])
    same = text[order[1:]] == text[order[:-1]]
    common = np.where(same.all(1), length, same.argmin(1))
    result = np.empty(len(begin), np.int64)
    before = anchor - begin
    by_offset = np.argsort(before, kind="stable")
    cuts = np.searchsorted(before[by_offset], np.arange(before.max() + 2))
    run = np.empty(len(places), np.int64)
    for left, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a == b:
            continue
        own = by_offset[a:b]
        # Suffixes whose neighbours agree on the words that the window has from the anchor on.
        run[order] = np.concatenate([[0], np.cumsum(common < length - left)])
        left_words = span_hashes(words, begin[own], anchor[own], 0xD1342543DE82EF95)
        key = np.stack([run[suffix[own]].astype(np.uint64), left_words], 1)
        group = np.unique(key.view([("run", np.uint64), ("left", np.uint64)]).ravel(), return_inverse=True)[1]
        least = np.full(group.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, group, ids[owner[own]])
        result[own] = least[group]
    return result


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut out every passage of ``length`` words or more that an earlier document has already.

    See ``remove_repeats`` for the columns and for null, empty and repeated rows.
    """
    return remove_repeats(docs, length, first_owners)
