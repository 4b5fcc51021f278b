"""Substring deduplication with suffix automata.

The text that documents share is split into reference shards. For each shard a suffix automaton
accepts every substring of its passages; each state keeps the smallest id of a document in which its
substrings occur. Streaming a text through the automaton gives its matching statistics, the length of
the longest match ending at each word, and where that reaches the threshold, the earliest owner.
Shards are not broadcast to all tasks: they grow with the corpus, so the texts are sent to them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from quarry.llm.repeats import remove_repeats

#: Consecutive words that count as a repeat.
LENGTH = 13


class SuffixAutomaton:
    """All substrings of the passages added so far, which must come in ascending order of ``doc``."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.size, self.doc = [0], [0], [0]

    def add(self, passage: list[int], doc: int) -> None:
        follow, link, size, docs = self.next, self.link, self.size, self.doc
        last = 0
        for word in passage:
            at = follow[last].get(word)
            if at is not None and size[at] == size[last] + 1:
                last = at
                continue
            if at is None:
                new = len(size)
                follow.append({})
                link.append(0)
                size.append(size[last] + 1)
                docs.append(doc)
                state = last
                while word not in follow[state]:
                    follow[state][word] = new
                    if not state:
                        state = -1
                        break
                    state = link[state]
                last = new
                if state < 0:
                    continue
                at = follow[state][word]
                if size[at] == size[state] + 1:
                    link[new] = at
                    continue
            else:
                new, state = -1, last
            copy = len(size)
            follow.append(dict(follow[at]))
            link.append(link[at])
            size.append(size[state] + 1)
            docs.append(docs[at])
            link[at] = copy
            if new < 0:
                last = copy
            else:
                link[new] = copy
            while follow[state].get(word) == at:
                follow[state][word] = copy
                if not state:
                    break
                state = link[state]

    def matches(self, text: list[int], length: int) -> Iterator[tuple[int, int]]:
        """For each word of ``text``, the longest match ending there (counted up to the states that
        hold ``length`` words) and the smallest document with its last ``length`` words."""
        follow, link, size, docs = self.next, self.link, self.size, self.doc
        state = matched = 0
        for word in text:
            while state and word not in follow[state]:
                state = link[state]
                matched = size[state]
            if word in follow[state]:
                state = follow[state][word]
                matched += 1
            while size[link[state]] >= length:
                state = link[state]
                matched = size[state]
            yield matched, docs[state]


def first_owners(words: np.ndarray, first: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """The smallest document that has each window of some passages, by one automaton."""
    text = np.unique(words, return_inverse=True)[1].tolist()
    bounds = first.tolist()
    automaton = SuffixAutomaton()
    for i, doc in enumerate(ids.tolist()):
        automaton.add(text[bounds[i]:bounds[i + 1]], doc)
    return np.array([doc for a, b in zip(bounds, bounds[1:]) for matched, doc in automaton.matches(text[a:b], length) if matched >= length], np.int64)


def remove_repeated_substrings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut out every run of ``length`` words or more that an earlier document has already.

    See ``remove_repeats`` for the columns and for null, empty and repeated rows.
    """
    return remove_repeats(docs, length, first_owners)
