"""Tokenizer comparison against a plain version that walks through the tokens of both."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import pytest

from quarry.llm import alignment
from quarry.llm.alignment import compare_tokenizers, spelling


def files() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def plainly(rows: list[tuple[int, str | None]]) -> dict[int, tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(files()[0]), SentencePieceProcessor(model_file=files()[1])
    first.encode_special_tokens = True
    spell = [lambda i, s=spelling(path): s.data[s.start[i]:s.start[i] + s.size[i]].tobytes() for path in files()]
    links, groups, holders, best = {}, {}, collections.Counter(), collections.Counter()
    for doc, text in rows:
        sides = [first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)] if text else [[], []]
        if any(b"".join(map(spell[k], sides[k])) != (" " + (text or "")).encode() for k in (0, 1)):
            sides = [[], []]
        spans = []
        for k, ids in enumerate(sides):
            at, own = 0, []
            for i in ids:
                own.append((at, at + len(spell[k](i)), i))
                at = own[-1][1]
            spans.append(own)
        links[doc] = [(a, b) for s, e, a in spans[0] for t, f, b in spans[1] if s < f and t < e]
        cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups[doc] = [[[i for s, e, i in own if low < e <= high] for own in spans] for low, high in zip([0, *cuts], cuts)]
        holders.update(set(links[doc]))
    for (a, _), n in holders.items():
        best[a] = max(best[a], n)
    digest = lambda g: hashlib.sha256(";".join("|".join(",".join(map(str, ids)) for ids in sides) for sides in g).encode()).hexdigest() if g else ""
    return {doc: (sum(len(g[0]) for g in groups[doc]), sum(len(g[1]) for g in groups[doc]), len(groups[doc]), len(links[doc]), digest(groups[doc]),
                  sum(holders[x] == best[x[0]] for x in links[doc]), sum(holders[x] for x in links[doc])) for doc, _ in rows}


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None]]:
    rng = random.Random(3)
    # Made-up text full of things that tokenizers treat in a special way.
    parts = [*"ab e,.'|<>\n\t \x00▁é你🎉ß　X09_-\x7fa", "<s>", "</s>", "<|endoftext|>", "<0x41>", "'s", "  ", "the ", "ing", " number"]
    return [(i, "".join(rng.choices(parts, k=rng.randrange(14)))) for i in range(1200)] + [(1200, None), (1201, ""), (1202, " "), (1203, "the same " * 300)]


@pytest.mark.parametrize("run_links", [2_000_000, 200])
def test_alignment_matches_a_plain_walk(spark, rows, monkeypatch, run_links):
    docs = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, n_a string").repartition(3)
    monkeypatch.setattr(alignment, "FAN_IN", 2)
    got = {r.doc_id: tuple(r)[1:] for r in compare_tokenizers(docs, *files(), run_links=run_links).collect()}
    assert got == plainly(rows)


def test_merged_runs_add_up():
    rng = random.Random(1)
    runs = [collections.Counter(rng.randrange(90_000) for _ in range(40_000)) for _ in range(5)]
    packed = [alignment._frames(*(alignment.np.array(x, "u8") for x in zip(*sorted(run.items())))) for run in runs]
    merged = {}
    for pairs, holders in alignment.merge([tuple(x) for x in packed]):
        assert not merged or pairs[0] > max(merged)
        merged.update(zip(pairs.tolist(), holders.tolist()))
    assert merged == dict(sum(runs, collections.Counter()))


def test_no_documents(spark):
    assert compare_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *files()).count() == 0
