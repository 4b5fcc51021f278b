"""The corpus operators against plain versions of the same rules, on small rows made up here."""

from __future__ import annotations

import collections
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from quarry.llm import automata, suffixes
from quarry.llm.decontamination import build_index, contamination, find_near
from quarry.llm.encoding import Encoder
from quarry.llm.factorization import fit_quality, score_quality
from quarry.llm.language import fit_languages, identify
from quarry.llm.minhash import near_duplicates
from quarry.llm.packing import pack_histogram, pack_runs, token_runs
from quarry.llm.rules import COUNTS, apply_rules, fit_rules
from quarry.llm.tokens import encode_texts, pack, tokenize_to_files, unpack
from quarry.llm.toxicity import fit_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, score string, n_words string"


def made_up_texts() -> list[str | None]:
    """Random words with shared passages, exact and near copies, and odd texts."""
    rng = random.Random(4)
    word = lambda: rng.choice("abcdefgh") + rng.choice(["on", "él", "ir", "us", "at"]) + str(rng.randrange(60))
    passage = [word() for _ in range(70)]
    texts: list[str | None] = [None, "", " \n ", "a", "a", "One two", "one  TWO", "x " * 400, "x " * 390, "... !!!", "né e　 b", "tail \t\n"]
    for i in range(60):
        words = [word() for _ in range(rng.randrange(20, 160))]
        if i % 4 == 0:
            words[10:10] = passage[i % 5:60 + i % 7]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
        if i % 6 == 0:
            texts += [texts[-1], " ".join(words[3:])]
        if i % 7 == 0:
            words[len(words) // 2] = word()
            texts.append(" ".join(words))
    return texts


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None]]:
    return [(7 * i % 1009, text) for i, text in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "own", "own") for i, t in rows], SCHEMA).repartition(3).cache()


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def without_repeats(rows, length: int) -> dict[int, tuple[int, int, bytes]]:
    first: dict[tuple, int] = {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        w = words_of(text)
        for k in range(len(w) - length + 1):
            first.setdefault(tuple(w[k:k + length]), i)
    out = {}
    for i, text in rows:
        w = words_of(text)
        gone = {k + j for k in range(len(w) - length + 1) if first[tuple(w[k:k + length])] < i for j in range(length)}
        out[i] = (len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone))
    return out


@pytest.mark.parametrize("remove, length", [(automata.remove_repeated_substrings, 13), (automata.remove_repeated_substrings, 3),
                                            (suffixes.remove_repeated_passages, 50), (suffixes.remove_repeated_passages, 6)])
def test_repeats_are_cut(docs, rows, remove, length):
    cut = remove(docs, length)
    assert cut.columns == ["doc_id", "text", "score", "n_words", "n_removed"]
    got = {r.doc_id: (r.n_words, r.n_removed, b" ".join(words_of(r.text))) for r in cut.collect()}
    assert got == without_repeats(rows, length)


def test_repeats_are_cut_from_one_partition_with_any_column_names(spark, rows):
    docs = spark.createDataFrame([(i, t, "own", "own") for i, t in rows], "doc_id long, text string, _row string, _block string").coalesce(1)
    cut = suffixes.remove_repeated_passages(docs, 6)
    assert cut.columns == ["doc_id", "text", "_row", "_block", "n_words", "n_removed"]
    assert {r.doc_id: (r.n_words, r.n_removed, b" ".join(words_of(r.text))) for r in cut.collect()} == without_repeats(rows, 6)


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {i: new if g == old else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_near_duplicates_miss_no_pair_at_the_limit(spark):
    texts, group = [], []
    for union in (4, 8, 12, 20, 40):
        for n in range(300):
            words = [f"u{union}n{n}w{k}" for k in range(union + 4)]
            # The second text has exactly three quarters of the first one's shingles, the third too few of either.
            texts += [" ".join(words), " ".join(words[:union * 3 // 4 + 4]), " ".join(words[:union // 2 + 4])]
            group += [len(texts) - 3, len(texts) - 3, len(texts) - 1]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert got == dict(enumerate(group))


def test_texts_in_unknown_languages_go(spark):
    rng = random.Random(8)
    # Made-up languages: each text strings together syllables of its own language.
    syllables = {"aa": "the ing and tion er ou wh ly", "bb": "sch ung ein ich über keit der ß", "cc": "ków się prz nie czy łem dzi ość"}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang].split(), k=2)) for _ in range(40))
    rows = [(i, text(lang), lang if lang != "cc" else None) for i, lang in enumerate(["aa", "bb"] * 40 + ["cc"] * 10)]
    rows += [(100, "theing 4000 1234 5678 +1 200 555 0100 a@b.example", "aa"), (101, "12 34", "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in keep_known_languages(spark, docs, "").collect()) == [*range(80), 100]


def test_contamination_and_proximity(spark):
    item = "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11 w12"
    texts = {1: "So: W1, w2 w3 w4-w5 w6 w7 w8 w9 w10! w11 end", 2: "w1 w2 w3 w4 w5 w6 w7 w8 w9 zz w10", 3: None, 4: "Short one. short ONE", 5: "w3 w4 x w5"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = spark.createDataFrame([("b", item), ("a", "short one"), ("c", None), ("d", ""), ("a10", item)], "item_id string, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in contamination(docs, items).collect()}
    assert got == {1: (13, 11, ["a10", "b"], True), 2: (11, 0, [], False), 3: (0, 0, [], False), 4: (4, 4, ["a"], True), 5: (4, 0, [], False)}
    near = lambda distance: {(r.doc_id, r.start) for r in find_near(build_index(docs), ["w3", "w5"], distance).collect()}
    assert near(2) == {(1, 3), (2, 2)} and near(3) == {(1, 3), (2, 2), (5, 0)}


def test_numbers_survive_packing():
    numbers = np.array([0, 1, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1] * 3, np.uint32)
    for n in range(len(numbers)):
        assert (unpack(*pack(numbers[:n]), n) == numbers[:n]).all()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_hold_whole_texts(spark, docs, rows, tmp_path, name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer, start, want = Tokenizer.from_file(path), 0, {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    got = tokenize_to_files(docs, path, 2, str(tmp_path / "tokens"))
    assert {r.doc_id: (r.start, r.n_tokens, zlib.crc32(r.ids)) for r in got.collect()} == want


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_with_accents_are_encoded_once(name, monkeypatch):
    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    texts = ["caf\u00e9 ol\u00e9 caf\u00e9 ol\u00e9", "ol\u00e9 \u0434\u0430 caf\u00e9", "a\u00a0 b\u3000 c\u2003 d", "\u00e9 \u0301e \u0085 x\u00d7 y"]
    wanted = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, first = encoder.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == wanted
    asked = []
    monkeypatch.setattr(encoder, "encode_pieces", lambda pieces: asked.extend(pieces) or [[0]] * len(pieces))
    encoder.forget()
    encoder.encode(pa.array(texts[:1]))
    assert sorted(asked) == [" caf\u00e9", " ol\u00e9", "caf\u00e9"]


def test_runs_fill_sequences_without_gaps(docs):
    encoded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 0)
    runs = pack_runs(token_runs(encoded, 100).drop("ids"), 100).toPandas()
    assert runs.groupby("doc_id").length.sum().to_dict() == {r.doc_id: r.n_ids for r in encoded.collect()}
    runs = runs.sort_values(["sequence_id", "offset"])
    assert (runs.offset == runs.groupby("sequence_id").length.cumsum() - runs.length).all()
    assert runs.groupby("sequence_id").length.sum().max() <= 100
    assert runs.sequence_id.nunique() <= 1.05 * runs.length.sum() / 100 + 1


@pytest.mark.parametrize("lengths, counts", [([2048], [10**9]), ([700, 1348], [10**6, 10**6]), ([1, 5, 2043], [3, 2, 10**7]), ([1025], [7])])
def test_patterns_hold_exactly_the_runs(lengths, counts):
    plan, held = pack_histogram(np.array(lengths), np.array(counts)), collections.Counter()
    for times, load in plan:
        assert sum(length * uses for length, uses in load.items()) <= 2048
        held.update({length: times * uses for length, uses in load.items()})
    assert held == dict(zip(lengths, counts))
    assert sum(times for times, _ in plan) <= max(-(-np.dot(lengths, counts) // 2048), sum(n for x, n in zip(lengths, counts) if x > 1024)) + 1


def test_rule_counts(docs, rows):
    def plain(text: str | None) -> tuple:
        w, lines, seen, again = words_of(text), (text or "").split("\n"), set(), 0
        for line in lines:
            again += bool(line.encode().split()) and line in seen
            seen.add(line)
        often = collections.Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        repeat = {k + j for k in range(len(w) - 2) if often[tuple(w[k:k + 3])] > 1 for j in range(3)}
        return len(w), sum(len(x.decode()) for x in w), sum(c in "#*$%&|<>" for c in text or ""), again, len(repeat)

    judged = apply_rules(docs, fit_rules(docs.limit(0).withColumn("good", F.lit(1)), "good"))
    got = {r.doc_id: r for r in judged.collect()}
    assert {i: tuple(r[c] for c in COUNTS) for i, r in got.items()} == {i: plain(t) for i, t in rows}
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and r.kept <= (not r.base_failed) for r in got.values())


def labelled(spark, n: int = 240):
    """Made-up texts in two alphabets of words; label 1 marks those with a certain word."""
    rng, out = random.Random(8), []
    for i in range(n):
        words = [rng.choice(["the", "and", "of", "house"] if i % 2 else ["der", "und", "von", "haus"]) + rng.choice(["", "s", "x"]) for _ in range(60)]
        if i % 3 == 0:
            words[rng.randrange(60)] = "awful"
        out.append((i, " ".join(words), int(i % 3 == 0), "en" if i % 2 else "de"))
    return spark.createDataFrame(out, "doc_id long, text string, label int, lang string")


def test_classifiers_learn_and_score_odd_texts(spark, docs):
    data = labelled(spark)
    train, rest = data.where("doc_id < 160"), data.where("doc_id >= 160")
    languages = fit_languages(train)
    assert identify(rest, languages).where("lang_pred <> lang").count() == 0
    odd = {r.doc_id: r.lang_pred for r in identify(docs, languages).collect()}
    assert [odd[7 * i] for i in (0, 1, 2, 9)] == ["und"] * 4
    toxic, quality = fit_toxicity(train, "label", languages), fit_quality(train, "label")
    for scored in (score_toxicity(rest, toxic), score_quality(rest, quality)):
        right = scored.selectExpr("avg(cast((score >= 0.3) = (label = 1) as int)) AS share").first().share
        assert right >= 0.9
    for scored in (score_toxicity(docs, toxic), score_quality(docs, quality)):
        assert scored.where("score between 0 and 1").count() == docs.count()


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA + ", label int, lang string")
    items = spark.createDataFrame([], "item_id long, text string")
    languages = fit_languages(none)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (automata.remove_repeated_substrings(none), suffixes.remove_repeated_passages(none), near_duplicates(none), contamination(none, items),
                   identify(none, languages), score_toxicity(none, fit_toxicity(none, "label", languages)), score_quality(none, fit_quality(none, "label")),
                   tokenize_to_files(none, path, 0, str(tmp_path / "none")), pack_runs(token_runs(encode_texts(none, path, 0)))):
        assert result.count() == 0


def test_null_texts_in_arrow():
    from quarry.llm.words import Words

    words = Words(pa.array([None, "a b", "", "b"]))
    assert words.counts.tolist() == [0, 2, 0, 1] and words.hashes[1] == words.hashes[2]
