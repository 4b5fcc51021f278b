"""Trend lines, ranked search, crawl backlog, components, spending report and outcome scores."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from quarry.operators import text
from quarry.plans import corpus, graph, learning, neighbours, records, search
from quarry.sources.responses import parse_page
from tests.conftest import assert_same, data_root, sf_dir

CASES = [
    (corpus.bigram_trend_chart, corpus.BIGRAM_TREND_CHART_SQL),
    (neighbours.crawl_backlog, neighbours.CRAWL_BACKLOG_SQL),
    (records.purchase_report, records.PURCHASE_REPORT_SQL),
    (search.search_films, search.SEARCH_FILMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, where):
    d = sf_dir("0.01") if where == "sf0.01" else f"{data_root()}/odd"
    assert_same(job(spark, d), sql, d)


def plain_components(nodes, edges):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            root[n] = n = root[root[n]]
        return n

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    found = {n: find(n) for n in nodes}
    sizes = {}
    for c in found.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {(n, c, sizes[c]) for n, c in found.items()}


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_link_components(spark, where):
    d = sf_dir("0.01") if where == "sf0.01" else f"{data_root()}/odd"
    rows = pq.read_table(f"{d}/links.parquet").to_pylist()
    want = plain_components({r[c] for r in rows for c in ("src", "dst")},
                            [(r["src"], r["dst"]) for r in rows if r["weight"] is not None and r["weight"] >= 5])
    got = graph.link_components(spark, d).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_search_ignores_case_order_and_repeats(spark):
    docs = spark.createDataFrame([(1, "red fox"), (1, "red fox"), (2, "fox, fox and a RED hen"), (3, "red"), (4, None), (5, "")], "id long, t string")
    found = text.most_relevant(docs, "id", "t", "red fox").collect()
    assert [r["rank"] for r in found] == [1, 2] and {r["id"] for r in found} == {1, 2}
    assert text.most_relevant(docs, "id", "t", "FOX red, Fox").collect() == found
    assert text.most_relevant(docs, "id", "t", " -!").collect() == []


# Bodies made up for the test.
PAGES = [
    ('{"results": [{"title": "a \\u00e9 \\"b\\"", "id": 7, "more": {"id": 9}}], "total_results": 41}', (41, [(7, 'a é "b"')])),
    (' {"total_results": "3", "results": [{"id": "7"}, null, {"id": 1.5, "title": 5}, {"id": true}]}\n', (None, [(None, None)] * 4)),
    ('{"results": []}', (None, [])),
    ('{"results": [{"id": 1, "title": "half \\ud83d"}]}', (None, [(1, "half \\ud83d")])),
    ('{"results": [{"id": 99999999999999999999999999999}]}', (None, [(None, None)])),
    *[(bad, (None, None)) for bad in (None, "", "{}", "[]", "<html>", '{"results": null, "total_results": 3}', '{"Results": []}',
                                      '{"results": []} x', '{"results": [{"id": 1}', "{'results': []}", '{"results": [NaN]}', "[" * 100_000)],
]


def test_pages_are_read_strictly():
    for body, (total, items) in PAGES:
        got = parse_page(body)
        assert (got[0], got[1] and [(i["id"], i["title"]) for i in got[1]]) == (total, items), body


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_crawled_pages_feed_the_similarity_jobs(spark, tmp_path, where):
    d = sf_dir("0.01") if where == "sf0.01" else f"{data_root()}/odd"
    got = neighbours.similarity_pages_from_crawl(spark, d, str(tmp_path))
    raw = pq.read_table(f"{d}/similar_responses.parquet", columns=["fetch_id", "body"]).to_pylist()
    rows = got.collect()
    assert sorted(r.fetch_id for r in rows) == sorted(r["fetch_id"] for r in raw)
    sizes = {r.fetch_id: r.results and len(r.results) for r in rows}
    good = [r for r in raw if r["body"] and r["body"].strip().startswith("{") and r["body"].strip().endswith("]}")]
    assert all(sizes[r["fetch_id"]] == len(json.loads(r["body"])["results"] or []) for r in good if sizes[r["fetch_id"]])
    assert neighbours.top_neighbours_per_seed(spark, str(tmp_path)).count() > 0


def test_applicant_scores(spark):
    d = sf_dir("0.01")
    split = {r.applicant_id: r.split for r in learning.train_test_split(spark, d).collect()}
    labels = {r["applicant_id"]: r["label"] for r in pq.read_table(f"{d}/applicants.parquet", columns=["applicant_id", "label"]).to_pylist()}
    got = learning.score_applicants(spark, d).collect()
    assert sorted(r.applicant_id for r in got) == sorted(a for a, s in split.items() if s == "test")
    assert all(0 <= r.probability <= 1 and r.prediction == int(r.probability > 0.5) for r in got)
    truth = [labels[r.applicant_id] for r in got]
    assert sum(r.prediction == t for r, t in zip(got, truth)) >= 0.74 * len(got)
    assert abs(sum(r.probability for r in got) - sum(truth)) <= 0.1 * len(got)
    odd = f"{data_root()}/odd"
    assert learning.score_applicants(spark, odd).count() == learning.train_test_split(spark, odd).where("split = 'test'").count()
