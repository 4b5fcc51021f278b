import random
import re
import time
from collections import deque

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from quarry.operators import similarity, text
from quarry.operators.common import stable
from quarry.plans import neighbours, search
from tests.conftest import assert_same, data_root, normalize, sf_dir

CASES = [
    (search.build_overview_postings, search.BUILD_OVERVIEW_POSTINGS_SQL),
    (search.count_term_matches, search.COUNT_TERM_MATCHES_SQL),
    (search.match_near, search.MATCH_NEAR_SQL),
    (neighbours.top_neighbours_per_seed, neighbours.TOP_NEIGHBOURS_PER_SEED_SQL),
    (neighbours.discover_films, neighbours.DISCOVER_FILMS_SQL),
    (neighbours.similarity_graph, neighbours.SIMILARITY_GRAPH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, where):
    d = sf_dir("0.01") if where == "sf0.01" else f"{data_root()}/odd"
    assert_same(job(spark, d), sql, d)


def test_term_rules(spark):
    docs = spark.createDataFrame([(1, "été"), (2, "Été"), (3, "x_y"), (4, "FIGHT, fight!"), (5, None)],
                                 "id long, t string")
    assert text.count_term_matches(docs, "id", "t", "été").first().films == 1
    assert text.count_term_matches(docs, "id", "t", "x").first().films == 1
    assert text.count_term_matches(docs, "id", "t", "Fight").first().films == 1


def test_near_rules(spark):
    docs = spark.createDataFrame([(1, "red a b c d e fox"), (2, "red a b c d e f fox"), (3, "fox red"),
                                  (4, "RED-fox"), (5, "reds fox"), (6, None)], "id long, t string")
    got = sorted(r.id for r in text.match_near(docs, "id", "t", "red", "fox", 5).collect())
    assert got == [1, 3, 4]


def test_flatten_pages(spark):
    from datetime import datetime
    pages = spark.createDataFrame([
        Row(fetch_id=1, film_id=10, page=1, fetched_at=datetime(2024, 1, 1),
            results=[Row(id=5, title="Caf\\u00e9"), Row(id=None, title=None)]),
        Row(fetch_id=2, film_id=10, page=1, fetched_at=datetime(2024, 1, 2), results=None),
        Row(fetch_id=3, film_id=11, page=1, fetched_at=datetime(2024, 1, 2), results=[]),
    ], "fetch_id long, film_id long, page int, fetched_at timestamp, results array<struct<id:long,title:string>>")
    got = [(r.fetch_id, r.position, r.neighbour_id, r.neighbour_title)
           for r in similarity.flatten_pages(pages).orderBy("position").collect()]
    assert got == [(1, 1, 5, "Café"), (1, 2, None, None)]


def bfs_stats(edges, sources=None):
    adj = {}
    for u, v in edges:
        if u != v:
            adj.setdefault(u, set()).add(v)
    starts = sources if sources is not None else list(adj)
    pairs = total = diameter = 0
    for s in starts:
        dist = {s: 0}
        q = deque([s])
        while q:
            x = q.popleft()
            for y in adj.get(x, ()):
                if y not in dist:
                    dist[y] = dist[x] + 1
                    q.append(y)
        for node, d in dist.items():
            if node != s:
                pairs += 1
                total += d
                diameter = max(diameter, d)
    return pairs, total, diameter


def test_similarity_metrics(spark):
    d = sf_dir("0.01")
    edges = [(r.source, r.target) for r in neighbours.similarity_graph(spark, d).collect()]
    pairs, total, diameter = bfs_stats(edges)
    row = neighbours.similarity_graph_metrics(spark, d).first()
    nodes = {x for e in edges for x in e}
    assert (row.nodes, row.edges, row.diameter) == (len(nodes), len(edges), diameter)
    assert row.average_path_length == pytest.approx(total / pairs)


def py_pagerank(edges, d=0.85, rounds=10):
    n = max(max(u, v) for u, v in edges) + 1
    deg = {}
    for u, _ in edges:
        deg[u] = deg.get(u, 0) + 1
    r = [1.0 / n] * n
    for _ in range(rounds):
        nxt = [(1 - d) / n] * n
        for u, v in edges:
            nxt[v] += d * r[u] / deg[u]
        r = nxt
    return {x: r[x] for e in edges for x in e}


def reached_within(edges) -> list[int]:
    """Pairs within each distance, by searching from every node."""
    out = {}
    for a, b in edges:
        out.setdefault(a, set()).add(b)
        out.setdefault(b, set())
    within = {a: {a} for a in out}
    sizes = []
    while True:
        within = {a: own.union(*(out[b] for b in own)) for a, own in within.items()}
        total = sum(len(own) - 1 for own in within.values())
        if total <= (sizes[-1] if sizes else 0):
            return sizes
        sizes.append(total)


@pytest.mark.parametrize("a, b, distance", [("love", "story", 5), ("The", "of", 0), ("the", "THE", 2), ("the", "nowhere-else", 5)])
def test_stored_postings_answer_like_the_texts(spark, tmp_path, a, b, distance):
    index = str(tmp_path / "postings")
    search.build_overview_postings(spark, sf_dir(), index)
    answers = [search.match_near(spark, sf_dir(), a, b, distance, index=i).collect() for i in (None, index)]
    assert sorted(answers[0]) == sorted(answers[1])
    assert search.count_term_matches(spark, sf_dir(), a).collect() == search.count_term_matches(spark, sf_dir(), a, index=index).collect()


def test_stored_postings_are_read_in_part(spark, tmp_path):
    index = str(tmp_path / "postings")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small data would fit one file
    search.build_overview_postings(spark, sf_dir(), index)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    ranges = [pq.read_metadata(f).row_group(g).column(2).statistics for f in (tmp_path / "postings").glob("*.parquet") for g in range(pq.read_metadata(f).num_row_groups)]
    assert len(ranges) >= 4 and sum(r.min <= "story" <= r.max for r in ranges) <= len(ranges) / 2
    assert "EqualTo(term,story)" in search.count_term_matches(spark, sf_dir(), "Story", index=index)._jdf.queryExecution().toString()


def test_stored_rows_leave_no_shuffle_behind(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: set(re.findall(r"shuffle_\d+_\d+_\d+\.data", disk.getAllFiles().mkString(" ")))
    rows = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    before = shuffles()
    stored = stable(rows)
    end = time.time() + 20
    while shuffles() - before and time.time() < end:
        time.sleep(0.1)
    assert not shuffles() - before
    assert stored.count() == 7
    # Other queries keep theirs.
    rows.collect()
    assert shuffles() - before
