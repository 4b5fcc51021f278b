import pytest
from pyspark.sql import Row

from quarry.operators import graph as ops
from quarry.plans import graph as plan
from tests.conftest import assert_same, data_root, sf_dir

CASES = [
    (plan.link_vertices, plan.LINK_VERTICES_SQL),
    (plan.link_degrees, plan.LINK_DEGREES_SQL),
    (plan.degree_difference, plan.DEGREE_DIFFERENCE_SQL),
    (plan.degree_difference_histogram, plan.DEGREE_DIFFERENCE_HISTOGRAM_SQL),
    (plan.max_out_weight, plan.MAX_OUT_WEIGHT_SQL),
    (plan.degree_leaders, plan.DEGREE_LEADERS_SQL),
    (plan.distinct_links, plan.DISTINCT_LINKS_SQL),
    (plan.degree_classes, plan.DEGREE_CLASSES_SQL),
    (plan.degree_index, plan.DEGREE_INDEX_SQL),
    (plan.collapse_reciprocal, plan.COLLAPSE_RECIPROCAL_SQL),
    (plan.reciprocal_links, plan.RECIPROCAL_LINKS_SQL),
    (plan.average_degree, plan.AVERAGE_DEGREE_SQL),
    (plan.ingest_links, plan.INGEST_LINKS_SQL),
    (plan.links_text_round_trip, plan.LINKS_TEXT_ROUND_TRIP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, where):
    d = sf_dir("0.01") if where == "sf0.01" else f"{data_root()}/odd"
    assert_same(job(spark, d), sql, d)


def edges(spark, rows, cols="src long, dst long, weight int"):
    return spark.createDataFrame(rows, cols)


def test_max_out_weight_small(spark):
    df = edges(spark, [(1, 2, 0), (1, 3, -4), (2, 3, 0), (3, 1, 7), (3, 2, 9)])
    assert sorted(ops.max_out_weight(df).collect()) == [Row(src=1, max_weight=-4), Row(src=3, max_weight=9)]


def test_degree_leaders_small(spark):
    df = edges(spark, [(9, 1, 5), (9, 1, 5), (10, 1, 6), (2, 1, 4)])
    got = {r.c: (r.v, r.d) for r in ops.degree_leaders(df).collect()}
    assert got == {"i": (1, 2), "o": (9, 1), "t": (1, 2)}
    assert ops.degree_leaders(edges(spark, [(1, 2, 1)])).count() == 0


def test_histogram_small(spark):
    df = edges(spark, [(1, 2), (1, 2), (2, 3), (4, 4)], "src long, dst long")
    got = sorted((r.diff, r.node_count) for r in ops.degree_difference_histogram(df).collect())
    assert got == [(-1, 2), (0, 1), (2, 1)]


def test_collapse_small(spark):
    df = edges(spark, [(1, 2), (2, 1), (5, 3), (4, 4)], "src long, dst long")
    got = sorted((r.src, r.dst) for r in ops.collapse_reciprocal(df).collect())
    assert got == [(1, 2), (4, 4), (5, 3)]


def test_common_degrees_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(ops, "KEY_ROWS", 50)
    assert_same(plan.degree_classes(spark, sf_dir("0.001")), plan.DEGREE_CLASSES_SQL, sf_dir("0.001"))
