import itertools

import pytest
from pyspark.sql import Row

from quarry.operators import catalog as ops
from quarry.plans import catalog as plan
from tests.conftest import assert_same, sf_dir

CASES = [
    (plan.members_with_film_count, plan.MEMBERS_WITH_FILM_COUNT_SQL),
    (plan.top_cast_by_score, plan.TOP_CAST_BY_SCORE_SQL),
    (plan.cast_member_pairs, plan.CAST_MEMBER_PAIRS_SQL),
    (plan.collaboration_pairs, plan.COLLABORATION_PAIRS_SQL),
    (plan.best_collaborators, plan.BEST_COLLABORATORS_SQL),
    (plan.cast_filmographies, plan.CAST_FILMOGRAPHIES_SQL),
    (plan.lowest_scored_films, plan.LOWEST_SCORED_FILMS_SQL),
    (plan.mean_score_at_least, plan.MEAN_SCORE_AT_LEAST_SQL),
    (plan.score_extent_by_genre, plan.SCORE_EXTENT_BY_GENRE_SQL),
    (plan.flag_above_mean_score, plan.FLAG_ABOVE_MEAN_SCORE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql):
    d = sf_dir("0.01")
    assert_same(job(spark, d), sql, d)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, job, sql):
    from tests.conftest import data_root
    d = f"{data_root()}/odd"
    assert_same(job(spark, d), sql, d)


def test_pairs_split_hot_films(spark):
    # One film with 60 members, paired in blocks of about ten.
    rows = [Row(film_id=1, cast_id=i, cast_name=f"n{i}") for i in range(60)]
    rows += [Row(film_id=2, cast_id=i, cast_name=None) for i in (5, 3, 3)]
    df = spark.createDataFrame(rows)
    from quarry.operators.common import pairs_within_groups
    got = pairs_within_groups(ops.memberships(df), "film_id", "cast_id", rows=10)
    got = sorted((r.film_id, r.cast_id1, r.cast_id2) for r in got.collect())
    want = sorted([(1, a, b) for a in range(60) for b in range(60) if a < b] + [(2, 3, 5)])
    assert got == want


def test_duplicate_credit_counts_once(spark):
    cast = spark.createDataFrame([
        Row(film_id=1, cast_id=7, cast_name="b "), Row(film_id=1, cast_id=7, cast_name="B"),
        Row(film_id=2, cast_id=7, cast_name=None), Row(film_id=3, cast_id=8, cast_name="a"),
    ])
    got = ops.members_with_film_count(cast, n=2, k=10).collect()
    assert [(r.cast_id, r.cast_name, r.movie_count) for r in got] == [(7, "B", 2)]


def test_a_huge_cast_is_not_paired_in_full(spark):
    """Made-up films: everyone is in the first one, and groups of four share two more."""
    cast = [(0, i, "x") for i in range(2000)] + [(1 + i // 4 + 500 * k, i, "x") for i in range(2000) for k in (0, 1)]
    films = spark.createDataFrame([(i, 60) for i in range(1001)], "film_id long, score int")
    members = spark.createDataFrame(cast, "film_id long, cast_id long, cast_name string")
    found = ops.collaboration_pairs(films, members).collect()
    assert {(r.cast_member_id1, r.cast_member_id2) for r in found} == {(a, b) for a in range(2000) for b in range(a + 1, a // 4 * 4 + 4)}
    assert {(r.movie_count, r.average_movie_score) for r in found} == {(3, 60.0)}
    once = ops.collaboration_pairs(films.where("film_id < 3"), members.where("cast_id < 8"), min_shared=1)
    assert once.count() == 28


def test_bucketed_tables_join_without_a_shuffle(spark, tmp_path):
    plan.cast_filmographies(spark, sf_dir("0.001"), buckets=4, out=str(tmp_path))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined = spark.table("credits_by_film").join(spark.table("films_by_id"), "film_id")
    steps = joined._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" in steps and "Exchange" not in steps


def test_collaborations_over_films_of_all_sizes(spark, monkeypatch):
    cast = {film: {member for member in range(12) if (film * 7 + member * member) % 5 < 1 + film % 4} for film in range(40)}
    shared = {}
    for film, members in cast.items():
        for pair in itertools.combinations(sorted(members), 2):
            shared.setdefault(pair, []).append(40 + film)
    films = spark.createDataFrame([(film, 40 + film) for film in cast], "film_id long, score int")
    credits = spark.createDataFrame([(film, member, "x") for film, members in cast.items() for member in members], "film_id long, cast_id long, cast_name string")
    wanted = {pair: (len(scores), sum(scores) / len(scores)) for pair, scores in shared.items() if len(scores) >= 3 and sum(scores) / len(scores) >= 50}
    for limit in (0, 5, 500):
        monkeypatch.setattr(ops, "CAST_ROWS", limit)
        found = ops.collaboration_pairs(films, credits).collect()
        assert {(r.cast_member_id1, r.cast_member_id2): (r.movie_count, r.average_movie_score) for r in found} == wanted
