"""Nearest neighbours and whitening against dense numpy versions, on random vectors."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.llm.neighbours import nearest_neighbours, probe_order
from quarry.llm.whitening import leading_eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, score string, rank string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "own", "own") for i, v in vectors], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def vectors():
    """Clusters, a vector that many rows share, and odd rows."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(1500, 12)) * np.linspace(3, 1, 12) + rng.integers(0, 3, (1500, 1)) * 2
    x[::3] = x[0]
    rows = [(7 * i % 1511, v.astype(np.float32).tolist()) for i, v in enumerate(x)]
    return rows + [(2000, None), (2001, [float("nan")] * 12), (2002, [1.0] * 11 + [None]), (2003, []), (2100, [0.0] * 12), (2004, [float("inf")] * 12)]


def usable(vectors, zero: bool):
    good = [(i, v) for i, v in vectors if v and None not in v and np.isfinite(v).all() and (zero or any(v))]
    return np.array([i for i, _ in good]), np.array([v for _, v in good], np.float32).astype(float)


def test_neighbours_match_a_full_search(spark, vectors):
    rows = table(spark, vectors)
    got = nearest_neighbours(rows, rows.where("vec_id % 20 = 0")).toPandas()
    ids, x = usable(vectors, zero=False)
    found = wanted = 0
    assert set(got.query_id) == set(ids[ids % 20 == 0])
    for query, own in got.sort_values("rank").groupby("query_id"):
        apart = np.sqrt(((x - x[ids == query]) ** 2).sum(1))
        best = [i for i in ids[np.lexsort((ids, apart))] if i != query][:10]
        assert own["rank"].tolist() == list(range(1, 11)) and query not in set(own.vec_id)
        assert np.allclose(own.score, [apart[ids == i][0] for i in own.vec_id], atol=1e-12)
        assert own[["score", "vec_id"]].apply(tuple, axis=1).is_monotonic_increasing
        found, wanted = found + len(set(best) & set(own.vec_id)), wanted + 10
    assert found >= 0.95 * wanted


def test_few_vectors_are_all_neighbours(spark):
    rows = table(spark, [(0, [1.0, 0.0]), (1, [0.0, 50.0]), (2, [-9.0, 1.0]), (3, [1.0, 0.0])])
    got = [(r.query_id, r["rank"], r.vec_id) for r in nearest_neighbours(rows, rows.where("vec_id = 0")).orderBy("rank").collect()]
    assert got == [(0, 1, 3), (0, 2, 2), (0, 3, 1)]
    assert nearest_neighbours(rows.limit(0), rows.limit(0)).count() == 0


def test_probes_come_in_order_of_cost():
    order = probe_order(4, 1000)
    assert len(order) == 3**4 and not order[0].any() and order[1].tolist() == [1] + [0] * 7
    assert len(np.unique(order, axis=0)) == len(order)


@pytest.mark.parametrize("values", [np.linspace(5, 1, 60), np.r_[1e6, 40, 39.9, np.ones(57)], np.r_[3.0, 2.0, np.zeros(58)]])
def test_leading_eigenvectors(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(60, 60)))[0]
    full = turn * values @ turn.T
    got, axes = leading_eigenvectors(lambda block: full @ block, 60, 3)
    assert np.allclose(got, values[:3], rtol=1e-10, atol=1e-9 * values[0])
    strong = got > 1e-9 * values[0]
    assert np.allclose(np.abs(np.sum(axes * turn[:, :3], 0))[strong], 1, atol=1e-8)


def test_whitening_matches_a_dense_solution(spark, vectors):
    got = whiten(table(spark, vectors)).toPandas()
    ids, x = usable(vectors, zero=True)
    x = np.floor(1024 * x).astype(np.int64)
    n, total = len(x), x.sum(0)
    centred = x - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    white = centred @ axes[:, :8] / np.sqrt(values[:8])
    mine = got.pivot(index="vec_id", columns="component", values="whitened").loc[ids].to_numpy()
    assert np.allclose(mine * np.sign((mine * white).sum(0)), white, atol=1e-8)
    assert (got.n == n).all() and got.identity_error.max() < 1e-10
    assert got.groupby("vec_id").deviation.first().loc[ids].tolist() == ((n * x - total) ** 2).sum(1).tolist()
    assert np.allclose(got.groupby("component").explained.first(), values[:8] / values.sum())


def test_whitening_without_variance(spark):
    assert whiten(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    assert whiten(table(spark, [(1, None)])).count() == 0
    assert {r.component for r in whiten(table(spark, [(1, [1.0, 2.0]), (2, [3.0, 2.0])])).collect()} == {1}
