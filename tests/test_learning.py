import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry.ml import  prep
from quarry.plans import learning
from tests.conftest import assert_same, data_root, sf_dir

CASES = [(learning.label_entropy, learning.LABEL_ENTROPY_SQL),
         (learning.majority_label, learning.MAJORITY_LABEL_SQL),
         (learning.information_gain, learning.INFORMATION_GAIN_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, where):
    d = sf_dir("0.01") if where == "sf0.01" else f"{data_root()}/odd"
    assert_same(job(spark, d), sql, d, digits=9)


def test_entropy_example(spark):
    df = spark.createDataFrame([(0,)] * 3 + [(1,)] * 6, "label int")
    assert prep.label_entropy(df, "label").first().entropy == pytest.approx(0.918296, abs=1e-6)


def test_gain_example(spark):
    df = spark.createDataFrame([(0, "a"), (0, "a"), (1, "b"), (1, "b"), (1, "b"), (0, "b")], "label int, f string")
    assert prep.information_gain(df, "label", "f", "a").first().gain == pytest.approx(0.45915, abs=1e-5)


def entropy(pos, n):
    if n == 0 or pos in (0, n):
        return 0.0
    p = pos / n
    return -(p * math.log2(p) + (1 - p) * math.log2(1 - p))


def py_tree(rows, feats, numeric, max_depth):
    """A direct single-machine statement of the tree rules, for checking."""
    out = {}

    def build(node, depth, part):
        n = sum(w for w, _, _ in part)
        pos = sum(w * y for w, y, _ in part)
        leaf = 1 if 2 * pos > n else 0
        if pos in (0, n) or depth == max_depth:
            out[node] = (depth, None, None, None, leaf, n)
            return
        best = None
        for fi, f in enumerate(feats):
            if f in numeric:
                s = sum(w * x[fi] for w, _, x in part)
                cands = [(round(s / n, 10), None)]
            else:
                cands = [(None, v) for v in sorted({x[fi] for _, _, x in part})]
            for thr, cat in cands:
                left = [r for r in part if (r[2][fi] <= thr if thr is not None else r[2][fi] == cat)]
                ln = sum(w for w, _, _ in left)
                lp = sum(w * y for w, y, _ in left)
                if ln == 0 or ln == n:
                    continue
                g = round(entropy(pos, n) - ln / n * entropy(lp, ln) - (n - ln) / n * entropy(pos - lp, n - ln), 12)
                key = (-g, fi, cat or "")
                if best is None or key < best[0]:
                    best = (key, fi, thr, cat, left)
        if best is None:
            out[node] = (depth, None, None, None, leaf, n)
            return
        _, fi, thr, cat, left = best
        out[node] = (depth, feats[fi], thr, cat, None, n)
        ids = {id(r) for r in left}
        build(2 * node, depth + 1, left)
        build(2 * node + 1, depth + 1, [r for r in part if id(r) not in ids])

    build(1, 0, rows)
    return out


def test_tree_matches_direct_statement(spark):
    d = f"{data_root()}/sf0.001"
    got = {r.node_id: (r.depth, r.feature, r.threshold, r.category, r.leaf_label, r.rows)
           for r in learning.fit_decision_tree(spark, d).collect()}
    t = pq.read_table(f"{d}/applicants.parquet").to_pylist()
    df = learning.applicants(spark, d)
    feats = learning.tree_features(df)
    numeric = set(prep.numeric_features(df, feats))
    rows = [(1, r["label"], tuple(r[f] for f in feats)) for r in t if all(r[f] is not None for f in feats)]
    want = py_tree(rows, feats, numeric, len(feats) - 1)
    assert got.keys() == want.keys()
    for k in want:
        g, w = got[k], want[k]
        assert g[:2] == w[:2] and g[3:] == w[3:], (k, g, w)
        assert (g[2] is None and w[2] is None) or g[2] == pytest.approx(w[2])


def test_predict_reaches_training_leaf(spark):
    d = f"{data_root()}/sf0.001"
    pred = learning.predict_tree(spark, d)
    rows, _ = learning.tree_rows(spark, d)
    assert pred.count() == rows.count()


def test_bootstrap_laws(spark):
    d = sf_dir("0.01")
    rows, _ = learning.tree_rows(spark, d)
    n = rows.count()
    s = learning.bootstrap_samples(spark, d, n_trees=3, seed=5)
    per_tree = {r.tree_id: r.c for r in s.groupBy("tree_id").agg({"copies": "sum"}).withColumnRenamed("sum(copies)", "c").collect()}
    assert per_tree == {1: n, 2: n, 3: n}
    assert sorted(s.collect()) == sorted(learning.bootstrap_samples(spark, d, n_trees=3, seed=5).collect())
    share = s.filter("tree_id = 1").count() / n
    assert abs(share - (1 - 1 / math.e)) < 0.03


def test_oob_error_beats_majority(spark):
    d = sf_dir("0.01")
    r = learning.bagged_trees_oob_error(spark, d).first()
    rows, _ = learning.tree_rows(spark, d)
    pos = rows.filter("label = 1").count() / rows.count()
    assert r.accuracy > max(pos, 1 - pos)
    assert r.oob_error == pytest.approx(1 - r.accuracy)


def test_split_share(spark):
    s = learning.train_test_split(spark, sf_dir("0.1"))
    share = s.filter("split = 'test'").count() / s.count()
    assert abs(share - 0.3) < 0.01


def test_standardize_law(spark):
    from pyspark.sql import functions as F
    z = learning.standardize_features(spark, sf_dir("0.01")).filter("split = 'train'")
    for r in z.groupBy("feature").agg(F.avg("value").alias("m"), F.stddev_pop("value").alias("s")).collect():
        assert abs(r.m) < 1e-9 and (abs(r.s - 1) < 1e-9 or r.s == 0)


@pytest.mark.parametrize("job,floor", [(learning.linear_classifier, 0.72), (learning.linear_svm, 0.72),
                                       (learning.rbf_svm, 0.72), (learning.mlp_classifier, 0.70),
                                       (learning.random_forest_classifier, 0.72)])
def test_accuracy_floors(spark, job, floor):
    rep = {r.split: r for r in job(spark, sf_dir("0.01")).collect()}
    assert rep["test"].accuracy >= floor


def test_grid_searches_pick_one_best(spark):
    d = sf_dir("0.001")
    svm = learning.grid_search_svm(spark, d, cs=(0.01, 1.0), folds=3).collect()
    assert len(svm) == 4 and sum(r.best for r in svm) == 1
    best = max(svm, key=lambda r: (round(r.mean_cv_accuracy, 12), -r.c, r.kernel == "linear"))
    assert best.best
    rf = learning.grid_search_forest(spark, d, trees_grid=(10, 20), depth_grid=(3, 5), folds=3).collect()
    assert len(rf) == 4 and sum(r.best for r in rf) == 1


def test_all_machines_share_the_passes_over_the_rows(spark):
    jobs = lambda: max(spark.sparkContext.statusTracker().getJobIdsForGroup(None), default=0)
    before = jobs()
    assert len(learning.grid_search_svm(spark, sf_dir("0.001"), folds=5).collect()) == 8
    assert jobs() - before < 1000


def test_cross_validate_svm_bounds(spark):
    r = learning.cross_validate_svm(spark, sf_dir("0.01")).first()
    assert r.mean_test_accuracy >= 0.72
    assert r.mean_train_accuracy >= r.mean_test_accuracy - 0.01


def test_fold_rmse_laws(spark):
    rows = learning.fold_rmse(spark, sf_dir("0.01")).collect()
    kept, _ = learning.tree_rows(spark, sf_dir("0.01"))
    assert sorted(r.fold for r in rows) == [1, 2, 3]
    from quarry.ml import prep
    cols = list(prep.NUMERIC_FEATURES)
    n = prep.complete_rows(learning.applicants(spark, sf_dir("0.01")), cols).count()
    assert sum(r.rows for r in rows) == n


def test_compared_models_have_one_best(spark):
    got = learning.compare_models(spark, sf_dir("0.001")).collect()
    assert sorted((r.model, r.split) for r in got) == [(m, s) for m in ("forest", "linear", "mlp", "svm") for s in ("test", "train")]
    best = {r.model for r in got if r.best}
    top = max(r.accuracy for r in got if r.split == "test")
    assert len(best) == 1 and {r.accuracy for r in got if r.best and r.split == "test"} == {top}
    assert all(r.best == (r.model in best) for r in got)
