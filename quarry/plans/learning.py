"""Learning jobs over the labelled ``applicants`` table: entropy statistics, the hand-written tree
and bagged forest with out-of-bag voting, and MLlib model comparison and tuning.

``*_SQL`` constants state the deterministic statistics in DuckDB SQL for the tests.
"""

from __future__ import annotations

import logging
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.ml import forests, models, outcomes, prep, trees
from quarry.operators.common import stable
from quarry.session import output_dir
from quarry.sources import tables

log = logging.getLogger(__name__)

ID, LABEL = "applicant_id", "label"
SPLIT_SEED = 100


def applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "applicants")


def tree_features(df: DataFrame) -> list[str]:
    return prep.feature_columns(df, [ID, LABEL])


def tree_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    df = applicants(spark, data_dir)
    feats = tree_features(df)
    return prep.complete_rows(df, feats), feats


def label_entropy(spark: SparkSession, data_dir: str, by: str | None = None) -> DataFrame:
    return prep.label_entropy(applicants(spark, data_dir), LABEL, by)


def information_gain(spark: SparkSession, data_dir: str, feature: str = "prior_outcome",
                     value: str = "success") -> DataFrame:
    return prep.information_gain(applicants(spark, data_dir), LABEL, feature, value)


def majority_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.majority_label(applicants(spark, data_dir), LABEL, "occupation")


def best_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, feats = tree_rows(spark, data_dir)
    return trees.best_split(rows, feats, LABEL)


def _tree(spark, data_dir):
    rows, feats = tree_rows(spark, data_dir)
    return rows, feats, trees.grow(rows, feats, LABEL)


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, nodes = _tree(spark, data_dir)
    return nodes.drop("tree_id")


def predict_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf and label of every applicant under the tree grown on all of them.

    The rows are the training rows, so each row's leaf is recorded while the tree grows
    instead of routing every row through the finished tree again.
    """
    rows, feats = tree_rows(spark, data_dir)
    _, leaves = trees.grow(rows, feats, LABEL, id_col=ID)
    return leaves.select(ID, "leaf", "prediction")


def bootstrap_samples(spark: SparkSession, data_dir: str, n_trees: int = 10, seed: int = 0) -> DataFrame:
    rows, _ = tree_rows(spark, data_dir)
    return trees.bootstrap(rows, ID, n_trees, seed)


def _forest(spark, data_dir, n_trees=10, seed=0):
    rows, feats = tree_rows(spark, data_dir)
    samples = stable(trees.bootstrap(rows, ID, n_trees, seed))
    weighted = samples.join(rows, ID)
    nodes = trees.grow(weighted, feats, LABEL, tree_col="tree_id", weight_col="copies")
    return rows, feats, samples, nodes


def fit_bagged_trees(spark: SparkSession, data_dir: str, n_trees: int = 10, seed: int = 0) -> DataFrame:
    return _forest(spark, data_dir, n_trees, seed)[3]


def _oob(spark, data_dir, n_trees=10, seed=0):
    rows, feats, samples, nodes = _forest(spark, data_dir, n_trees, seed)
    return rows, trees.vote(trees.out_of_bag_votes(rows, samples, nodes, feats, ID, n_trees), ID)


def oob_vote(spark: SparkSession, data_dir: str, n_trees: int = 10, seed: int = 0) -> DataFrame:
    return _oob(spark, data_dir, n_trees, seed)[1]


def bagged_trees_oob_error(spark: SparkSession, data_dir: str, n_trees: int = 10, seed: int = 0) -> DataFrame:
    """Bootstrap, grow, vote out of bag; report rows, accuracy and out-of-bag error."""
    rows, votes = _oob(spark, data_dir, n_trees, seed)
    scored = votes.join(rows.select(ID, LABEL), ID)
    return scored.agg(F.count(F.lit(1)).alias("rows"),
                      F.avg((F.col("prediction") == F.col(LABEL)).cast("double")).alias("accuracy")).withColumn(
        "oob_error", F.lit(1.0) - F.col("accuracy"))


def train_test_split(spark: SparkSession, data_dir: str, test_size: float = 0.3, seed: int = SPLIT_SEED) -> DataFrame:
    return prep.train_test_split(applicants(spark, data_dir), ID, test_size, seed).select(ID, "split")


def _numeric_split(spark, data_dir):
    df = prep.train_test_split(applicants(spark, data_dir), ID, 0.3, SPLIT_SEED)
    return df


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _numeric_split(spark, data_dir)
    cols = list(prep.NUMERIC_FEATURES)
    scaled, _ = prep.standardize(df, cols, F.col("split") == "train")
    return scaled.select(ID, "split", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols])))


def model_rows(spark: SparkSession, data_dir: str, scaled: bool = False) -> DataFrame:
    """Rows with all numeric features, split, and optionally standardized on training rows."""
    cols = list(prep.NUMERIC_FEATURES)
    df = prep.complete_rows(_numeric_split(spark, data_dir), cols).select(ID, LABEL, "split", *cols)
    if scaled:
        df, _ = prep.standardize(df, cols, F.col("split") == "train")
    return stable(df)


def linear_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.linear_classifier(model_rows(spark, data_dir), prep.NUMERIC_FEATURES)


def mlp_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = prep.fold_column(model_rows(spark, data_dir), ID, 3, SPLIT_SEED, strata=("split", LABEL))
    return models.mlp_classifier(rows, prep.NUMERIC_FEATURES)


def random_forest_classifier(spark: SparkSession, data_dir: str, n_trees: int = 100, max_depth: int = 30) -> DataFrame:
    return models.random_forest_classifier(model_rows(spark, data_dir), prep.NUMERIC_FEATURES,
                                           n_trees=n_trees, max_depth=max_depth)


def linear_svm(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    return models.linear_svm(model_rows(spark, data_dir, scaled=True), prep.NUMERIC_FEATURES, c=c)


def rbf_svm(spark: SparkSession, data_dir: str, c: float = 1.0, components: int = 300, seed: int = 7) -> DataFrame:
    return models.rbf_svm(model_rows(spark, data_dir, scaled=True), prep.NUMERIC_FEATURES, c=c,
                          components=components, seed=seed)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test accuracy of the linear, perceptron, forest and kernel models; best by test accuracy."""
    parts = [("linear", linear_classifier(spark, data_dir)), ("svm", rbf_svm(spark, data_dir)),
             ("mlp", mlp_classifier(spark, data_dir)), ("forest", random_forest_classifier(spark, data_dir))]
    rows = []
    for order, (name, rep) in enumerate(parts):
        rows += [(name, order, r["split"], r["rows"], r["accuracy"]) for r in rep.collect()]
    test = {name: (-round(acc, 12), order) for name, order, split, _, acc in rows if split == "test"}
    best = min(test, key=test.get)
    return spark.createDataFrame([(n, s, k, a, n == best) for n, _, s, k, a in rows],
                                 "model string, split string, rows long, accuracy double, best boolean")


def _cv_train(spark, data_dir, folds, scaled):
    df = model_rows(spark, data_dir, scaled=scaled).filter(F.col("split") == "train")
    df = prep.fold_column(df, ID, folds, SPLIT_SEED, strata=(LABEL,))
    return models.assemble(df, prep.NUMERIC_FEATURES).withColumn(LABEL, F.col(LABEL).cast("double"))


def grid_search_forest(spark: SparkSession, data_dir: str, trees_grid=tuple(range(10, 71, 10)),
                       depth_grid=tuple(range(3, 14, 2)), folds: int = 5, out: str | None = None) -> DataFrame:
    """Mean cross-validated accuracy of every (n_trees, max_depth).

    Each fold fits only the largest forest; the smaller ones are cut from it.
    """
    out = out or output_dir(spark, "forests")
    train = stable(_cv_train(spark, data_dir, folds, scaled=False))

    def score(fold):
        model = models.forest(max(trees_grid), max(depth_grid), label=LABEL).fit(train.where(F.col("fold") != fold))
        return forests.nested_accuracy(model, train.where(F.col("fold") == fold), LABEL, trees_grid, depth_grid, os.path.join(out, f"fold_{fold}"))

    with ThreadPoolExecutor(max_workers=folds) as pool:
        scores = [s for s in pool.map(score, range(folds)) if s]
    rows = [(t, d, sum(s[t, d] for s in scores) / len(scores)) for t in trees_grid for d in depth_grid]
    best = min(rows, key=lambda r: (-round(r[2], 12), r[0], r[1]))
    return spark.createDataFrame([(t, d, m, (t, d) == best[:2]) for t, d, m in rows],
                                 "n_trees int, max_depth int, mean_cv_accuracy double, best boolean")


def grid_search_svm(spark: SparkSession, data_dir: str, cs=(0.001, 0.01, 0.1, 1.0), folds: int = 10) -> DataFrame:
    """Mean 10-fold accuracy of linear and kernel SVMs for each penalty C."""
    train = _cv_train(spark, data_dir, folds, scaled=True)
    rows = []
    for kernel in ("linear", "rbf"):
        scores = models.svm_scores(train, prep.NUMERIC_FEATURES, [(c, k) for c in cs for k in range(folds)], kernel, LABEL)
        for i, c in enumerate(cs):
            held = [s["test"] for s in scores[i * folds:(i + 1) * folds] if s["test"] is not None]
            rows.append((kernel, float(c), sum(held) / len(held)))
    best = min(rows, key=lambda r: (-round(r[2], 12), r[1], 0 if r[0] == "linear" else 1))
    log.info("svm grid: best %s", best)
    return spark.createDataFrame([(k, c, a, (k, c) == best[:2]) for k, c, a in rows],
                                 "kernel string, c double, mean_cv_accuracy double, best boolean")


def cross_validate_svm(spark: SparkSession, data_dir: str, c: float = 1.0, folds: int = 10) -> DataFrame:
    """Ten-fold scores of the kernel SVM: mean train accuracy, test accuracy and fit seconds.

    The folds are fitted in the same passes over the rows, so each has an equal share of their time.
    """
    train = _cv_train(spark, data_dir, folds, scaled=True)
    scores = models.svm_scores(train, prep.NUMERIC_FEATURES, [(c, k) for k in range(folds)], "rbf", LABEL)
    mean = lambda k: sum(s[k] for s in scores if s[k] is not None) / len([s for s in scores if s[k] is not None])
    return spark.createDataFrame([(mean("train"), mean("test"), mean("fit_seconds"))],
                                 "mean_train_accuracy double, mean_test_accuracy double, mean_fit_seconds double")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error measures of the least-squares line predicting rate_3m from rate_change."""
    df = applicants(spark, data_dir).select("rate_change", "rate_3m")
    a, b = models.least_squares_line(df, "rate_change", "rate_3m")
    pred = df.withColumn("prediction", F.lit(a) + F.lit(b) * F.col("rate_change"))
    return models.regression_metrics(pred, "rate_3m", "prediction")


def fold_rmse(spark: SparkSession, data_dir: str, folds: int = 3, seed: int = SPLIT_SEED) -> DataFrame:
    """Held-out RMSE of least squares for rate_3m on the other numeric features, per fold."""
    cols = [c for c in prep.NUMERIC_FEATURES if c != "rate_3m"]
    df = prep.complete_rows(applicants(spark, data_dir), cols + ["rate_3m"])
    df = stable(models.assemble(prep.fold_column(df, ID, folds, seed), cols))
    out = []
    for k in range(folds):
        model = LinearRegression(featuresCol="features", labelCol="rate_3m", regParam=0.0, solver="normal").fit(
            df.filter(F.col("fold") != k))
        held = model.transform(df.filter(F.col("fold") == k))
        r = held.agg(F.count(F.lit(1)).alias("n"),
                     F.sqrt(F.avg((F.col("rate_3m") - F.col("prediction")) ** 2)).alias("rmse")).first()
        out.append((k + 1, r["n"], r["rmse"]))
    return spark.createDataFrame(out, "fold int, rows long, rmse double")


def score_applicants(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Learn the outcome from the training applicants, store the model, and score the others with it."""
    rows = prep.train_test_split(applicants(spark, data_dir), ID)
    out = out or output_dir(spark, "outcome_model")
    outcomes.outcome_pipeline(rows, tree_features(rows.drop("split")), LABEL).fit(rows.where("split = 'train'")).save(out)
    return outcomes.outcome_scores(PipelineModel.load(out), rows.where("split = 'test'").drop(LABEL), ID)


LABEL_ENTROPY_SQL = """
SELECT CAST(NULL AS VARCHAR) AS "group", count(*) AS rows, CAST(sum(label) AS BIGINT) AS positives,
       CASE WHEN avg(label) IN (0, 1) THEN 0.0
            ELSE -(avg(label) * log2(avg(label)) + (1 - avg(label)) * log2(1 - avg(label))) END AS entropy
FROM applicants
"""

MAJORITY_LABEL_SQL = """
SELECT occupation, count(*) AS rows, CASE WHEN 2 * sum(label) > count(*) THEN 1 ELSE 0 END AS majority_label
FROM applicants GROUP BY occupation
"""


def _h(p: str) -> str:
    return f"(CASE WHEN {p} > 0 AND {p} < 1 THEN -({p} * log2({p}) + (1 - {p}) * log2(1 - {p})) ELSE 0.0 END)"


INFORMATION_GAIN_SQL = f"""
WITH c AS (SELECT count(*) AS n, sum(label) AS pos,
                  count(*) FILTER (WHERE prior_outcome = 'success') AS ln,
                  coalesce(sum(label) FILTER (WHERE prior_outcome = 'success'), 0) AS lp
           FROM applicants WHERE prior_outcome IS NOT NULL)
SELECT 'prior_outcome' AS feature, 'success' AS value, ln AS left_rows, n - ln AS right_rows,
       {_h('pos / n')} - ln / n * {_h('CASE WHEN ln > 0 THEN lp / ln ELSE 0 END')}
       - (n - ln) / n * {_h('CASE WHEN n > ln THEN (pos - lp) / (n - ln) ELSE 0 END')} AS gain
FROM c
"""

