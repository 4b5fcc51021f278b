"""A stored model of a 0/1 outcome that takes raw rows: feature preparation and forest in one pipeline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.ml.prep import numeric_features


def outcome_pipeline(rows: DataFrame, features: Sequence[str], label: str = "label", n_trees: int = 60,
                     max_depth: int = 8, seed: int = 1) -> Pipeline:
    """A random forest over number and text columns that scores any row.

    A missing number counts as 0, marked by a feature of its own; a missing text, or one that no training
    row has, is a category of its own.
    """
    numbers = numeric_features(rows, features)
    texts = [c for c in features if c not in numbers]
    known = [f"coalesce(nanvl(CAST(`{c}` AS DOUBLE), CAST(0 AS DOUBLE)), CAST(0 AS DOUBLE)) AS `{c}_number`" for c in numbers]
    gaps = [f"CAST(`{c}` IS NULL AS DOUBLE) AS `{c}_missing`" for c in numbers]
    prepare = SQLTransformer(statement=f"SELECT *, {', '.join(known + gaps)} FROM __THIS__") if numbers else None
    index = StringIndexer(inputCols=texts, outputCols=[f"{c}_index" for c in texts], handleInvalid="keep")
    encode = OneHotEncoder(inputCols=[f"{c}_index" for c in texts], outputCols=[f"{c}_flags" for c in texts], dropLast=False)
    join = VectorAssembler(inputCols=[f"{c}_{part}" for part in ("number", "missing") for c in numbers] + [f"{c}_flags" for c in texts],
                           outputCol="features")
    forest = RandomForestClassifier(labelCol=label, numTrees=n_trees, maxDepth=max_depth, seed=seed)
    return Pipeline(stages=[*([prepare] if numbers else []), *([index, encode] if texts else []), join, forest])


def outcome_scores(model, rows: DataFrame, key: str) -> DataFrame:
    """(key, probability of label 1, prediction) for every row; the prediction is 1 above one half."""
    chance = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    return model.transform(rows).select(key, chance.alias("probability"), (chance > 0.5).cast("int").alias("prediction"))
