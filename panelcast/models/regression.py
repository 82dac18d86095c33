"""Regression pipelines over the weekly panel's six features.

Text features (Year, Week, Ward, Primary_Type) are categories: they are
indexed in ascending binary order with unseen values kept as an extra index.
Linear models one-hot encode them; tree models read the indexes as
categorical splits, with ``maxBins`` raised above the largest category count.
Training is MLlib's distributed aggregation; only the fitted model reaches
the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ["Year", "Week", "Ward", "Primary_Type"]
NUMERIC = ["N_change", "N_current"]
FEATURES = CATEGORICAL + NUMERIC
TARGET = "N_next_noisy"

# MLlib families, and how catalog algorithm names map onto them.
FAMILIES = ["decision_tree", "gradient_boosted_trees", "linear_regression", "random_forest"]
ALGORITHM_FAMILY = {
    "LinearRegression": "linear_regression",
    "DecisionTreeRegressor": "decision_tree",
    "RandomForestRegressor": "random_forest",
    "ExtraTreesRegressor": "random_forest",
    "XGBRegressor": "gradient_boosted_trees",
    "LGBMRegressor": "gradient_boosted_trees",
    "GBTRegressor": "gradient_boosted_trees",
}
MIN_BINS = 128
# The settings that a search tries for each family; the first is what a plain fit uses.
SETTINGS: dict[str, list[dict]] = {
    "linear_regression": [{}],
    "decision_tree": [{"maxDepth": 8}, {"maxDepth": 12}],
    "random_forest": [{"maxDepth": 8}, {"maxDepth": 11}],
    "gradient_boosted_trees": [{"maxIter": 20, "maxDepth": 5}, {"maxIter": 12, "maxDepth": 7}],
}


def family_of(algorithm: str) -> str:
    if algorithm in FAMILIES:
        return algorithm
    return ALGORITHM_FAMILY.get(algorithm, "linear_regression")


def _estimator(family: str, label: str, seed: int):
    if family == "linear_regression":
        # A vanishing ridge term keeps the normal equations solvable when a
        # full set of indicators sits beside the intercept; predictions equal
        # the least-squares ones to numerical precision.
        return LinearRegression(featuresCol="features", labelCol=label, solver="normal",
                                regParam=1e-9, elasticNetParam=0.0, standardization=False)
    if family == "decision_tree":
        return DecisionTreeRegressor(featuresCol="features", labelCol=label, maxDepth=8,
                                     maxBins=MIN_BINS, seed=seed)
    if family == "random_forest":
        return RandomForestRegressor(featuresCol="features", labelCol=label, numTrees=20,
                                     maxDepth=8, maxBins=MIN_BINS, seed=seed, subsamplingRate=0.8)
    if family == "gradient_boosted_trees":
        return GBTRegressor(featuresCol="features", labelCol=label, maxIter=20, maxDepth=5,
                            maxBins=MIN_BINS, seed=seed, stepSize=0.2)
    raise ValueError(f"unknown model family {family!r}")


def pipeline(family: str, label: str = TARGET, seed: int = 17,
             features: list[str] | None = None) -> Pipeline:
    feats = features or FEATURES
    cats = [c for c in feats if c in CATEGORICAL]
    nums = [c for c in feats if c not in CATEGORICAL]
    stages = [StringIndexer(inputCols=cats, outputCols=[f"{c}_idx" for c in cats],
                            stringOrderType="alphabetAsc", handleInvalid="keep")] if cats else []
    if family == "linear_regression":
        if cats:
            stages.append(OneHotEncoder(inputCols=[f"{c}_idx" for c in cats],
                                        outputCols=[f"{c}_vec" for c in cats],
                                        handleInvalid="keep", dropLast=True))
        inputs = [f"{c}_vec" for c in cats] + nums
    else:
        inputs = [f"{c}_idx" for c in cats] + nums
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep"))
    stages.append(_estimator(family, label, seed))
    return Pipeline(stages=stages)


def fit(train: DataFrame, family: str, label: str = TARGET, seed: int = 17,
        features: list[str] | None = None, setting: dict | None = None) -> PipelineModel:
    """Train one family on ``features``; ``setting`` overrides the estimator's parameters."""
    feats = features or FEATURES
    rows = train.select(*feats, F.col(label).cast("double").alias(label))
    plan = pipeline(family, label, seed, feats)
    plan.getStages()[-1].setParams(**(setting or {}))
    first, *rest = plan.getStages()
    if family != "linear_regression" and isinstance(first, StringIndexer):
        # A tree needs at least as many bins as its largest category feature has values.
        indexer = first.fit(rows)
        rest[-1].setMaxBins(max(MIN_BINS, 1 + max(map(len, indexer.labelsArray))))
        plan.setStages([indexer, *rest])
    return plan.fit(rows)


def predict(model: PipelineModel, df: DataFrame, name: str = "prediction") -> DataFrame:
    """Append the model's prediction; every other column passes through unchanged."""
    internal = set()
    for stage in model.stages:
        for p in ("outputCol", "outputCols"):
            if stage.hasParam(p) and stage.isDefined(p):
                v = stage.getOrDefault(p)
                internal.update(v if isinstance(v, list) else [v])
    if model.stages and model.stages[-1].hasParam("predictionCol"):
        pred_col = model.stages[-1].getOrDefault("predictionCol")
    else:
        pred_col = "prediction"
    keep = [c for c in df.columns]
    out = model.transform(df)
    return out.select(*keep, F.col(pred_col).cast("double").alias(name)).drop(
        *[c for c in internal if c not in keep and c != name])
