"""Model explanations as Spark jobs: permutation importance, attributions, Shapley values.

All three perturb the raw feature columns and score the perturbed rows with
one ``transform``, so the model runs inside executors on every row. The
background set is a fixed small sample (20 rows by default), so the
cross joins with it grow only linearly with the explained rows.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.random import seeded_uniform
from panelcast.models.regression import FEATURES, predict
from panelcast.operators.partitioning import spread


def background_sample(train: DataFrame, key: list[str], n: int = 20, seed: int = 17) -> DataFrame:
    """n training rows chosen by a seeded hash of their key (a distributed top-n)."""
    u = seeded_uniform(seed, "background", *key)
    return train.orderBy(u, *key).limit(n).select(*FEATURES).withColumn(
        "_b", F.row_number().over(Window.orderBy(*FEATURES)))


def permuted_feature(df: DataFrame, feature: str, key: list[str], seed: int,
                     buckets: int = 64) -> DataFrame:
    """Replace ``feature`` by a seeded permutation of its values across rows.

    Rows are hashed into buckets and ordered within each bucket by a second
    hash; each row takes the value of the next row in its bucket (the last
    takes the first). The permutation is a function of the seed and the row
    keys, and no task holds more than one bucket's rows.
    """
    cols = [F.lit(seed), F.lit(feature)] + [F.col(k) for k in key]
    bucket = F.pmod(F.xxhash64(*cols), F.lit(buckets))
    order = F.xxhash64(F.lit("order"), *cols)
    w = Window.partitionBy("_bucket").orderBy("_order", *key)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (df.withColumn("_bucket", bucket).withColumn("_order", order)
            .withColumn(feature, F.coalesce(F.lead(feature, 1).over(w), F.first(feature).over(whole)))
            .drop("_bucket", "_order"))


def permutation_importance(model: PipelineModel, rows: DataFrame, label: str, key: list[str],
                           seed: int = 17, features: list[str] | None = None) -> DataFrame:
    """Per feature: how much r2 against ``label`` drops when the feature's values are permuted.

    A feature that the model never uses scores 0; without variation in ``label`` scores are null.
    """
    feats = features or FEATURES
    cols = list(dict.fromkeys([*key, *FEATURES, label]))
    base = rows.select(*cols).withColumn("feature_", F.lit(None).cast("string"))
    variants = [base]
    for f in feats:
        variants.append(permuted_feature(base, f, key, seed).withColumn("feature_", F.lit(f)))
    actual = F.col(label).cast("double")
    sums = predict(model, _union(variants)).groupBy("feature_").agg(
        F.sum(F.pow(actual - F.col("prediction"), 2)).alias("sse"), (F.var_pop(actual) * F.count("*")).alias("sst"))
    ref = sums.where(F.col("feature_").isNull()).select(F.col("sse").alias("base"), F.col("sst").alias("total"))
    # Sums of the same numbers in another order differ in the last digits.
    drop = F.round((F.col("sse") - F.col("base")) / F.col("total"), 12)
    return (sums.where(F.col("feature_").isNotNull()).crossJoin(ref)
            .select("feature_", F.when(F.col("total") > 0, drop).alias("score_")))


def _union(dfs: list[DataFrame]) -> DataFrame:
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def _mix(mask_bits: dict[str, F.Column]) -> list[F.Column]:
    return [F.when(mask_bits[f], F.col(f"x_{f}")).otherwise(F.col(f"b_{f}")).alias(f) for f in FEATURES]


def _keys(key: list[str]) -> list[str]:
    return [f"_key{i}" for i in range(len(key))]


def _with_background(rows: DataFrame, key: list[str], background: DataFrame) -> DataFrame:
    """Each row (keys renamed to _key0.., features to x_*) paired with every background row."""
    x = spread(rows, *key).select(*[F.col(k).alias(a) for k, a in zip(key, _keys(key))],
                                  *[F.col(f).alias(f"x_{f}") for f in FEATURES])
    b = background.select("_b", *[F.col(f).alias(f"b_{f}") for f in FEATURES])
    return x.crossJoin(F.broadcast(b))


def _restore(df: DataFrame, key: list[str]) -> DataFrame:
    for k, a in zip(key, _keys(key)):
        df = df.withColumnRenamed(a, k)
    return df


def attributions(model: PipelineModel, rows: DataFrame, key: list[str],
                 background: DataFrame) -> DataFrame:
    """attribution_j = f(x) - mean over b of f(x with feature j taken from b)."""
    pairs = _with_background(rows, key, background)
    feats = F.array(*[F.lit(f) for f in FEATURES])
    swapped = pairs.withColumn("feature_", F.explode(feats))
    k = _keys(key)
    mixed = swapped.select(*k, "feature_", *_mix({f: F.col("feature_") != f for f in FEATURES}))
    scored = predict(model, mixed).groupBy(*k, "feature_").agg(F.avg("prediction").alias("_swap"))
    own_rows = rows.select(*[F.col(c).alias(a) for c, a in zip(key, k)], *FEATURES)
    own = predict(model, own_rows).select(*k, "prediction")
    out = (scored.join(own, k)
           .select(*k, "feature_", (F.col("prediction") - F.col("_swap")).alias("attribution"),
                   "prediction"))
    return _restore(out, key)


def coalition_weights(spark: SparkSession, n: int) -> DataFrame:
    """(mask, feature index, weight) with shap_j = sum over masks of weight * v(mask)."""
    rows = []
    for mask in range(1 << n):
        size = bin(mask).count("1")
        for j in range(n):
            if mask >> j & 1:
                w = math.factorial(size - 1) * math.factorial(n - size) / math.factorial(n)
            else:
                w = -math.factorial(size) * math.factorial(n - size - 1) / math.factorial(n)
            rows.append((mask, j, w))
    return spark.createDataFrame(rows, "mask int, j int, weight double")


def shapley_values(model: PipelineModel, rows: DataFrame, key: list[str],
                   background: DataFrame) -> DataFrame:
    """Exact Shapley values over all coalitions of the features (interventional form).

    v(S) is the mean prediction with features in S from the row and the rest
    from each background row; every (row, coalition, background row) is
    scored in one transform and reduced with a small weight table.
    """
    n = len(FEATURES)
    spark = rows.sparkSession
    pairs = _with_background(rows, key, background)
    masks = pairs.withColumn("mask", F.explode(F.sequence(F.lit(0), F.lit((1 << n) - 1))))
    bits = {f: (F.shiftright(F.col("mask"), j) % 2) == 1 for j, f in enumerate(FEATURES)}
    k = _keys(key)
    mixed = masks.select(*k, "mask", *_mix(bits))
    values = predict(model, mixed).groupBy(*k, "mask").agg(F.avg("prediction").alias("v"))
    weights = F.broadcast(coalition_weights(spark, n))
    names = F.array(*[F.lit(f) for f in FEATURES])
    out = (values.join(weights, "mask").groupBy(*k, "j")
           .agg(F.sum(F.col("v") * F.col("weight")).alias("shap_value"))
           .select(*k, F.element_at(names, F.col("j") + 1).alias("feature_"), "shap_value"))
    return _restore(out, key)


def sampled_shapley_values(model: PipelineModel, rows: DataFrame, key: list[str], background: DataFrame,
                           features: list[str], orders_per_row: int = 2, seed: int = 17) -> DataFrame:
    """Shapley values for any number of ``features``, estimated from random feature orders, with their ``shap_error``.

    In one order, features switch one by one from a background row's value to the
    explained row's, and each gets the change in the prediction. Every background row
    serves ``orders_per_row`` orders, half of them the reverse of the others, so a
    row costs orders x (features + 1) predictions instead of 2^features.
    ``shap_error`` is the standard error over the orders; a linear model's values are exact.
    """
    spark, random = rows.sparkSession, np.random.default_rng(seed)
    count = background.count()
    chosen = []
    for i in range(count * orders_per_row):
        back = chosen and i // count % 2
        chosen.append((i % count, i, chosen[i - count][2][::-1] if back else random.permutation(len(features)).tolist()))
    orders = spark.createDataFrame(chosen, "_b int, _order int, _turns array<int>")
    numbered = background.select(*features, (F.row_number().over(Window.orderBy(*features)) - 1).alias("_b"))
    others = numbered.join(orders, "_b").select("_order", "_turns", *[F.col(f).alias(f"b_{f}") for f in features])
    k = _keys(key)
    own = spread(rows, *key).select(*[F.col(c).alias(a) for c, a in zip(key, k)], *[F.col(f).alias(f"x_{f}") for f in features])
    # As many orders as background rows times a constant, so this stays small enough to send everywhere.
    steps = own.crossJoin(F.broadcast(others)).withColumn("_step", F.explode(F.sequence(F.lit(0), F.lit(len(features)))))
    switched = F.slice("_turns", F.lit(1), F.col("_step"))
    mixed = steps.select(*k, "_order", "_turns", "_step", *[
        F.when(F.array_contains(switched, j), F.col(f"x_{f}")).otherwise(F.col(f"b_{f}")).alias(f)
        for j, f in enumerate(features)])
    change = F.array(F.struct(F.get("_turns", F.col("_step") - 1).alias("j"), F.col("prediction").alias("v")),
                     F.struct(F.get("_turns", F.col("_step")).alias("j"), (-F.col("prediction")).alias("v")))
    changes = predict(model, mixed).select(*k, "_order", F.explode(change).alias("c")).where("c.j IS NOT NULL")
    each = changes.groupBy(*k, "_order", "c.j").agg(F.sum("c.v").alias("v"))
    names = F.array(*map(F.lit, features))
    return _restore(each.groupBy(*k, "j").agg(F.avg("v").alias("shap_value"), (
        F.stddev_samp("v") / F.sqrt(F.count("*"))).alias("shap_error")).select(
            *k, F.get(names, F.col("j")).alias("feature_"), "shap_value", "shap_error"), key)
