import itertools

import numpy as np
from pyspark.sql import functions as F

from panelcast.models import explain as X
from panelcast.models import regression as R

KEY = ["Ward", "Primary_Type", "Date"]


def _planted(spark, weeks=80, wards=50):
    """Counts driven by ward level, type level and N_current, plus a pure-noise feature (Week)."""
    df = spark.range(weeks * wards * 3).select(
        (F.col("id") % wards + 1).alias("w"), (F.floor(F.col("id") / wards) % 3).alias("t"),
        F.floor(F.col("id") / (wards * 3)).alias("k"), "id")
    level = 1 + (F.col("w") % 7) * 0.5
    noise = (F.pmod(F.xxhash64("id"), F.lit(1000)) / 1000.0 - 0.5)
    cur = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(20)).cast("long")
    return df.select(
        F.lpad(F.col("w").cast("string"), 2, "0").alias("Ward"),
        F.element_at(F.array(F.lit("A"), F.lit("B"), F.lit("C")), (F.col("t") + 1).cast("int")).alias("Primary_Type"),
        F.date_add(F.lit("2010-01-03").cast("date"), (F.col("k") * 7).cast("int")).alias("Date"),
        (2010 + F.floor(F.col("k") / 52)).cast("string").alias("Year"),
        F.lpad((F.col("k") % 52 + 1).cast("string"), 2, "0").alias("Week"),
        (cur - 3).alias("N_change"), cur.alias("N_current"),
        (level * (1 + F.col("t")) + 0.8 * cur + noise).alias("N_next_noisy"),
        (level * (1 + F.col("t")) + 0.8 * cur).alias("N_next"))


def test_tree_search_beats_the_mean_on_planted_signal(spark):
    data = _planted(spark).cache()
    train, test = data.where("Date < '2011-01-01'"), data.where("Date >= '2011-01-01'")
    model = R.fit(train, "gradient_boosted_trees")
    pred = R.predict(model, test)
    mse = pred.select(F.avg(F.pow(F.col("N_next") - F.col("prediction"), 2))).first()[0]
    var = test.select(F.var_pop("N_next")).first()[0]
    assert mse < 0.5 * var  # unseen Year labels in the test period are accepted
    scores = dict((f, s) for f, s in [(r.feature_, r.score_) for r in
                  X.permutation_importance(model, test, "N_next", KEY).collect()])
    assert scores["N_current"] > scores["Week"]


def test_linear_explanations_match_closed_form(spark):
    data = _planted(spark, weeks=30, wards=10).cache()
    model = R.fit(data, "linear_regression")
    bg = X.background_sample(data, KEY, n=20)
    rows = data.where("Date = '2010-03-07'").limit(15).cache()
    att = X.attributions(model, rows, KEY, bg)
    shap = X.shapley_values(model, rows, KEY, bg)
    # For a linear model both equal the coefficient times (x_j - mean of the background's x_j);
    # for N_current that is the fitted slope.
    lr = model.stages[-1]
    slope = float(lr.coefficients[-1])
    mean_bg = bg.select(F.avg("N_current")).first()[0]
    xs = {tuple(r[k] for k in KEY): r.N_current for r in rows.collect()}
    for r in att.where("feature_ = 'N_current'").collect():
        assert abs(r.attribution - slope * (xs[(r.Ward, r.Primary_Type, r.Date)] - mean_bg)) < 1e-6
    j = shap.join(att.select(*KEY, "feature_", "attribution"), KEY + ["feature_"])
    assert j.select(F.max(F.abs(F.col("shap_value") - F.col("attribution")))).first()[0] < 1e-6
    # Shapley values add up to f(x) minus the mean background prediction.
    base = R.predict(model, bg).select(F.avg("prediction")).first()[0]
    total = shap.groupBy(*KEY).agg(F.sum("shap_value").alias("s"))
    own = R.predict(model, rows).select(*KEY, "prediction")
    gap = total.join(own, KEY).select(F.max(F.abs(F.col("s") - (F.col("prediction") - base)))).first()[0]
    assert gap < 1e-6


def test_unused_feature_has_zero_importance_and_attribution(spark):
    data = _planted(spark, weeks=30, wards=10).cache()
    model = R.fit(data, "decision_tree", features=["Ward", "Primary_Type", "N_current"])
    full = data.select(*KEY, *R.FEATURES, "N_next")
    imp = {r.feature_: r.score_ for r in X.permutation_importance(model, full, "N_next", KEY).collect()}
    assert imp["Week"] == 0 and imp["Year"] == 0 and imp["N_change"] == 0
    bg = X.background_sample(data, KEY, n=20)
    att = X.attributions(model, full.limit(10), KEY, bg).where("feature_ = 'Week'")
    assert np.allclose([r.attribution for r in att.collect()], 0.0)


def test_trees_take_more_categories_than_default_bins(spark):
    rows = spark.range(600).select(
        (F.col("id") % 200 + 1).cast("string").alias("Ward"), F.lit("A").alias("Primary_Type"),
        F.lit("2010").alias("Year"), F.lit("01").alias("Week"), F.lit(0).alias("N_change"),
        (F.col("id") % 5).alias("N_current"), (F.col("id") % 200).cast("double").alias("N_next_noisy"))
    assert R.predict(R.fit(rows, "decision_tree"), rows).where("prediction is null").count() == 0


def test_every_request_is_answered_by_its_own_model(spark, small_dir, monkeypatch):
    from panelcast.models.registry import ModelRegistry
    from panelcast.plans import models as M

    reg = ModelRegistry(spark, f"{spark.conf.get('panelcast.store.dir')}/own-models")
    data = _planted(spark, weeks=20, wards=5).cache()
    entries = []
    for i, scale in enumerate((1, 3)):
        reg.save_artifact(R.fit(data.withColumn("N_next_noisy", F.col("N_next_noisy") * scale), "linear_regression"), f"m{i}")
        entries.append({"model_id": i, "model_handle": f"h{i}", "task": "regression",
                        "algorithm": "linear_regression", "artifact": f"m{i}"})
    entries += [{"model_id": 2, "model_handle": "svr", "task": "regression", "algorithm": "SVR"},
                {"model_id": 3, "model_handle": "daily", "task": "forecasting", "algorithm": "naive"}]
    reg.register(entries)
    monkeypatch.setattr(M.ModelRegistry, "for_data", classmethod(lambda cls, *_: reg))
    monkeypatch.setattr(M, "ensure_family_models", lambda *_: reg)
    monkeypatch.setattr(M, "family_model", lambda *_: (reg, "m0"))
    one = data.limit(1).select(*R.FEATURES, F.lit(True).alias("complete"))
    asked = spark.createDataFrame([(i, h) for i, h in enumerate(["h0", "h1", "svr", "daily", "none"])],
                                  "request_id bigint, model_handle string")
    got = {r.model_handle: r for r in M.score_requests(spark, small_dir, asked.join(one)).collect()}
    assert len(got) == 5 and abs(got["h1"].prediction - 3 * got["h0"].prediction) < 1e-4
    assert got["svr"].prediction == got["h0"].prediction
    assert (got["daily"].status, got["daily"].prediction, got["none"].status) == ("ok", None, "unknown_model")


def test_sampled_shapley_values_of_fifteen_features(spark):
    random = np.random.default_rng(3)
    names = [f"f{i}" for i in range(15)]
    values = random.normal(size=(60, 15))
    rows = spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(values)], ["id", *names]).cache()
    weights = np.arange(15) - 7.0
    rows = rows.withColumn("y", sum((F.col(n) * w for n, w in zip(names, weights)), F.lit(1.0)))
    background = rows.where("id < 8").select(*names)
    model = R.fit(rows, "linear_regression", "y", features=names)
    got = X.sampled_shapley_values(model, rows.where("id >= 50"), ["id"], background, names).toPandas()
    assert len(got) == 150 and (got["shap_error"] >= 0).all()
    closed = weights * (values - values[:8].mean(axis=0))
    assert np.allclose(got["shap_value"], [closed[r.id][names.index(r.feature_)] for r in got.itertuples()], atol=1e-5)
    # With interactions, the values still add up, and few are further off than three standard errors.
    trees = R.fit(rows, "decision_tree", "y", features=names[:4])
    some = X.sampled_shapley_values(trees, rows.where("id = 50"), ["id"], background, names[:4], orders_per_row=40).toPandas()
    exact = _exact(trees, rows.where("id = 50").first(), background.collect(), names[:4], spark)
    assert abs(some["shap_value"].sum() - sum(exact.values())) < 1e-9
    assert all(abs(r.shap_value - exact[r.feature_]) <= 4 * r.shap_error + 1e-9 for r in some.itertuples())


def _exact(model, row, background, names, spark):
    """Shapley values by their definition, over all feature orders."""
    masks = list(itertools.product([0, 1], repeat=len(names)))
    mixed = [(i, *[float(row[n] if on else b[n]) for n, on in zip(names, mask)]) for i, mask in enumerate(masks) for b in background]
    found = R.predict(model, spark.createDataFrame(mixed, ["mask", *names])).groupBy("mask").avg("prediction").collect()
    value = {masks[r[0]]: r[1] for r in found}
    total = dict.fromkeys(names, 0.0)
    orders = list(itertools.permutations(range(len(names))))
    for order in orders:
        mask = [0] * len(names)
        for j in order:
            before = value[tuple(mask)]
            mask[j] = 1
            total[names[j]] += (value[tuple(mask)] - before) / len(orders)
    return total
