"""Regression jobs: encode, train, search, predict, score, store and explain.

Training reads the stored splits of the weekly panel (train, test, valid).
The panel's size is bounded by weeks x wards x types, not by the number of
reports, so model fitting stays the same size as the report log grows. The
registry remembers which family models and which search result belong to
which input folder, so jobs that explain or score "the selected model"
reuse it instead of training again.
"""

from __future__ import annotations

import json
import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.models import explain as X
from panelcast.models import regression as R
from panelcast.models.registry import ModelRegistry
from panelcast.models.search import METRICS, Options, search
from panelcast.operators.metrics import regression_scores
from panelcast.operators.partitioning import spread
from panelcast.plans.catalog import unpacked_requests
from panelcast.plans.common import save_table
from panelcast.plans.panel import training_rows, weekly_panel
from panelcast.session import store_path
from panelcast.sources import storage

KEY = ["Ward", "Primary_Type", "Date"]
# The panel's size is bounded, and a tree fit is hundreds of short passes over it: few partitions do.
TRAINING_PARTITIONS = 8
MODEL_VERSION = "m4"
PANEL_COLUMNS = ["ID", "Date", "Year", "Week", "Ward", "Primary_Type", "N_change", "N_current", "N_next"]


_CACHE_LOCK = threading.Lock()


def splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows with noisy target and split, stored once per input version and reused.

    Jobs that train several models at once call this from several threads;
    the lock makes exactly one of them write the stored table.
    """
    tag = storage.fingerprint(spark, f"{data_dir.rstrip('/')}/incident_reports.parquet")
    path = store_path(spark, "cache", tag, "training_rows")
    with _CACHE_LOCK:
        if not storage.exists(spark, f"{path}/_SUCCESS"):
            training_rows(weekly_panel(spark, data_dir)).write.mode("overwrite").partitionBy(
                "split").parquet(path)
    return spark.read.parquet(path)


def split_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    rows = splits(spark, data_dir).where(F.col("split") == name).drop("split")
    return spread(rows, *KEY, partitions=TRAINING_PARTITIONS)


def family_model(spark: SparkSession, data_dir: str, family: str, reg: ModelRegistry | None = None):
    """The family's model trained on the train split (N_next_noisy), stored once."""
    reg = reg or ModelRegistry.for_data(spark, data_dir)
    artifact = f"{family}-{MODEL_VERSION}"
    if not reg.has_artifact(artifact):
        model = R.fit(split_rows(spark, data_dir, "train"), family)
        reg.save_artifact(model, artifact)
    return reg, artifact


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel text features as 0-based category indexes in ascending binary order."""
    panel = weekly_panel(spark, data_dir)
    idx = StringIndexer(inputCols=R.CATEGORICAL, outputCols=[f"{c}_index" for c in R.CATEGORICAL],
                        stringOrderType="alphabetAsc").fit(panel)
    out = idx.transform(panel)
    return out.select("Ward", "Primary_Type", "Date",
                      *[F.col(f"{c}_index").cast("int").alias(f"{c}_index") for c in R.CATEGORICAL],
                      "N_change", "N_current")


def train_regression_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares linear model of N_next_noisy, saved under a new handle and catalogued."""
    reg = ModelRegistry.for_data(spark, data_dir)
    handle = reg.new_handle()
    model, artifact = R.fit(split_rows(spark, data_dir, "train"), "linear_regression"), f"model-{handle}"
    reg.save_artifact(model, artifact)
    train = R.predict(model, split_rows(spark, data_dir, "train"))
    valid = R.predict(model, split_rows(spark, data_dir, "valid"))
    tr = train.agg(F.count(F.lit(1)).alias("n"),
                   (-F.avg(F.pow(F.col("N_next_noisy") - F.col("prediction"), 2))).alias("mse")).first()
    v = regression_scores(valid, "N_next", "prediction").first()
    reg.register([{"model_handle": handle, "train_table_name": "panel.train",
                   "task": "regression", "algorithm": "linear_regression",
                   "target_column": R.TARGET, "options": Options().as_json(R.FEATURES),
                   "optimization_score": float(tr["mse"]), "artifact": artifact}])
    return spark.createDataFrame(
        [(handle, "linear_regression", int(tr["n"]), float(tr["mse"]),
          None if v["r2"] is None else float(v["r2"]))],
        "model_handle string, algorithm string, n_train_rows bigint, train_neg_mse double, valid_r2 double")


def ensure_family_models(spark: SparkSession, data_dir: str, families: list[str],
                         reg: ModelRegistry | None = None, parallel: int = 4) -> ModelRegistry:
    """Train and store every missing family model, several at a time."""
    reg = reg or ModelRegistry.for_data(spark, data_dir)
    missing = [f for f in families if not reg.has_artifact(f"{f}-{MODEL_VERSION}")]
    if missing:
        splits(spark, data_dir)
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            list(pool.map(lambda fam: family_model(spark, data_dir, fam, reg), missing))
    return reg


def _search_result(spark: SparkSession, data_dir: str, anew: bool = False) -> tuple[ModelRegistry, DataFrame]:
    """The newest search's trials, one row per family and fold; the search runs if there is none yet, or ``anew``."""
    reg = ModelRegistry.for_data(spark, data_dir)
    runs = f"{reg.root}/runs/search-{MODEL_VERSION}"
    done = [n for n in storage.list_names(spark, runs) if storage.exists(spark, f"{runs}/{n}/_SUCCESS")]
    report = f"{runs}/{max(done, key=int)}" if done else ""
    if anew or not done:
        options = Options(deny=["linear_regression"])
        found = search(split_rows(spark, data_dir, "train"), KEY, options)
        artifact = f"model-{reg.new_handle()}"
        reg.save_artifact(found.model, artifact)
        chosen = lambda family: family == found.algorithm
        made = reg.register([{
            "model_handle": reg.new_handle(), "train_table_name": "panel.train", "task": "regression",
            "algorithm": family, "target_column": R.TARGET, "options": options.as_json(found.features),
            "optimization_score": score, "status": "ready" if chosen(family) else "deleted",
            "artifact": artifact if chosen(family) else None} for family, score in found.scores().items()])
        of = {m["algorithm"]: m for m in made}
        report = f"{runs}/{made[0]['run_id']}"
        spark.createDataFrame(
            [(of[f]["run_id"], f, fold, n, score, of[f]["optimization_score"], chosen(f), of[f]["model_handle"],
              of[f]["model_id"], of[f]["artifact"], found.features) for f, fold, n, score in found.trials],
            "run_id bigint, algorithm string, fold int, n_rows bigint, neg_mse double, cv_neg_mse double, selected boolean, "
            "model_handle string, model_id bigint, artifact string, features array<string>",
        ).coalesce(1).write.mode("overwrite").parquet(report)
    return reg, spark.read.parquet(report)


def selected_model(spark: SparkSession, data_dir: str):
    """(registry, a trial row of the selected model) of the model search."""
    reg, report = _search_result(spark, data_dir)
    return reg, report.where("selected").first()


def train_regression_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search tree families and their settings by 3-fold cross-validated MSE; keep and catalogue the best."""
    _, report = _search_result(spark, data_dir, anew=True)
    return report.select("run_id", "algorithm", "cv_neg_mse", "selected").distinct()


def model_search_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every family's score on every fold of the newest search, with their mean and sample standard deviation."""
    _, report = _search_result(spark, data_dir)
    spread_of = report.groupBy("algorithm").agg(F.stddev_samp("neg_mse").alias("cv_std"))
    return report.join(F.broadcast(spread_of), "algorithm").select(
        "run_id", "algorithm", "fold", "n_rows", "neg_mse", "cv_neg_mse", "cv_std", "selected")


OPTION_SETS = {
    "swift": Options(allow=["linear_regression"], scored_folds=1),
    "search": Options(deny=["linear_regression"], scored_folds=1),
    "lean": Options(deny=["linear_regression"], exclude=["N_change"], metric="neg_mean_absolute_error", scored_folds=1),
}


def train_with_options(spark: SparkSession, data_dir: str, option_sets: dict[str, Options] = OPTION_SETS) -> DataFrame:
    """One model per set of options, stored under its own handle and scored on the validation rows from there."""
    reg = ModelRegistry.for_data(spark, data_dir)
    train = split_rows(spark, data_dir, "train")
    valid = split_rows(spark, data_dir, "valid")
    rows = []
    for name, options in option_sets.items():
        found, handle = search(train, KEY, options), reg.new_handle()
        reg.save_artifact(found.model, f"model-{handle}")
        reg.register([{"model_handle": handle, "train_table_name": "panel.train", "task": "regression",
                       "algorithm": found.algorithm, "target_column": R.TARGET,
                       "options": options.as_json(found.features), "artifact": f"model-{handle}",
                       "optimization_score": found.scores()[found.algorithm]}])
        scored = R.predict(reg.load_handle(handle), valid)
        score = scored.agg(METRICS[options.metric](F.col("N_next") - F.col("prediction"))).first()[0]
        rows.append((name, handle, found.algorithm, options.metric, sorted(found.features), score))
    return spark.createDataFrame(rows, "option_set string, model_handle string, algorithm string, metric string, "
                                       "selected_columns array<string>, valid_score double")


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which candidate features the stored model uses, and their share in its splits (0 for those left out)."""
    reg, sel = selected_model(spark, data_dir)
    *_, assembler, trees = reg.load_artifact(sel["artifact"]).stages
    share = dict(zip((c.removesuffix("_idx") for c in assembler.getInputCols()), trees.featureImportances.toArray()))
    return spark.createDataFrame([(f, float(share.get(f, 0)), f in sel["features"]) for f in R.FEATURES],
                                 "feature_ string, importance double, kept boolean")


def predict_test_and_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The selected model's prediction for every test and valid row (tables test_predict, valid_predict)."""
    reg, sel = selected_model(spark, data_dir)
    model = reg.load_artifact(sel["artifact"])
    rows = splits(spark, data_dir).where(F.col("split").isin("test", "valid")).select(*PANEL_COLUMNS, "split")
    pred = R.predict(model, rows, "N_next_predict")
    stored = save_table(spark, pred, "predictions", partition_by=["split"])
    save_table(spark, stored.where("split = 'test'").drop("split"), "test_predict")
    save_table(spark, stored.where("split = 'valid'").drop("split"), "valid_predict")
    return stored


def score_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """R2, negated MAE and MSE, and RMSE of the selected model per split, against N_next."""
    reg, sel = selected_model(spark, data_dir)
    model = reg.load_artifact(sel["artifact"])
    pred = R.predict(model, splits(spark, data_dir))
    return regression_scores(pred, "N_next", "prediction", by=["split"])


def model_save_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the selected model before and after storing, releasing and reloading it."""
    reg, sel = selected_model(spark, data_dir)
    valid = split_rows(spark, data_dir, "valid")
    in_memory = reg.load_artifact(sel["artifact"])
    handle = reg.new_handle()
    artifact = f"reload-{handle}"
    reg.save_artifact(in_memory, artifact)
    reg.register([{"model_handle": handle, "train_table_name": "panel.train",
                   "task": "regression", "algorithm": sel["algorithm"],
                   "target_column": R.TARGET, "options": Options().as_json(R.FEATURES), "artifact": artifact}])
    before = R.predict(in_memory, valid, "prediction_before").select(*KEY, "prediction_before")
    before = save_table(spark, before, "predictions_before_reload")
    reg.release()
    reloaded = reg.load_artifact(reg.handle_row(handle)["artifact"])
    after = R.predict(reloaded, valid, "prediction_after").select(*KEY, "prediction_after")
    return before.join(after, KEY).select(*KEY, "prediction_before", "prediction_after")


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much r2 on the test rows drops when each feature is permuted; stored with the model."""
    reg, sel = selected_model(spark, data_dir)
    model = reg.load_artifact(sel["artifact"])
    scores = X.permutation_importance(model, split_rows(spark, data_dir, "test"), "N_next", KEY)
    rows = scores.collect()
    explanation = json.dumps({"permutation_importance": {r["feature_"]: r["score_"] for r in rows}})
    reg.update(int(sel["model_id"]), model_explanation=explanation)
    return spark.createDataFrame([(r["feature_"], r["score_"]) for r in rows], "feature_ string, score_ double")


def _explain_inputs(spark: SparkSession, data_dir: str):
    reg, sel = selected_model(spark, data_dir)
    model = reg.load_artifact(sel["artifact"])
    background = X.background_sample(split_rows(spark, data_dir, "train"), KEY)
    valid = split_rows(spark, data_dir, "valid").select(*KEY, *R.FEATURES)
    return model, valid, background


def explain_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feature attributions of each validation prediction (table test_explain)."""
    model, valid, background = _explain_inputs(spark, data_dir)
    return save_table(spark, X.attributions(model, valid, KEY, background), "test_explain")


def shapley_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Shapley values of validation predictions over the six features (table test_explain_shap)."""
    model, valid, background = _explain_inputs(spark, data_dir)
    return save_table(spark, X.shapley_values(model, valid, KEY, background), "test_explain_shap")


def predict_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the stored model its handle names; flag unscorable requests."""
    scored = score_requests(spark, data_dir, unpacked_requests(spark, data_dir))
    return scored.select("request_id", "model_handle", "status", "prediction")


def score_requests(spark: SparkSession, data_dir: str, requests: DataFrame) -> DataFrame:
    """Status and prediction for unpacked requests (one row per request)."""
    reg, labelled, artifacts = _with_models(spark, data_dir, requests)
    scorable = F.col("_model") != NO_MODEL
    out = labelled.where(~scorable).withColumn("prediction", F.lit(None).cast("double"))
    for artifact in artifacts:
        out = out.unionByName(R.predict(reg.load_artifact(artifact), labelled.where(F.col("_model") == artifact)))
    extra = [c for c in ("received_at",) if c in requests.columns]
    return out.select("request_id", "model_handle", *extra, "status", "prediction")


NO_MODEL = "none"


def _with_models(spark: SparkSession, data_dir: str, requests: DataFrame) -> tuple[ModelRegistry, DataFrame, list[str]]:
    """Requests with their ``status`` and stored ``_model``, in one part per model, so that each is read once.

    A request is scored with the stored model of its handle. Catalogued models
    that came without stored files are replaced by one of the nearest family,
    trained here; an algorithm without a counterpart counts as linear. Handles
    of models for other tasks are known, but can't score a row: no prediction.
    """
    reg = ModelRegistry.for_data(spark, data_dir)
    ready = reg.catalog().where(F.col("status") == "ready").select("model_handle", "task", "algorithm", "artifact")
    asked = ready.join(requests.select("model_handle").distinct(), "model_handle", "left_semi").where(
        F.col("task") == "regression").collect()
    own = {r["model_handle"]: r["artifact"] for r in asked if r["artifact"] and reg.has_artifact(r["artifact"])}
    family = {r["model_handle"]: R.family_of(r["algorithm"]) for r in asked if r["model_handle"] not in own}
    ensure_family_models(spark, data_dir, sorted(set(family.values())), reg)
    model_of = own | {h: family_model(spark, data_dir, f, reg)[1] for h, f in family.items()}
    models = spark.createDataFrame(list(model_of.items()), "model_handle string, _model string")
    known = ready.select("model_handle", F.lit(True).alias("_known"))
    status = (F.when(~F.col("complete"), F.lit("incomplete"))
              .when(F.col("_known").isNull(), F.lit("unknown_model")).otherwise(F.lit("ok")))
    labelled = (requests.join(F.broadcast(known), "model_handle", "left")
                .join(F.broadcast(models), "model_handle", "left").withColumn("status", status)
                .withColumn("_model", F.when(F.col("status") == "ok", F.coalesce("_model", F.lit(NO_MODEL)))
                            .otherwise(F.lit(NO_MODEL))).drop("_known"))
    return reg, save_table(spark, labelled, "labelled_requests", partition_by=["_model"]), sorted(set(model_of.values()))


def explain_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feature attributions of every scorable request's prediction, by the model that its handle names.

    Equal records for one model are explained once, so they get equal attributions.
    """
    reg, labelled, artifacts = _with_models(spark, data_dir, unpacked_requests(spark, data_dir))
    background = X.background_sample(split_rows(spark, data_dir, "train"), KEY)
    parts = []
    for artifact in artifacts:
        rows = labelled.where(F.col("_model") == artifact)
        found = X.attributions(reg.load_artifact(artifact), rows.select(*R.FEATURES).distinct(), R.FEATURES, background)
        parts.append(rows.select("request_id", "model_handle", *R.FEATURES).join(found, R.FEATURES))
    out = parts[0] if parts else spark.createDataFrame(
        [], "request_id bigint, model_handle string, feature_ string, attribution double, prediction double")
    for part in parts[1:]:
        out = out.unionByName(part)
    # A mean of equal predictions can differ from them in the last digit.
    return out.select("request_id", "model_handle", "feature_", F.round("attribution", 12).alias("attribution"), "prediction")
