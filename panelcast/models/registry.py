"""A model catalog with versioned metadata and stored MLlib pipelines.

The catalog is a small Parquet table with the columns of the input
``model_catalog``. It is copied into the store root on first use; every
change writes a complete new version folder and then a commit marker, so a
reader sees either the old or the new catalog. If two jobs change it at once, the
slower one applies its change again to the newer version. Models are saved with
MLlib's writer under ``artifacts/<name>``; a catalog row records which
artifact holds its model. Catalog rows trained from the same table, family
and options share one artifact, because MLlib training with a fixed seed
yields the same model for them.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import store_path
from panelcast.sources import storage
from panelcast.sources.reports import read_table

CATALOG_COLUMNS = ["model_id", "model_handle", "train_table_name", "run_id", "task", "algorithm",
                   "target_column", "options", "optimization_score", "model_explanation",
                   "created_at", "status", "artifact"]
CATALOG_SCHEMA = ("model_id bigint, model_handle string, train_table_name string, run_id bigint, "
                  "task string, algorithm string, target_column string, options string, "
                  "optimization_score double, model_explanation string, created_at timestamp_ntz, "
                  "status string, artifact string")
#: Folders of models that this process has stored.
_STORED_HERE: set[str] = set()
_TYPES = dict(s.split(" ", 1) for s in CATALOG_SCHEMA.split(", "))


class ModelRegistry:
    def __init__(self, spark: SparkSession, root: str, seed_catalog: DataFrame | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        self._seed = seed_catalog
        self._loaded: dict[str, PipelineModel] = {}

    @classmethod
    def for_data(cls, spark: SparkSession, data_dir: str, namespace: str | None = None) -> "ModelRegistry":
        """The registry seeded from ``data_dir``'s model_catalog.

        Jobs share one registry per input folder; a ``namespace`` gives a
        separate registry (for example a scratch copy of the catalog).
        """
        base = data_dir.rstrip("/")
        tag = storage.fingerprint(spark, f"{base}/incident_reports.parquet", f"{base}/model_catalog.parquet")
        seed = read_table(spark, data_dir, "model_catalog")
        parts = ["models", tag] + ([namespace] if namespace else [])
        return cls(spark, store_path(spark, *parts), seed)

    # ---- catalog versions -------------------------------------------------------------
    def _newest(self) -> int:
        names = storage.list_names(self.spark, f"{self.root}/_commits")
        return max((int(n.split(".")[0]) for n in names if n.endswith(".json")), default=-1)

    def _stored(self, version: int) -> DataFrame:
        folder = json.loads(storage.read_text(self.spark, f"{self.root}/_commits/{version:06d}.json"))["folder"]
        return self.spark.read.schema(CATALOG_SCHEMA).parquet(f"{self.root}/catalog/{folder}")

    def catalog(self) -> DataFrame:
        version = self._newest()
        if version >= 0:
            return self._stored(version)
        seed = self._seed if self._seed is not None else self.spark.createDataFrame([], CATALOG_SCHEMA)
        self._commit(seed.select([F.col(c).cast(_TYPES[c]).alias(c) if c in seed.columns
                                  else F.lit(None).cast(_TYPES[c]).alias(c) for c in CATALOG_COLUMNS]), 0)
        return self._stored(self._newest())

    def _commit(self, rows: DataFrame, version: int) -> bool:
        """Store a version; false if another job has stored it meanwhile."""
        folder = f"v{version:06d}-{uuid.uuid4().hex}"
        rows.select(*CATALOG_COLUMNS).coalesce(1).write.parquet(f"{self.root}/catalog/{folder}")
        return storage.create_new(self.spark, f"{self.root}/_commits/{version:06d}.json", json.dumps({"folder": folder}))

    def _change(self, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply a change to the newest catalog, again if another job's change came first."""
        self.catalog()
        while True:
            version = self._newest()
            if self._commit(change(self._stored(version)), version + 1):
                return self._stored(version + 1)

    def rows(self) -> list[dict]:
        return [r.asDict() for r in self.catalog().collect()]

    def register(self, entries: list[dict]) -> list[dict]:
        """Append catalog rows (dicts keyed by catalog column) and return them.

        They get the next free model ids and share the next run id.
        """
        now = dt.datetime.now().replace(microsecond=0)
        made: list[dict] = []

        def append(current: DataFrame) -> DataFrame:
            last = current.agg(F.max("model_id"), F.max("run_id")).first()
            made[:] = [{**dict.fromkeys(CATALOG_COLUMNS), "created_at": now, "status": "ready", **e,
                        "model_id": int(last[0] or 0) + 1 + i, "run_id": int(last[1] or 0) + 1}
                       for i, e in enumerate(entries)]
            return current.unionByName(self.spark.createDataFrame(
                [tuple(e[c] for c in CATALOG_COLUMNS) for e in made], CATALOG_SCHEMA))

        self._change(append)
        return made

    def update(self, model_id: int, **values) -> DataFrame:
        return self._change(lambda current: current.select(*[
            F.when(F.col("model_id") == model_id, F.lit(values[c]).cast(_TYPES[c])).otherwise(F.col(c)).alias(c)
            if c in values else F.col(c) for c in CATALOG_COLUMNS]))

    def delete_model(self, model_id: int) -> DataFrame:
        """New catalog version without the model.

        Its stored files go too if no other row uses them and this process stored
        them; files of earlier runs stay, without a catalog row.
        """
        gone = [r[0] for r in self.catalog().where(F.col("model_id") == model_id).select("artifact").collect()]
        out = self._change(lambda current: current.where(F.col("model_id") != model_id))
        used = {r[0] for r in out.select("artifact").distinct().collect()}
        for path in _STORED_HERE & {self.artifact_path(a) for a in gone if a and a not in used}:
            storage.delete(self.spark, path)
            _STORED_HERE.discard(path)
        return out

    # ---- artifacts -------------------------------------------------------------------
    def artifact_path(self, artifact: str) -> str:
        return f"{self.root}/artifacts/{artifact}"

    def has_artifact(self, artifact: str) -> bool:
        return storage.exists(self.spark, f"{self.artifact_path(artifact)}/metadata")

    def save_artifact(self, model: PipelineModel, artifact: str) -> None:
        model.write().overwrite().save(self.artifact_path(artifact))
        _STORED_HERE.add(self.artifact_path(artifact))

    def save_table(self, rows: DataFrame, artifact: str) -> DataFrame:
        """Store a model that consists of rows, and return them as stored."""
        rows.write.parquet(self.artifact_path(artifact))
        _STORED_HERE.add(self.artifact_path(artifact))
        return self.spark.read.parquet(self.artifact_path(artifact))

    def load_artifact(self, artifact: str) -> PipelineModel:
        if artifact not in self._loaded:
            self._loaded[artifact] = PipelineModel.load(self.artifact_path(artifact))
        return self._loaded[artifact]

    def load_handle(self, handle: str) -> PipelineModel:
        """The stored model that a handle names."""
        row = self.handle_row(handle)
        if not row or not row["artifact"]:
            raise KeyError(f"no stored model {handle}")
        return self.load_artifact(row["artifact"])

    def release(self, artifact: str | None = None) -> None:
        """Drop loaded models from memory (all of them without an argument)."""
        if artifact is None:
            self._loaded.clear()
        else:
            self._loaded.pop(artifact, None)

    def handle_row(self, handle: str) -> dict | None:
        rows = self.catalog().where(F.col("model_handle") == handle).collect()
        return rows[0].asDict() if rows else None

    @staticmethod
    def new_handle(prefix: str = "panel.train") -> str:
        return f"{prefix}_pc_{uuid.uuid4().hex}"
