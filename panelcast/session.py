"""Spark session and storage-root helpers.

Jobs that store tables or models write them under one *store root*: the
setting ``panelcast.store.dir`` when given, otherwise a ``panelcast`` folder
inside the cluster's shared checkpoint directory (``spark.checkpoint.dir``).
Only a local-mode session without either setting gets a fresh folder of its
own, so tests and single-machine runs work without configuration.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

STORE_CONF = "panelcast.store.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "panelcast",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs are written for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not conf:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; a cluster needs a shared checkpoint folder")
        conf = tempfile.mkdtemp(prefix="panelcast-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def store_root(spark: SparkSession) -> str:
    """Root folder for stored tables, models and stream state."""
    explicit = spark.conf.get(STORE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    cached = spark.conf.get("panelcast.store.resolved", None)
    if cached:
        return cached
    ckpt = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_CONF, None)
    if ckpt:
        root = ckpt.rstrip("/") + "/panelcast"
    elif _is_local(spark):
        root = tempfile.mkdtemp(prefix="panelcast-store-")
    else:
        raise RuntimeError(f"set {STORE_CONF} or {CHECKPOINT_CONF} to a shared folder")
    spark.conf.set("panelcast.store.resolved", root)
    return root


def store_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([store_root(spark), *parts])
