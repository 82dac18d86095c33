"""Reproducible target jitter and train/test/valid splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.random import seeded_uniform


def jitter(df: DataFrame, target: str, seed: int, key: list[str],
           width: float = 0.5, name: str | None = None) -> DataFrame:
    """Add ``<target>_noisy = target + (v - 0.5) * width``, v seeded by the row key."""
    v = seeded_uniform(seed, "noise", *key)
    return df.withColumn(name or f"{target}_noisy",
                         (F.col(target) + (v - F.lit(0.5)) * F.lit(width)).cast("double"))


def split_by_cutoff_and_share(df: DataFrame, time: str, cutoff: str, share: float,
                              seed: int, key: list[str], name: str = "split") -> DataFrame:
    """``valid`` on or after the cutoff; before it ``train`` when u < share, else ``test``."""
    u = seeded_uniform(seed, "split", *key)
    return df.withColumn(
        name,
        F.when(F.col(time) >= F.lit(cutoff).cast("date"), F.lit("valid"))
        .when(u < F.lit(share), F.lit("train")).otherwise(F.lit("test")))
