"""Keep the newest version of each keyed record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first row under ``order`` (put the newest first).

    Written as ``row_number() = 1`` over a window so that Catalyst can prune
    unused columns below it and apply its group-limit optimisation before the
    shuffle; the shuffle is by the key, which has no hot values when records
    have a bounded number of versions.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_version_rank", F.row_number().over(w))
            .where(F.col("_version_rank") == 1)
            .drop("_version_rank"))
