"""Partition-count helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, *keys: str, partitions: int = 32) -> DataFrame:
    """Deal the rows of a small table out by ``keys``, before work that multiplies each row.

    Small stored tables are packed into very few scan partitions; cross joins
    with a background set or model training would then run in one task. The
    number of partitions is fixed, so results that depend on the layout (such as
    the rows that a forest's trees draw) are the same on every cluster.
    """
    return df.repartition(partitions, *keys)
