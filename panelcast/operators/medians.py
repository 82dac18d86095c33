"""Exact medians of any number of values, without a task that holds them all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import checkpoint_dir


def exact_medians(df: DataFrame, value: str, name: str, by: Sequence[str] = ()) -> DataFrame:
    """The median of ``value`` per group as double; an even count gives the mean of the middle two.

    Distinct values are counted and range-partitioned. The partitions' totals
    tell which of them hold the middle ranks, and only those are searched.
    Null values are ignored; so are groups with a null key.
    """
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*by, F.col(value).cast("double").alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
              .repartitionByRange(*by, "_value"))
    checkpoint_dir(df.sparkSession)
    placed = counts.checkpoint(eager=True).withColumn("_part", F.spark_partition_id())
    group = Window.partitionBy(*by)
    parts = (placed.groupBy(*by, "_part").agg(F.sum("_n").alias("_rows"))
             .withColumn("_before", F.sum("_rows").over(group.orderBy("_part")) - F.col("_rows"))
             .withColumn("_total", F.sum("_rows").over(group)))
    middle = [F.floor((F.col("_total") + 1) / 2), F.floor(F.col("_total") / 2) + 1]

    def holds(before, rows):
        return [((rank > before) & (rank <= before + rows)).cast("int") for rank in middle]

    low, high = holds(F.col("_before"), F.col("_rows"))
    searched = placed.join(parts.where(low + high > 0), [*by, "_part"])
    upto = F.sum("_n").over(Window.partitionBy(*by, "_part").orderBy("_value"))
    ranked = searched.withColumn("_start", F.col("_before") + upto - F.col("_n"))
    low, high = holds(F.col("_start"), F.col("_n"))
    return ranked.groupBy(*by).agg((F.sum(F.col("_value") * (low + high)) / 2).alias(name))
