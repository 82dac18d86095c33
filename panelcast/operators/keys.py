"""Dense 1-based surrogate keys without a single-partition window.

A global ``row_number()`` moves every row into one task and
``monotonically_increasing_id()`` leaves gaps. Instead rows are (optionally)
range-partitioned and sorted, the partitions are stored once with
``checkpoint()`` so every later pass sees identical rows in identical order,
each partition's row count is taken, and a running sum of those counts, a
DataFrame with one row per partition, is broadcast as the partition offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import checkpoint_dir


def dense_key(df: DataFrame, name: str, order: list[Column] | None = None,
              stable_input: bool = False) -> DataFrame:
    """Add ``name``: 1..n without gaps, following ``order`` when given.

    Without ``order`` the numbering follows the input's own partitions; pass
    ``stable_input=True`` only when re-reading the input yields the same rows
    in the same partitions (a file scan does), which skips the checkpoint.
    """
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    if order or not stable_input:
        checkpoint_dir(df.sparkSession)
        df = df.checkpoint(eager=True)
    tagged = (df.withColumn("_pid", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    local_index = F.col("_row") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + local_index + 1).cast("long"))
            .drop("_pid", "_row", "_offset"))
