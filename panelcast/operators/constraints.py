"""Declared-constraint checks reported as data, not enforced by dropping rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_constraints(df: DataFrame, key: str, not_null: list[str]) -> DataFrame:
    """One row per check: ``primary_key(key)`` and ``not_null(c)`` for each column.

    The key check counts every row whose key occurs more than once and the
    number of such keys; it is one partial-aggregated shuffle by key. All
    NOT NULL checks share a single pass.
    """
    dup = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
           .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations"),
                F.count(F.lit(1)).cast("long").alias("distinct_values"))
           .select(F.lit(f"primary_key({key})").alias("check"), "violations", "distinct_values"))
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null])
    stack = ", ".join(f"'not_null({c})', `{c}`" for c in not_null)
    null_rows = nulls.selectExpr(f"stack({len(not_null)}, {stack}) as (check, violations)").select(
        "check", F.col("violations").cast("long"), F.lit(None).cast("long").alias("distinct_values"))
    both = dup.unionByName(null_rows)
    return both.withColumn("passed", F.col("violations") == 0)
