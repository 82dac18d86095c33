"""Documents in key order on many tasks: consecutive key ranges, each sorted within one task."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = "_block"


def key_range_blocks(df: DataFrame, key: str, rows_per_block: int = 2048) -> tuple[DataFrame, int]:
    """Add ``_block``, the 0-based number of the key range that a row falls into.

    Ranges hold about ``rows_per_block`` rows and follow the order of the key;
    rows with a null key join the first range. Also returns the number of ranges.
    The boundaries come from an approximate-quantile sketch of the key alone.
    """
    blocks = max(1, -(-df.count() // rows_per_block))
    cuts: list[float] = []
    if blocks > 1:
        shares = [i / blocks for i in range(1, blocks)]
        cuts = sorted(set(df.approxQuantile(key, shares, 1 / (4 * blocks))))
    if not cuts:
        return df.withColumn(BLOCK, F.lit(0)), 1
    position = "_block_key"
    cut = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol=position, outputCol=BLOCK)
    low = F.lit(float("-inf"))
    placed = cut.transform(df.withColumn(position, F.coalesce(F.col(key).cast("double"), low)))
    return placed.drop(position).withColumn(BLOCK, F.col(BLOCK).cast("int")), len(cuts) + 1
