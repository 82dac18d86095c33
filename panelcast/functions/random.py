"""Seeded pseudo-random values that depend only on a row's key.

``rand(seed)`` depends on partitioning and row order, so splits drawn with it
change when a job is re-planned or an executor is lost. Hashing the row's
natural key with a seed and a per-use salt gives the same value on every run
and every engine that has MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = float(2 ** 32)


def seeded_uniform(seed: int, salt: str, *key: str | Column) -> Column:
    """Uniform value in [0, 1): the first 8 hex digits of md5("seed:salt:key...") / 2^32."""
    parts = [F.lit(str(seed)), F.lit(salt)] + [
        (F.col(k) if isinstance(k, str) else k).cast("string") for k in key]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(_TWO_32)
