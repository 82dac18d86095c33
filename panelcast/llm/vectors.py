"""Embedding vectors as whole numbers, so that their sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries are held within this range, so that the product of two vectors fits 64 bits.
LARGEST = 1 << 28


def whole_vectors(df: DataFrame, vector: str, scale: int, offset: int = 0) -> DataFrame:
    """``df`` with each entry c of ``vector`` as the whole number floor(scale * c) + offset.

    Rows whose vector is null or has a null or non-finite entry are left out.
    Vectors shorter than the longest one are filled up with zeros.
    """
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    usable = df.where(F.col(vector).isNotNull() & finite)
    longest = usable.agg(F.max(F.size(vector))).first()[0] or 0
    whole = F.transform(vector, lambda c: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(c.cast("double") * scale))) + F.lit(offset).cast("bigint"))
    filled = F.concat(whole, F.array_repeat(F.lit(offset).cast("bigint"), F.lit(longest) - F.size(vector)))
    return usable.withColumn(vector, filled)


def matrix_of(column: pa.Array, size: int) -> np.ndarray:
    """A column of equally long vectors as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
