"""Bounded, repeatable samples of labelled rows for fitting a classifier."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.random import seeded_uniform


def labelled_sample(df: DataFrame, key: str, label: str, per_label: int, seed: int = 7) -> DataFrame:
    """About ``per_label`` rows of each label (all rows of a rarer one), chosen by a hash of the key.

    Rows with a null label are left out. The choice needs one small count per
    label and no shuffle of the rows; it doesn't depend on partitions.
    """
    labelled = df.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    if not counts:
        return labelled.limit(0)
    share = F.lit(0.0)
    for value, count in sorted(counts.items(), key=str):
        share = F.when(F.col(label) == F.lit(value), min(1.0, per_label / count)).otherwise(share)
    return labelled.where(seeded_uniform(seed, "fit", key) < share)


def fit_in_one_task(sample: DataFrame, fit: Callable[[pd.DataFrame], Any]) -> Any:
    """What ``fit`` makes of a bounded sample, or None if it is empty.

    The sample's rows go to one task, so that only the fitted model takes up memory on the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch.to_pandas() for batch in batches if batch.num_rows]
        if parts:
            model = pickle.dumps(fit(pd.concat(parts, ignore_index=True)))
            yield pa.RecordBatch.from_pydict({"model": pa.array([model], pa.binary())})

    found = sample.repartition(1).mapInArrow(run, "model binary").collect()
    return pickle.loads(found[0]["model"]) if found else None
