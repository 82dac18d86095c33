"""Exactly-once table sinks for ``foreachBatch``.

Structured Streaming may replay a micro-batch after a failure, with the same
batch id and the same rows. Each sink writes a batch's result under a folder
named for the batch id and then a commit marker; a replayed batch that is
already committed is skipped, and readers only see committed batches.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources import storage


class VersionedTable:
    """A table replaced as a whole by each batch that changes it (for small, keyed results)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def committed(self) -> list[int]:
        names = storage.list_names(self.spark, f"{self.root}/_commits")
        return sorted(int(n.split(".")[0]) for n in names if n.endswith(".json"))

    def current(self, schema: str) -> DataFrame:
        done = self.committed()
        if not done:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(f"{self.root}/v{done[-1]:09d}")

    def commit(self, batch_id: int, df: DataFrame) -> None:
        if batch_id in self.committed():
            return
        df.write.mode("overwrite").parquet(f"{self.root}/v{batch_id:09d}")
        storage.write_marker(self.spark, f"{self.root}/_commits/{batch_id:09d}.json",
                             json.dumps({"batch_id": batch_id}))


class VersionedTables:
    """Several tables changed together: one commit marker makes all of a batch's parts visible.

    A table is either replaced by each batch (``current``) or a log that batches add to (``log``).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def committed(self) -> list[int]:
        names = storage.list_names(self.spark, f"{self.root}/_commits")
        return sorted(int(n.split(".")[0]) for n in names if n.endswith(".json"))

    def current(self, name: str, schema: str) -> DataFrame:
        done = self.committed()
        if not done:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(f"{self.root}/{name}/v{done[-1]:09d}")

    def log(self, name: str, schema: str) -> DataFrame:
        """The parts that all committed batches wrote."""
        done = self.committed()
        if not done:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{name}/v{b:09d}" for b in done])

    def write(self, batch_id: int, name: str, df: DataFrame) -> DataFrame:
        """Store one part of a batch ahead of its commit, and return it as stored."""
        path = f"{self.root}/{name}/v{batch_id:09d}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def commit(self, batch_id: int, parts: dict[str, DataFrame]) -> None:
        if batch_id in self.committed():
            return
        for name, df in parts.items():
            self.write(batch_id, name, df)
        storage.write_marker(self.spark, f"{self.root}/_commits/{batch_id:09d}.json",
                             json.dumps({"batch_id": batch_id, "parts": sorted(parts)}))


class AppendTable:
    """A table that each batch appends to, once per batch id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def committed(self) -> list[int]:
        names = storage.list_names(self.spark, f"{self.root}/_commits")
        return sorted(int(n.split(".")[0]) for n in names if n.endswith(".json"))

    def append(self, batch_id: int, df: DataFrame) -> None:
        if batch_id in self.committed():
            return
        df.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id:09d}")
        storage.write_marker(self.spark, f"{self.root}/_commits/{batch_id:09d}.json",
                             json.dumps({"batch_id": batch_id}))

    def read(self, schema: str) -> DataFrame:
        done = self.committed()
        if not done:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(*[f"{self.root}/batch={b:09d}" for b in done]).select(
            *[f.split()[0].strip("`") for f in schema.split(", ")])
