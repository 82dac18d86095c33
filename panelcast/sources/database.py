"""Tables published together in a named database, which later sessions find by name.

A publication writes all its tables to a new folder and then commits a list of them.
Readers see the tables of the newest list only, so a publication that stops halfway
changes nothing. Earlier folders stay for readers that still use them; whoever runs
the store decides when to remove those that no list newer than a reader names.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from panelcast.session import store_path
from panelcast.sources import storage


def _lists(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(n.split(".")[0]) for n in storage.list_names(spark, f"{root}/_lists") if n.endswith(".json"))


def default_root(spark: SparkSession, database: str) -> str:
    return store_path(spark, "databases", database)


class Publication:
    """Collects the tables of one publication; nothing changes for readers before ``finish``."""

    def __init__(self, spark: SparkSession, database: str, root: str | None = None):
        self.spark, self.database = spark, database
        self.root = (root or default_root(spark, database)).rstrip("/")
        self.tables: dict[str, str] = {}
        self._folder = f"{self.root}/tables/{uuid.uuid4().hex}"

    def add(self, name: str, rows: DataFrame) -> DataFrame:
        """Store a table of the publication and return its stored rows."""
        rows.write.parquet(f"{self._folder}/{name}")
        self.tables[name] = f"{self._folder}/{name}"
        return self.spark.read.parquet(self.tables[name])

    def finish(self) -> list[str]:
        """Let the database's names refer to these tables; other tables of earlier publications stay."""
        while True:
            known = _lists(self.spark, self.root)
            earlier = json.loads(storage.read_text(self.spark, f"{self.root}/_lists/{known[-1]:06d}.json")) if known else {}
            number = known[-1] + 1 if known else 0
            if storage.create_new(self.spark, f"{self.root}/_lists/{number:06d}.json", json.dumps(earlier | self.tables)):
                return open_database(self.spark, self.database, self.root)


def open_database(spark: SparkSession, database: str, root: str | None = None) -> list[str]:
    """Make the newest published tables available as ``database.table`` in this session; their names."""
    root = (root or default_root(spark, database)).rstrip("/")
    known = _lists(spark, root)
    tables = json.loads(storage.read_text(spark, f"{root}/_lists/{known[-1]:06d}.json")) if known else {}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}/own'")
    for name, path in sorted(tables.items()):
        table = f"`{database}`.`{name}`"
        if spark.catalog.tableExists(f"{database}.{name}"):
            if spark.table(table).schema == spark.read.parquet(path).schema:
                spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
                spark.catalog.refreshTable(table)
                continue
            spark.sql(f"DROP TABLE {table}")  # the table is external, so its files stay
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    return sorted(tables)
