"""Several stored tables that are replaced together, by one commit.

New contents go to new folders. Readers see them only when a commit file names the folders, and
that file appears whole or not at all. So the tables always belong to the same run: a run that stops
halfway leaves every table as it was, and its rerun starts afresh. Folders that no commit names any
longer are left to the store's retention rules. One run at a time may write to a set.
"""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kpiloom.sinks.state_table import add_commit, last_commit

COMMIT_SCHEMA = "version long, tables map<string, struct<folder: string, columns: string>>"


class TableSet:
    """The tables stored below ``path``, and the contents that wait for the next commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.waiting = spark, path, {}

    def _read(self, folder: str, columns: str) -> DataFrame:
        return self.spark.read.schema(T.StructType.fromJson(json.loads(columns))).parquet(f"{self.path}/{folder}")

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Store the next contents of table ``name``, and return them as stored; ``read`` still gives the old ones."""
        entry = (f"{name}-{uuid.uuid4().hex}", df.schema.json())
        df.write.parquet(f"{self.path}/{entry[0]}")
        self.waiting[name] = entry
        return self._read(*entry)

    def commit(self) -> None:
        """Switch all tables written since the last commit to their next contents, at once."""
        last = last_commit(self.spark, f"{self.path}/commits", COMMIT_SCHEMA)
        tables = {name: tuple(entry) for name, entry in last.tables.items()} if last else {}
        add_commit(self.spark, f"{self.path}/commits", (last.version + 1 if last else 0, tables | self.waiting), COMMIT_SCHEMA)
        self.waiting = {}

    def read(self, name: str) -> DataFrame:
        """Table ``name`` as of the last commit."""
        last = last_commit(self.spark, f"{self.path}/commits", COMMIT_SCHEMA)
        if last is None or name not in last.tables:
            raise ValueError(f"no table {name} has been committed to {self.path}")
        return self._read(*last.tables[name])
