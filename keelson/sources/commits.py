"""Tables that change together or not at all.

New rows of every table are first written to folders of their own, which nobody
reads yet.  One commit row, written last, lists the folders that make up each
table from then on.  Whoever reads sees the last commit; a run that stops before
its commit leaves nothing but unused folders.  One writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.session import written

COMMIT = "number long, name string, tables map<string,array<string>>"
#: A table of more change folders than this is written anew as one.
MOST_CHANGES = 8


class CommittedTables:
    """The tables under one root folder, as of the last commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> DataFrame | None:
        path = f"{self.root}/commits"
        return self.spark.read.schema(COMMIT).json(path) if written(self.spark, path) else None

    def _last(self) -> tuple[int, dict[str, list[str]]]:
        log = self._log()
        last = log.orderBy(F.col("number").desc()).first() if log is not None else None
        return (last.number, last.tables) if last else (0, {})

    def has(self, name: str) -> bool:
        """Whether a commit of this name was made."""
        log = self._log()
        return log is not None and not log.filter(F.col("name") == name).isEmpty()

    def _merged(self, parts: list[str], key: str | None) -> DataFrame:
        if key is None:
            return self.spark.read.parquet(*parts)
        frames = [self.spark.read.parquet(part) for part in parts]
        rows = frames[0]
        for newer in frames[1:]:
            # Changes are few, so Spark sends their keys to the rows they replace.
            rows = rows.join(newer.select(key), key, "left_anti").select(*rows.columns).unionByName(newer)
        return rows

    def read(self, name: str, start: str | None = None, key: str | None = None) -> DataFrame:
        """A table's rows; with a key, later changes replace rows.  ``start`` is the table to begin with."""
        parts = self._last()[1].get(name) or ([start] if start else [])
        return self._merged(parts, key)

    def commit(self, name: str, added: dict[str, DataFrame], changed: dict[str, tuple[DataFrame, str, str]]) -> None:
        """Add rows to some tables and replace rows of others (rows, key, starting table), all at once."""
        number, tables = self._last()
        new = {table: list(parts) for table, parts in tables.items()}

        def put(rows: DataFrame, table: str) -> str:
            path = f"{self.root}/{table}/{number + 1:09}-{uuid.uuid4().hex[:8]}"
            rows.write.parquet(path)
            return path

        for table, rows in added.items():
            new[table] = [*new.get(table, []), put(rows, table)]
        for table, (rows, key, start) in changed.items():
            parts = [*(new.get(table) or [start]), put(rows, table)]
            new[table] = [put(self._merged(parts, key), table)] if len(parts) > MOST_CHANGES else parts
        row = self.spark.createDataFrame([(number + 1, name, new)], COMMIT)
        row.coalesce(1).write.mode("append").json(f"{self.root}/commits")
