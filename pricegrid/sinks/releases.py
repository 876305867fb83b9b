"""Several stored tables that change together.

Each table is cut into parts (a retailer's crawl date, say), and a part is a list of
Parquet folders. A release records the folders of every part of every table;
readers take the newest one. So a job may write as many tables as it likes and
publish them at once, parts it doesn't touch keep their files, and a job that
stops before it publishes leaves nothing that a reader sees. One job at a time
may change the tables of a folder. Folders that no release names any more stay until you remove them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricegrid.sinks import fs, versions


class Release:
    """The newest release under ``folder``, as a starting point for the next."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._parts: dict[str, dict[str, list[str]]] = {}
        record = versions.read(spark, os.path.join(folder, "releases"))
        for row in record.collect() if record else []:
            self.parts(row.table)[row.part] = row.folders

    def parts(self, table: str) -> dict[str, list[str]]:
        """The folders of each part of ``table``; changes take effect when the release is published."""
        return self._parts.setdefault(table, {})

    def read(self, table: str, schema: StructType | str, parts: Iterable[str] | None = None) -> DataFrame:
        """The rows of ``table``, or of some of its parts; no other part's files are opened."""
        known = self.parts(table)
        chosen = [f for part in (known if parts is None else parts) for f in known.get(part, [])]
        if not chosen:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[os.path.join(self.folder, f) for f in chosen])

    def write(self, rows: DataFrame, table: str) -> dict[str, list[str]]:
        """Write ``rows`` to new folders by their column ``part``; returns the folder of each part.

        Adaptive execution splits a large part over several tasks.
        """
        run = os.path.join(table, uuid.uuid4().hex[:12])
        rows.hint("rebalance", "part").write.partitionBy("part").parquet(os.path.join(self.folder, run))
        names = fs.list_names(self.spark, os.path.join(self.folder, run), dirs_only=True)
        return {unquote(n.removeprefix("part=")): [os.path.join(run, n)] for n in names if n.startswith("part=")}

    def replace(self, rows: DataFrame, table: str, parts: Iterable[str] = ()) -> set[str]:
        """Put ``rows`` in place of the parts that they fall in, and of ``parts``; returns the parts with rows."""
        written = self.write(rows, table)
        for part in parts:
            self.parts(table).pop(part, None)
        self.parts(table).update(written)
        return set(written)

    def append(self, rows: DataFrame, table: str) -> None:
        """Add ``rows`` to their parts, whose earlier files stay as they are."""
        for part, folders in self.write(rows, table).items():
            self.parts(table)[part] = self.parts(table).get(part, []) + folders

    def publish(self) -> None:
        """Make all changes since the last release visible at once."""
        rows = [(table, part, folders) for table, parts in self._parts.items() for part, folders in parts.items()]
        record = self.spark.createDataFrame(rows, "table string, part string, folders array<string>")
        versions.write(record.coalesce(1), os.path.join(self.folder, "releases"))
