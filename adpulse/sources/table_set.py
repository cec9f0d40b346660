"""Tables that change together, in one commit.

::

    <root>/parts/<table>/<key>/   Parquet files, written once and never changed
    <root>/marks/<table>/<key>/   ids of rows deleted from older parts
    <root>/commits/               one record per commit: the parts of each table

A change writes new parts first and then one commit record that names the parts
of every table. Readers take the newest record, so they see all tables as they
were before the change or as they are after it, never a mix, and a job that
stops half way leaves the old tables in place. Rows can be appended to or
deleted from a table without rewriting it: deletions are kept as ids and taken
out on reading.

Tables without a commit are read from the folder the set was opened over, which
is never written. One writer at a time; a change that finds a newer commit than
it started from fails.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.sources import tables
from adpulse.sources.schemas import BRONZE, GOLD, TABLE_SCHEMAS
from adpulse.sources.warehouse import read_or_none

GOLD_TABLE = "gold"
ARCHIVE_TABLE = "bronze_archive"
SCHEMAS = TABLE_SCHEMAS | {GOLD_TABLE: GOLD, ARCHIVE_TABLE: BRONZE}

_COMMITS = ("number long, tables map<string, array<struct<path: string, "
            "marks: array<string>>>>, committed_at timestamp")

#: Folders that this process has written; no others are ever removed.
_written: set[str] = set()


@dataclass(frozen=True)
class Part:
    """One written part of a table, and the ids deleted from it since."""
    path: str
    marks: tuple[str, ...] = ()


class TableSet:
    """The current tables under ``root``, opened over ``seed_dir``."""

    def __init__(self, spark: SparkSession, root: str,
                 seed_dir: str | None = None):
        self.spark, self.root, self.seed_dir = spark, root.rstrip("/"), seed_dir

    def state(self) -> tuple[int, dict[str, list[Part]]]:
        """The number of the newest commit (0: none) and its tables."""
        commits = read_or_none(self.spark, os.path.join(self.root, "commits"),
                               _COMMITS)
        last = (commits.orderBy(F.desc("number")).first()
                if commits is not None else None)
        if last is None:
            return 0, {}
        return last.number, {
            table: [Part(p.path, tuple(p.marks)) for p in parts]
            for table, parts in last.tables.items()}

    def parts(self, table: str, state: dict[str, list[Part]]) -> list[Part]:
        if table in state:
            return state[table]
        if self.seed_dir is None or table not in TABLE_SCHEMAS:
            return []
        return [Part(tables.table_path(self.seed_dir, table))]

    def read(self, table: str) -> DataFrame:
        """The table as of the newest commit; empty if it does not exist."""
        return self.rows(table, self.parts(table, self.state()[1]))

    def rows(self, table: str, parts: list[Part]) -> DataFrame:
        schema = SCHEMAS[table]
        found = []
        for marks in dict.fromkeys(part.marks for part in parts):
            rows = self.spark.read.schema(schema).parquet(
                *[part.path for part in parts if part.marks == marks])
            if marks:
                gone = self.spark.read.schema("id long").parquet(*marks)
                rows = rows.join(gone, "id", "left_anti").select(
                    *schema.fieldNames())
            found.append(rows)
        if not found:
            return self.spark.createDataFrame([], schema)
        return reduce(DataFrame.unionByName, found)

    def change(self) -> Change:
        return Change(self)

    # ------------------------------------------------------------- clean-up

    def unused(self) -> list[str]:
        """Written folders that the current tables do not need: older versions
        and what changes without a commit left behind."""
        needed = {path for parts in self.state()[1].values()
                  for part in parts for path in (part.path, *part.marks)}
        return sorted(path for kind in ("parts", "marks")
                      for table in self._folders(os.path.join(self.root, kind))
                      for path in self._folders(table) if path not in needed)

    def remove_unused(self) -> list[str]:
        """Remove unused folders that this process wrote; returns the others,
        which whoever owns the storage has to remove. No reader may still be
        using an older version."""
        left = []
        for path in self.unused():
            if path in _written:
                self._file_system(path).delete(self._path(path), True)
                _written.discard(path)
            else:
                left.append(path)
        return left

    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _file_system(self, path: str):
        return self._path(path).getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf())

    def _folders(self, path: str) -> list[str]:
        files = self._file_system(path)
        if not files.exists(self._path(path)):
            return []
        return [os.path.join(path, entry.getPath().getName())
                for entry in files.listStatus(self._path(path))]


class Change:
    """New parts of several tables, invisible until :meth:`commit`.

    Every method writes at once and returns the rows written, to build further
    tables from without computing them again.
    """

    def __init__(self, table_set: TableSet):
        self.set = table_set
        self.number, self.tables = table_set.state()

    def _write(self, kind: str, table: str, rows: DataFrame) -> str:
        path = os.path.join(self.set.root, kind, table, uuid.uuid4().hex)
        _written.add(path)
        rows.write.parquet(path)
        return path

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        part = Part(self._write("parts", table, rows))
        self.tables[table] = [part]
        return self.set.rows(table, [part])

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        part = Part(self._write("parts", table, rows))
        self.tables[table] = self.set.parts(table, self.tables) + [part]
        return self.set.rows(table, [part])

    def delete(self, table: str, ids: DataFrame) -> None:
        """Delete the rows that now have one of the ``ids``; rows appended
        later are not affected."""
        mark = self._write("marks", table, ids.select("id"))
        self.tables[table] = [
            replace(part, marks=part.marks + (mark,))
            for part in self.set.parts(table, self.tables)]

    def commit(self) -> int:
        """Switch readers to the new parts; returns the commit's number."""
        if self.set.state()[0] != self.number:
            raise RuntimeError("the tables were changed by another job")
        self.number += 1
        record = {table: [(part.path, list(part.marks)) for part in parts]
                  for table, parts in self.tables.items()}
        # One row, so one file, which appears whole or not at all.
        (self.set.spark.createDataFrame([(self.number, record, None)],
                                        _COMMITS)
         .withColumn("committed_at", F.current_timestamp()).coalesce(1)
         .write.mode("append").parquet(os.path.join(self.set.root, "commits")))
        return self.number
