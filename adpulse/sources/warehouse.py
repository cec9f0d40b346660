"""The folder layout the pipeline writes, and its readers.

::

    <root>/bronze/              ingested rows; a streaming file sink
    <root>/routed/route=<name>/ cleaned rows, one folder per destination
                                (silver_events, silver_rejects); a streaming
                                file sink partitioned by destination
    <root>/reports/<name>/      reports written beside bronze by streams
    <root>/gold/snapshot=<key>/ published KPI snapshots
    <root>/_commits/gold/       one record per published snapshot
    <root>/_commits/settled/    one record per settlement
    <root>/_checkpoints/<job>/  stream checkpoints
    <root>/_staging/<job>/      intermediate tables of batch jobs

Atomicity comes from Spark itself: a file sink lists the files of every
committed micro-batch in its ``_spark_metadata`` log and batch readers of the
folder read only those, so a batch that failed half way is invisible and a
replayed batch is written once. Writing silver and rejects through one sink
partitioned by destination makes each cleaning batch land in both tables or
in neither.

Bronze rows are never rewritten. A row's ``processed`` flag as readers see it
is TRUE once its id appears in ``routed``; that is the "new table version that
readers switch to at once", without an in-place update. A cleaning run can leave
a settlement, which says up to which files everything is routed; readers then
look up ids for newer files only.

A warehouse may be seeded with existing tables (a folder holding
``bronze_events``, ``silver_events`` and ``silver_rejects``); they are read,
never written.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions import rules
from adpulse.operators import cleaning
from adpulse.sources import tables
from adpulse.sources.schemas import BRONZE, GOLD, ROUTED_COLUMNS, SILVER, \
    SILVER_COLUMNS

ROUTED = T.StructType(
    [SILVER["id"], T.StructField("route", T.StringType())]
    + [SILVER[c] for c in ROUTED_COLUMNS[2:]])

_COMMIT = T.StructType([
    T.StructField("snapshot", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])

#: Bronze files changed up to ``bronze`` hold no pending row, and all their rows
#: routed by then are in routed files changed up to ``routed``; in milliseconds.
_SETTLED = "bronze long, routed long, committed_at timestamp"
_CHANGED = "_metadata.file_modification_time"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_or_none(spark: SparkSession, path: str, schema: T.StructType | str
                 ) -> DataFrame | None:
    """Read a Parquet folder with a declared schema; None if it does not
    exist yet (nothing has been committed to it)."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolve now so a missing path fails here
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err.getCondition() or err):
            return None
        raise


def read_if_present(spark: SparkSession, path: str, schema: T.StructType
                    ) -> DataFrame:
    """Like :func:`read_or_none`, with an empty frame for a missing folder."""
    df = read_or_none(spark, path, schema)
    return df if df is not None else _empty(spark, schema)


def _union(frames: list[DataFrame | None], spark: SparkSession,
           schema: T.StructType) -> DataFrame:
    """Union of the frames that exist; an empty frame when none does."""
    present = [f for f in frames if f is not None]
    if not present:
        return _empty(spark, schema)
    out = present[0]
    for extra in present[1:]:
        out = out.unionByName(extra)
    return out


def _record(spark: SparkSession, **values: str) -> DataFrame:
    """A one-row record with the given string columns and the current time
    as ``committed_at``, built without leaving the JVM."""
    return spark.range(1).select(
        *[F.lit(v).alias(k) for k, v in values.items()],
        F.current_timestamp().alias("committed_at"))


class Warehouse:
    """Bronze, routed and gold tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str,
                 seed_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_dir = seed_dir

    # ----------------------------------------------------------- locations

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    @property
    def bronze_dir(self) -> str:
        return self.path("bronze")

    @property
    def routed_dir(self) -> str:
        return self.path("routed")

    @property
    def backlog_dir(self) -> str:
        """Rows routed by backlog drains; a stream's sink has one writer."""
        return self.path("routed_backlog")

    def watched(self, folder: str) -> str:
        """``folder``, made if it does not exist yet, so that a stream can
        name it as a source before anything is written there."""
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark._jsparkSession.sessionState()
                           .newHadoopConf()).mkdirs(path)
        return folder

    def checkpoint(self, job: str) -> str:
        return self.path("_checkpoints", job)

    def staging(self, job: str) -> str:
        return self.path("_staging", job)

    # ------------------------------------------------------------- readers

    def _seed(self, name: str) -> DataFrame | None:
        if self.seed_dir is None:
            return None
        return tables.read_table(self.spark, self.seed_dir, name)

    def _routed_or_none(self) -> DataFrame | None:
        found = [df.select(*ROUTED_COLUMNS) for df in
                 (read_or_none(self.spark, folder, ROUTED)
                  for folder in (self.routed_dir, self.backlog_dir))
                 if df is not None]
        return found[0].unionByName(found[1]) if len(found) == 2 else (
            found[0] if found else None)

    def ingested_bronze(self) -> DataFrame:
        return read_if_present(self.spark, self.bronze_dir, BRONZE)

    def report(self, name: str, schema: T.StructType) -> DataFrame:
        """A report written beside bronze (empty until its first batch)."""
        return read_if_present(self.spark, self.path("reports", name), schema)

    def raw_bronze(self) -> DataFrame:
        """All bronze rows with the flags they were written with."""
        return _union([self._seed("bronze_events"),
                       read_or_none(self.spark, self.bronze_dir, BRONZE)],
                      self.spark, BRONZE)

    def routed(self) -> DataFrame:
        """Rows routed by cleaning runs of this warehouse."""
        routed = self._routed_or_none()
        return routed if routed is not None else _empty(
            self.spark, ROUTED).select(*ROUTED_COLUMNS)

    def bronze(self) -> DataFrame:
        """Bronze as readers see it: pending rows already in silver or
        rejects read processed = TRUE."""
        settled = self.settled()
        if settled is None:
            return cleaning.bronze_with_routed_flags(self.raw_bronze(),
                                                     self.routed_ids())
        old = _union([self._seed("bronze_events"), self._changed(
            self.bronze_dir, BRONZE, "<=", settled[0])], self.spark, BRONZE)
        routed = _union([
            self._changed(folder, ROUTED, ">", settled[1])
            for folder in (self.routed_dir, self.backlog_dir)],
            self.spark, ROUTED)
        newer = _union([self._changed(self.bronze_dir, BRONZE, ">",
                                      settled[0])], self.spark, BRONZE)
        return old.withColumn("processed", F.when(
            F.col("processed").isNotNull(), F.lit(True))).unionByName(
            cleaning.bronze_with_routed_flags(newer, routed.select("id")))

    def _changed(self, folder: str, schema: T.StructType, how: str,
                 millis: int) -> DataFrame | None:
        """Rows of the files last changed up to, or after, a time."""
        rows = read_or_none(self.spark, folder, schema)
        return rows if rows is None else rows.where(
            f"unix_millis({_CHANGED}) {how} {millis}")

    def newest_files(self) -> tuple[int, int]:
        """When the newest bronze file, and the newest routed file, that
        readers can see were last changed; -1 without files."""
        def newest(folder: str, schema: T.StructType) -> int:
            rows = read_or_none(self.spark, folder, schema)
            found = None if rows is None else rows.agg(
                F.expr(f"max(unix_millis({_CHANGED}))")).first()[0]
            return -1 if found is None else found
        return newest(self.bronze_dir, BRONZE), max(
            newest(self.routed_dir, ROUTED), newest(self.backlog_dir, ROUTED))

    def settle(self, before_run: tuple[int, int]) -> None:
        """Record that a cleaning run has routed every pending row there was.

        ``before_run`` is what :meth:`newest_files` gave before the run
        started: whatever was landed or routed since may still be open.
        """
        (_record(self.spark).select(
            *[F.lit(n).cast("long").alias(c) for c, n in
              zip(("bronze", "routed"), before_run)], "committed_at")
         .write.mode("append").parquet(self.path("_commits", "settled")))

    def settled(self) -> tuple[int, int] | None:
        """The newest settlement."""
        found = read_or_none(self.spark, self.path("_commits", "settled"),
                             _SETTLED)
        last = (found.orderBy(F.desc("committed_at")).first()
                if found is not None else None)
        return (last.bronze, last.routed) if last is not None else None

    def _routed_table(self, route: str, seed_name: str) -> DataFrame:
        seed = self._seed(seed_name)
        routed = self._routed_or_none()
        return _union(
            [seed.select(*SILVER_COLUMNS) if seed is not None else None,
             cleaning.to_table(routed, route) if routed is not None
             else None], self.spark, SILVER)

    def silver(self) -> DataFrame:
        return self._routed_table(rules.SILVER_ROUTE, "silver_events")

    def rejects(self) -> DataFrame:
        return self._routed_table(rules.REJECT_ROUTE, "silver_rejects")

    def routed_ids(self) -> DataFrame:
        """Ids already in silver or rejects (seeded or routed here)."""
        frames = [self._seed("silver_events"), self._seed("silver_rejects"),
                  self._routed_or_none()]
        return _union([f.select("id") if f is not None else None
                       for f in frames], self.spark,
                      T.StructType([SILVER["id"]]))

    # ----------------------------------------------------------- snapshots

    def publish(self, table: str, snapshot: DataFrame, key: str | None = None
                ) -> str:
        """Write a complete snapshot of ``table``, then record it as current.

        Readers switch at the commit record: until then they keep reading the
        previous snapshot, and a failed write leaves it in place. Every call
        writes a new folder (``key`` is a prefix made unique), so a replayed
        micro-batch publishes afresh and nothing is ever overwritten.
        """
        stamp = _now().strftime("%Y%m%dT%H%M%S%fZ")
        key = f"{key or stamp}-{uuid.uuid4().hex[:12]}"
        snapshot.write.parquet(self.path(table, f"snapshot={key}"))
        _record(self.spark, snapshot=key).write.mode("append").parquet(
            self.path("_commits", table))
        return key

    def current_key(self, table: str) -> str | None:
        commits = read_if_present(self.spark, self.path("_commits", table),
                                  _COMMIT)
        latest = (commits.orderBy(F.col("committed_at").desc(),
                                  F.col("snapshot").desc())
                  .select("snapshot").first())
        return latest[0] if latest else None

    def current(self, table: str, schema: T.StructType) -> DataFrame:
        """The current snapshot of ``table`` (empty before the first)."""
        key = self.current_key(table)
        if key is None:
            return _empty(self.spark, schema)
        return self.snapshot(table, key, schema)

    def snapshot(self, table: str, key: str, schema: T.StructType
                 ) -> DataFrame:
        """One published snapshot of ``table`` by its key."""
        return self.spark.read.schema(schema).parquet(
            self.path(table, f"snapshot={key}"))

    def publish_gold(self, snapshot: DataFrame, key: str | None = None
                     ) -> str:
        return self.publish("gold", snapshot.select(*GOLD.fieldNames()), key)

    def gold(self) -> DataFrame:
        return self.current("gold", GOLD)
