"""The pipeline's jobs, runnable over a folder of tables.

Each function takes ``(spark, base_dir)`` and runs a job into a warehouse (a
new folder under the session's checkpoint root unless ``warehouse_root`` is
given), then returns the table the job produced. Jobs that only continue an
existing pipeline (cleaning, KPIs) seed the warehouse with the folder's
``bronze_events``, ``silver_events`` and ``silver_rejects``; jobs that start
from the topic begin with empty tables.

Time parameters (``run_time``) default to the newest time found in the input
(landing time for cleaning, producer time for ingest), so re-running a job
over the same data gives the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.rules import ratio
from adpulse.operators import cleaning, gold, ordered, topic
from adpulse.session import ensure_utc, materialize, run_folder, \
    start_stream
from adpulse.sources import tables
from adpulse.sources.schemas import BRONZE, BRONZE_COLUMNS, GOLD
from adpulse.sources.warehouse import Warehouse, read_if_present, read_or_none
from adpulse.streaming import monitors, pipeline
from adpulse.streaming.sources import file_stream, topic_file_stream

DRAIN = {"availableNow": True}

TimeLike = dt.datetime | str | None


def _time(value: TimeLike) -> Column:
    return F.lit(value).cast("timestamp")


def newest(df: DataFrame, column: str) -> dt.datetime | None:
    """The greatest value of a timestamp column (one small aggregation)."""
    return df.agg(F.max(column)).first()[0]


def open_warehouse(spark: SparkSession, job: str, seed_dir: str | None,
                   warehouse_root: str | None = None) -> Warehouse:
    ensure_utc(spark)
    return Warehouse(spark, warehouse_root or run_folder(spark, job),
                     seed_dir)


# ---------------------------------------------------------------- ingest

def ingest(wh: Warehouse, topic_path: str, run_time: TimeLike = None,
           with_reports: bool = False) -> None:
    """Drain the landed topic records at ``topic_path`` into bronze.

    With ``with_reports`` two side queries run as well: unreadable records
    and over-long strings are written as reports beside bronze, while
    bronze keeps every record.
    """
    records = topic_file_stream(wh.spark, topic_path)
    when = _time(run_time) if run_time is not None else None
    pipeline.run_to_end(pipeline.start_ingest(wh, records, DRAIN, when))
    if with_reports:
        pipeline.run_to_end(pipeline.start_malformed_report(
            wh, topic_file_stream(wh.spark, topic_path), DRAIN))
        pipeline.run_to_end(
            pipeline.start_bronze_constraint_monitor(wh, DRAIN))


def ingest_messages_to_bronze(spark: SparkSession, base_dir: str,
                              run_time: TimeLike = None,
                              warehouse_root: str | None = None) -> DataFrame:
    """Stream the topic into an empty bronze table, reporting unreadable
    records and over-long strings beside it; returns bronze."""
    wh = open_warehouse(spark, "ingest", None, warehouse_root)
    topic_path = tables.table_path(base_dir, "ad_messages")
    if run_time is None:
        run_time = newest(tables.topic_records(spark, base_dir), "timestamp")
    ingest(wh, topic_path, run_time, with_reports=True)
    return wh.ingested_bronze()


def malformed_message_report(spark: SparkSession, base_dir: str,
                             warehouse_root: str | None = None) -> DataFrame:
    """The unreadable-record report as the ingest job writes it beside
    bronze (ingest itself keeps every record)."""
    wh = open_warehouse(spark, "ingest", None, warehouse_root)
    ingest(wh, tables.table_path(base_dir, "ad_messages"), with_reports=True)
    schema = topic.malformed_message_report(
        tables.topic_records(spark, base_dir)).schema
    return wh.report("malformed_messages", schema)


# -------------------------------------------------------------- cleaning

def already_routed_pending(wh: Warehouse) -> DataFrame:
    """Ids of pending bronze rows that already sit in silver or rejects,
    whichever job put them there.

    The cleaning stream excludes these ids with a stream-static join, whose
    static side is re-read on every micro-batch; so it is computed once,
    kept to this small set (at most the pending rows) instead of every
    routed id, and checkpointed in the shared folder.
    """
    pending_ids = cleaning.pending(wh.raw_bronze()).select("id")
    return materialize(pending_ids.join(wh.routed_ids(), "id", "left_semi"))


def clean(wh: Warehouse, run_time: TimeLike = None,
          checkpoint_name: str = "cleaning", settle: bool = False) -> None:
    """Route every pending bronze row once (drains, then stops).

    With ``settle`` the run leaves a settlement, so that readers of bronze need
    to look up only what landed after it.
    """
    landed = wh.newest_files() if settle else None
    already = already_routed_pending(wh)
    when = _time(run_time) if run_time is not None else None
    query = pipeline.start_cleaning(wh, pipeline.bronze_stream(wh), DRAIN,
                                    when, already, checkpoint_name)
    pipeline.run_to_end(query)
    if landed is not None:
        wh.settle(landed)


def _cleaned(spark: SparkSession, base_dir: str, job: str,
             run_time: TimeLike, warehouse_root: str | None,
             settle: bool = False) -> Warehouse:
    wh = open_warehouse(spark, job, base_dir, warehouse_root)
    if run_time is None:
        run_time = newest(tables.bronze(spark, base_dir), "ingestion_time")
    clean(wh, run_time, settle=settle)
    return wh


def clean_bronze_to_silver(spark: SparkSession, base_dir: str,
                           run_time: TimeLike = None,
                           warehouse_root: str | None = None) -> DataFrame:
    """The rows one cleaning run routed, with their destination."""
    return _cleaned(spark, base_dir, "cleaning", run_time,
                    warehouse_root).routed()


def bronze_after_cleaning(spark: SparkSession, base_dir: str,
                          run_time: TimeLike = None,
                          warehouse_root: str | None = None) -> DataFrame:
    return _cleaned(spark, base_dir, "cleaning", run_time,
                    warehouse_root, settle=True).bronze()


def silver_after_cleaning(spark: SparkSession, base_dir: str,
                          run_time: TimeLike = None,
                          warehouse_root: str | None = None) -> DataFrame:
    return _cleaned(spark, base_dir, "cleaning", run_time,
                    warehouse_root).silver()


def silver_rejects_after_cleaning(spark: SparkSession, base_dir: str,
                                  run_time: TimeLike = None,
                                  warehouse_root: str | None = None
                                  ) -> DataFrame:
    return _cleaned(spark, base_dir, "cleaning", run_time,
                    warehouse_root).rejects()


def stage_backlog(wh: Warehouse, batch_rows: int,
                  rows_per_slice: int = ordered.DEFAULT_ROWS_PER_SLICE
                  ) -> None:
    """Add the rows still to be routed to the backlog folder, in numbered
    batches of at most ``batch_rows`` rows, one file each.

    A row's batch is its rank in id order divided by ``batch_rows``; the
    rank is computed over id slices, so no task sees the backlog whole.
    """
    pending = cleaning.not_yet_routed(cleaning.pending(wh.raw_bronze()),
                                      wh.routed_ids())
    ranked = ordered.prior_aggregates(pending, [], "id", count_as="_rank",
                                      rows_per_slice=rows_per_slice)
    batches = ranked.withColumn(
        "batch", F.floor(F.col("_rank") / F.lit(batch_rows)).cast("bigint"))
    (batches.select(*BRONZE_COLUMNS, "batch").repartition("batch")
     .write.mode("append").partitionBy("batch").parquet(
         wh.staging("backlog")))


def clean_backlog_in_batches(spark: SparkSession, base_dir: str,
                             batch_rows: int = 1_000_000,
                             warehouse_root: str | None = None) -> DataFrame:
    """Drain the backlog in committed batches of at most ``batch_rows``.

    The cleaning stream consumes the backlog folder one file per micro-batch;
    each micro-batch commits its silver and reject rows together. A restarted
    job first finishes what an earlier one left in the folder, and only then
    adds the rows that no job has routed, so nothing is lost or repeated
    whatever ran before. Do not run it while a cleaning stream is running.
    cleaning_time is each batch's start time.
    """
    if batch_rows < 1:
        raise ValueError("batch_rows must be at least 1")
    wh = open_warehouse(spark, "backlog", base_dir, warehouse_root)
    if read_or_none(spark, wh.staging("backlog"), BRONZE) is not None:
        drain_backlog(wh)
    stage_backlog(wh, batch_rows)
    drain_backlog(wh)
    return wh.routed()


def drain_backlog(wh: Warehouse) -> None:
    """Route every row in the backlog folder that is not routed yet."""
    schema = T.StructType(list(BRONZE.fields)
                          + [T.StructField("batch", T.LongType())])
    batches = file_stream(wh.spark, wh.watched(wh.staging("backlog")), schema,
                          max_files_per_trigger=1)
    query = pipeline.start_cleaning(wh, batches.drop("batch"), DRAIN,
                                    already_routed=already_routed_pending(wh),
                                    checkpoint_name="backlog",
                                    into=wh.backlog_dir)
    pipeline.run_to_end(query)


def stream_clean_bronze(spark: SparkSession, base_dir: str,
                        warehouse_root: str | None = None) -> DataFrame:
    """Bronze read as a stream and cleaned until drained; cleaning_time is
    the start of the micro-batch that routed each row."""
    wh = open_warehouse(spark, "stream_cleaning", base_dir, warehouse_root)
    clean(wh, None)
    return wh.routed()


# ------------------------------------------------------------------ gold

def publish_gold(wh: Warehouse, run_time: TimeLike | Column = None) -> str:
    """Rebuild gold over the warehouse's silver and publish it atomically;
    returns the snapshot key."""
    if isinstance(run_time, Column):
        when = run_time
    elif run_time is not None:
        when = _time(run_time)
    else:
        when = F.current_timestamp()
    return wh.publish_gold(gold.gold_snapshot(wh.silver(), when))


def gold_kpi_snapshot(spark: SparkSession, base_dir: str,
                      run_time: TimeLike = None,
                      warehouse_root: str | None = None) -> DataFrame:
    """Rebuild gold over the folder's silver table and publish it in one
    step; returns the published snapshot. Scheduled hourly, or kept current
    by :func:`adpulse.streaming.pipeline.start_gold`."""
    wh = open_warehouse(spark, "gold", base_dir, warehouse_root)
    if run_time is None:
        silver = tables.silver(spark, base_dir)
        run_time = silver.select(F.max("cleaning_time")).scalar()
    key = publish_gold(wh, run_time)
    return wh.snapshot("gold", key, GOLD)


def gold_after_cleaning(spark: SparkSession, base_dir: str,
                        run_time: TimeLike = None,
                        warehouse_root: str | None = None) -> DataFrame:
    """Clean first, then rebuild gold over the resulting silver."""
    if run_time is None:
        run_time = newest(tables.bronze(spark, base_dir), "ingestion_time")
    wh = _cleaned(spark, base_dir, "hourly", run_time, warehouse_root)
    return wh.snapshot("gold", publish_gold(wh, run_time), GOLD)


def kpi_shift_after_cleaning(spark: SparkSession, base_dir: str,
                             run_time: TimeLike = None,
                             warehouse_root: str | None = None) -> DataFrame:
    """Headline rates before and after cleaning the backlog."""
    before = gold.gold_snapshot(tables.silver(spark, base_dir),
                                F.current_timestamp())
    after = gold_after_cleaning(spark, base_dir, run_time, warehouse_root)
    b = before.select(F.col("advertiser").alias("_b_adv"),
                      F.col("ctr").alias("ctr_before"),
                      F.col("conversion_rate").alias("conversion_rate_before"),
                      F.lit(True).alias("_in_before"))
    a = after.select(F.col("advertiser").alias("_a_adv"),
                     F.col("ctr").alias("ctr_after"),
                     F.col("conversion_rate").alias("conversion_rate_after"))
    joined = b.join(a, b["_b_adv"].eqNullSafe(a["_a_adv"]), "full")
    return joined.select(
        F.coalesce("_a_adv", "_b_adv").alias("advertiser"),
        "ctr_before", "ctr_after",
        (F.col("ctr_after") - F.col("ctr_before")).alias("ctr_change"),
        "conversion_rate_before", "conversion_rate_after",
        F.col("_in_before").isNull().alias("new_advertiser"))


def stream_gold_hourly(spark: SparkSession, base_dir: str,
                       warehouse_root: str | None = None) -> DataFrame:
    """Silver read as a stream; gold republished each trigger from the
    checkpointed counts. Returns the last published snapshot."""
    wh = open_warehouse(spark, "stream_gold", base_dir, warehouse_root)
    pipeline.run_to_end(pipeline.start_gold(wh, pipeline.silver_stream(wh),
                                            DRAIN))
    return wh.gold()


# ------------------------------------------------------------ end to end

def end_to_end_refresh(spark: SparkSession, base_dir: str,
                       run_time: TimeLike = None,
                       warehouse_root: str | None = None) -> DataFrame:
    """Topic -> bronze -> silver/rejects -> gold from empty tables."""
    wh = open_warehouse(spark, "refresh", None, warehouse_root)
    if run_time is None:
        run_time = newest(tables.topic_records(spark, base_dir), "timestamp")
    ingest(wh, tables.table_path(base_dir, "ad_messages"), run_time)
    clean(wh, run_time)
    return wh.snapshot("gold", publish_gold(wh, run_time), GOLD)


def stream_ingest_to_gold(spark: SparkSession, base_dir: str,
                          warehouse_root: str | None = None) -> DataFrame:
    """All three stages as streams, each with its own checkpoint."""
    wh = open_warehouse(spark, "stream_flow", None, warehouse_root)
    ingest(wh, tables.table_path(base_dir, "ad_messages"))
    clean(wh)
    pipeline.run_to_end(pipeline.start_gold(wh, pipeline.silver_stream(wh),
                                            DRAIN))
    return wh.gold()


# ----------------------------------------------------------- live views

def _topic(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic_file_stream(spark, tables.table_path(base_dir, "ad_messages"))


def stream_dedup_records(spark: SparkSession, base_dir: str,
                         warehouse_root: str | None = None) -> DataFrame:
    wh = open_warehouse(spark, "dedup", None, warehouse_root)
    out = wh.path("records")
    pipeline.run_to_end(monitors.start_deduplicated_copy(
        _topic(spark, base_dir), out, wh.checkpoint("dedup"), DRAIN))
    return spark.read.parquet(out)


def stream_event_counts_by_window(spark: SparkSession, base_dir: str,
                                  warehouse_root: str | None = None
                                  ) -> DataFrame:
    wh = open_warehouse(spark, "window_counts", None, warehouse_root)
    counts = monitors.event_counts_by_window(_topic(spark, base_dir))
    out = wh.path("window_counts")
    pipeline.run_to_end(monitors.start_upserts(
        counts, out, wh.checkpoint("window_counts"), DRAIN))
    return monitors.publish_upserts(wh, "latest_window_counts", out,
                                    ["window_start", "advertiser"],
                                    counts.schema)


def stream_windowed_counts_watermark(spark: SparkSession, base_dir: str,
                                     warehouse_root: str | None = None
                                     ) -> DataFrame:
    wh = open_warehouse(spark, "watermark_counts", None, warehouse_root)
    counts = monitors.windowed_counts_with_watermark(_topic(spark, base_dir))
    out = wh.path("watermark_counts")
    writer = (counts.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", wh.checkpoint("watermark_counts"))
              .trigger(**DRAIN))
    query = start_stream(writer, spark, out)
    pipeline.run_to_end(query)
    return read_if_present(spark, out, counts.schema)


def stream_running_advertiser_totals(spark: SparkSession, base_dir: str,
                                     warehouse_root: str | None = None
                                     ) -> DataFrame:
    wh = open_warehouse(spark, "running_totals", None, warehouse_root)
    totals = monitors.running_advertiser_totals(_topic(spark, base_dir))
    pipeline.run_to_end(monitors.start_snapshot_rewrites(
        totals, wh, "advertiser_totals", wh.checkpoint("running_totals"),
        DRAIN))
    return wh.current("advertiser_totals", totals.schema)


def stream_reject_rate_by_hour(spark: SparkSession, base_dir: str,
                               warehouse_root: str | None = None
                               ) -> DataFrame:
    wh = open_warehouse(spark, "reject_rate", base_dir, warehouse_root)
    counts = monitors.reject_counts_by_hour(pipeline.bronze_stream(wh))
    out = wh.path("reject_rate_by_hour")
    pipeline.run_to_end(monitors.start_upserts(
        counts, out, wh.checkpoint("reject_rate"), DRAIN))
    latest = monitors.publish_upserts(wh, "latest_reject_rate_by_hour", out,
                                      ["hour", "advertiser"], counts.schema)
    return latest.withColumn("reject_share",
                             ratio(F.col("rejected"), F.col("rows")))

