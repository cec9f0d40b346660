"""Live views over the topic and bronze streams: windowed counts, running
totals, hourly reject rates and a deduplicated copy of the topic.

Counting queries keep their aggregation state in the checkpoint. Tables that
are "updated" rather than appended are written as a log of changed rows per
micro-batch (``batch=<id>``); the newest version of each key is published from
it, which makes a replayed micro-batch (same id, same rows) harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions import rules
from adpulse.functions.rules import count_where, ratio
from adpulse.operators.ingest import RECORD_KEY, parsed
from adpulse.session import start_stream
from adpulse.sources.warehouse import Warehouse, read_if_present

WINDOW = "10 minutes"
WATERMARK_DELAY = "1 hour"


def _funnel_counts() -> list:
    event = F.col("event_name")
    return [F.count(F.lit(1)).alias("records"),
            count_where(event == F.lit(rules.IMPRESSION)).alias("impressions"),
            count_where(event == F.lit(rules.CLICK)).alias("clicks"),
            count_where(event == F.lit(rules.CONVERSION)).alias("conversions")]


def unique_events(records: DataFrame) -> DataFrame:
    """Parsed events of distinct records (dedup state kept per key)."""
    return parsed(records.dropDuplicates(RECORD_KEY), keep=["timestamp"])


def event_counts_by_window(records: DataFrame) -> DataFrame:
    """Ten-minute counts per advertiser by producer time, no watermark: a
    late record updates its window whenever it arrives."""
    return (unique_events(records)
            .groupBy(F.window("timestamp", WINDOW).start.alias("window_start"),
                     "advertiser")
            .agg(*_funnel_counts()))


def windowed_counts_with_watermark(records: DataFrame) -> DataFrame:
    """Ten-minute counts emitted once per window after a one-hour watermark;
    records arriving after their window closed are dropped."""
    events = (records.withWatermark("timestamp", WATERMARK_DELAY)
              .dropDuplicatesWithinWatermark(RECORD_KEY))
    return (parsed(events, keep=["timestamp"])
            .groupBy(F.window("timestamp", WINDOW), "advertiser")
            .agg(*_funnel_counts())
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "advertiser",
                    "records", "impressions", "clicks", "conversions"))


def running_advertiser_totals(records: DataFrame) -> DataFrame:
    return (unique_events(records).groupBy("advertiser")
            .agg(*_funnel_counts())
            .withColumn("ctr", ratio(F.col("clicks"), F.col("impressions"))))


def reject_counts_by_hour(bronze: DataFrame) -> DataFrame:
    return (bronze.groupBy(F.date_trunc("hour", "ingestion_time").alias("hour"),
                           "advertiser")
            .agg(F.count(F.lit(1)).alias("rows"),
                 count_where(rules.is_rejected()).alias("rejected")))


# ------------------------------------------------------------------- sinks

def start_upserts(counts: DataFrame, table_dir: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Append the rows each micro-batch changed (update mode) under
    ``batch=<id>``. A replayed batch appends the same rows again, which the
    publication of newest versions collapses, so nothing is ever overwritten."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("append").parquet(f"{table_dir}/batch={epoch_id}")

    writer = (counts.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return start_stream(writer, counts.sparkSession)


def publish_upserts(wh: Warehouse, table: str, log_dir: str, keys: list[str],
                    schema: T.StructType) -> DataFrame:
    """Publish the newest version of every key in an upsert log as a snapshot
    of ``table``, and return it.

    The snapshot remembers the batch of each row, so the next publication
    reads the last snapshot and only newer batches, not the whole log. The
    newest batch it holds is read again, since a restart may have completed it.
    """
    full = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    last = wh.current(table, full)
    seen = last.agg(F.max("batch")).first()[0]
    log = read_if_present(wh.spark, log_dir, full)
    if seen is not None:
        log = last.unionByName(log.where(F.col("batch") >= seen))
    newest = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    latest = (log.withColumn("_n", F.row_number().over(newest))
              .where(F.col("_n") == 1).drop("_n"))
    key = wh.publish(table, latest)
    return wh.snapshot(table, key, full).drop("batch")


def start_snapshot_rewrites(counts: DataFrame, wh: Warehouse, table: str,
                            checkpoint: str, trigger: dict | None = None
                            ) -> StreamingQuery:
    """Rewrite the whole table each trigger (complete mode), published as a
    new snapshot that readers switch to in one step."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        wh.publish(table, batch, key=f"epoch-{epoch_id:012d}")

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return start_stream(writer, counts.sparkSession)


def start_deduplicated_copy(records: DataFrame, table_dir: str,
                            checkpoint: str, trigger: dict | None = None
                            ) -> StreamingQuery:
    """Forward each record once: dedup keys live in the checkpoint and the
    file sink commits each micro-batch exactly once."""
    unique = records.dropDuplicates(RECORD_KEY).select(
        *RECORD_KEY, "key", "value", "timestamp")
    writer = (unique.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return start_stream(writer, records.sparkSession, table_dir)

