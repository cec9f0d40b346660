"""The three pipeline stages as streaming queries.

    topic --ingest--> bronze --cleaning--> routed (silver | rejects) --kpi--> gold

Each stage has its own checkpoint and writes through an exactly-once sink, so
stopping any stage and starting it again changes no final row. With
``trigger={"availableNow": True}`` a stage drains what is there and stops,
which is how the batch jobs run them; with a processing-time trigger it keeps
running (every 10 minutes for cleaning, hourly for gold).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.operators import cleaning, gold, ingest, quality, topic
from adpulse.operators.ingest import RECORD_KEY
from adpulse.sources.schemas import BRONZE, SILVER
from adpulse.sources.warehouse import ROUTED, Warehouse
from adpulse.session import start_stream
from adpulse.streaming import offsets
from adpulse.streaming.sources import file_stream

CLEANING_INTERVAL = "10 minutes"
GOLD_INTERVAL = "1 hour"


def _start(writer, trigger: dict | None, default_interval: str | None):
    if trigger:
        return writer.trigger(**trigger)
    if default_interval:
        return writer.trigger(processingTime=default_interval)
    return writer


# ------------------------------------------------------------------ ingest

def bronze_rows(records: DataFrame, ingestion_time: Column | None = None,
                deduplicate: bool | str = True,
                topic_codes: dict[str, int] | None = None) -> DataFrame:
    """Typed bronze rows from a stream (or batch) of topic records.

    ``deduplicate`` drops repeated deliveries of a record, keeping the key
    set in the checkpointed state store; with ``"ranges"`` it keeps ranges of
    offsets, which suits streams that run for long over landed files. A topic
    read straight from Kafka delivers each offset once per checkpointed query
    and can skip it.
    Without an explicit ``ingestion_time`` each row gets the start time of
    its micro-batch, which is stored with the batch and reused on replay.
    """
    if deduplicate == "ranges":
        records = offsets.first_deliveries(records)
    elif deduplicate:
        records = records.dropDuplicates(RECORD_KEY)
    return ingest.to_bronze(records, ingestion_time
                            if ingestion_time is not None
                            else F.current_timestamp(), topic_codes)


def start_ingest(wh: Warehouse, records: DataFrame,
                 trigger: dict | None = None,
                 ingestion_time: Column | None = None,
                 deduplicate: bool | str = True,
                 topic_codes: dict[str, int] | None = None
                 ) -> StreamingQuery:
    """Append parsed records to bronze; resumable from its checkpoint."""
    rows = bronze_rows(records, ingestion_time, deduplicate, topic_codes)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", wh.checkpoint("ingest")))
    return start_stream(_start(writer, trigger, None), wh.spark,
                        wh.bronze_dir)


def start_bronze_constraint_monitor(wh: Warehouse,
                                    trigger: dict | None = None
                                    ) -> StreamingQuery:
    """Report over-long strings of newly ingested bronze rows.

    Runs beside ingest as its own query, so a bad value is reported while
    the row itself is kept and the ingest stream never stops for it.
    """
    rows = file_stream(wh.spark, wh.bronze_dir, BRONZE)
    report = quality.long_strings(
        rows, "bronze_events",
        [f.name for f in BRONZE.fields if f.dataType.typeName() == "string"])
    writer = (report.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation",
                      wh.checkpoint("bronze_constraints")))
    return start_stream(_start(writer, trigger, None), wh.spark,
                        wh.path("reports", "bronze_constraints"))


def start_malformed_report(wh: Warehouse, records: DataFrame,
                           trigger: dict | None = None) -> StreamingQuery:
    """Write one row per unreadable record and problem beside bronze.

    A separate query over the same topic with its own checkpoint: ingest
    keeps every record whatever the report finds, and a bad producer can be
    traced from the report without stopping either stream.
    """
    report = topic.malformed_message_report(records)
    writer = (report.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", wh.checkpoint("malformed")))
    return start_stream(_start(writer, trigger, None), wh.spark,
                        wh.path("reports", "malformed_messages"))


# ---------------------------------------------------------------- cleaning

def bronze_stream(wh: Warehouse, max_files_per_trigger: int | None = None
                  ) -> DataFrame:
    """Bronze rows as a stream: the ingested folder, after the seeded table
    if there is one. The sources never change, as a restart requires."""
    streams = []
    if wh.seed_dir is not None:
        streams.append(file_stream(
            wh.spark, f"{wh.seed_dir}/bronze_events.parquet", BRONZE,
            max_files_per_trigger))
    streams.append(file_stream(wh.spark, wh.watched(wh.bronze_dir), BRONZE,
                               max_files_per_trigger))
    out = streams[0]
    for extra in streams[1:]:
        out = out.unionByName(extra)
    return out


def routed_rows(bronze: DataFrame, already_routed: DataFrame | None = None,
                cleaning_time: Column | None = None) -> DataFrame:
    """Pending rows, minus ids already routed, with their destination."""
    pending = cleaning.pending(bronze)
    if already_routed is not None:
        pending = pending.join(already_routed.select("id"), "id", "left_anti")
    return cleaning.route_rows(
        pending, cleaning_time if cleaning_time is not None
        else F.current_timestamp())


def start_cleaning(wh: Warehouse, bronze: DataFrame,
                   trigger: dict | None = None,
                   cleaning_time: Column | None = None,
                   already_routed: DataFrame | None = None,
                   checkpoint_name: str = "cleaning",
                   into: str | None = None) -> StreamingQuery:
    """Route pending bronze rows into silver and rejects.

    One sink partitioned by destination writes both tables, so a micro-batch
    lands in both or neither; the checkpoint makes each bronze row move once.
    ``already_routed`` (ids in existing silver and reject tables) is joined
    as a static table to skip rows that something else routed. ``into`` is the
    sink's folder; each checkpoint needs its own, because a sink skips batch
    numbers it has already seen.
    """
    rows = routed_rows(bronze, already_routed, cleaning_time)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .partitionBy("route")
              .option("checkpointLocation", wh.checkpoint(checkpoint_name)))
    return start_stream(_start(writer, trigger, CLEANING_INTERVAL), wh.spark,
                        into or wh.routed_dir)


# -------------------------------------------------------------------- gold

def silver_stream(wh: Warehouse) -> DataFrame:
    """Accepted rows as a stream: the rows this warehouse routed to silver,
    after the seeded silver table if there is one."""
    streams = []
    if wh.seed_dir is not None:
        streams.append(file_stream(
            wh.spark, f"{wh.seed_dir}/silver_events.parquet", SILVER))
    for folder in (wh.routed_dir, wh.backlog_dir):
        routed = file_stream(wh.spark, wh.watched(folder), ROUTED)
        streams.append(routed.where(F.col("route") == F.lit("silver_events"))
                       .select(*SILVER.fieldNames()))
    out = streams[0]
    for extra in streams[1:]:
        out = out.unionByName(extra)
    return out


def start_gold(wh: Warehouse, silver: DataFrame, trigger: dict | None = None,
               agg_time: Column | None = None,
               checkpoint_name: str = "gold") -> StreamingQuery:
    """Keep KPI counts as streaming state and publish gold every trigger.

    The grouping-set counts are the state (one row per advertiser, location
    and campaign, not per event); each trigger folds the complete counts
    into a gold snapshot and publishes it in one step.
    """
    counts = gold.grouping_counts(silver)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        when = agg_time if agg_time is not None else F.current_timestamp()
        wh.publish_gold(gold.gold_from_grouping_counts(batch, when),
                        key=f"{checkpoint_name}-{epoch_id:012d}")

    writer = (counts.writeStream.outputMode("complete")
              .foreachBatch(publish)
              .option("checkpointLocation", wh.checkpoint(checkpoint_name)))
    return start_stream(_start(writer, trigger, GOLD_INTERVAL), wh.spark)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an availableNow query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
