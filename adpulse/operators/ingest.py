"""Topic records to typed bronze rows.

All functions here are ``DataFrame -> DataFrame`` and work the same on a batch
read of landed records and on a streaming read of the topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions import ids, parsing
from adpulse.sources.schemas import BRONZE_COLUMNS

RECORD_KEY = ["topic", "partition", "offset"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Copies of a record are identical, so any one of them is kept. The shuffle
    is on the record key, which is unique per record and therefore never
    skewed, whatever the advertiser or partition balance.
    """
    return records.dropDuplicates(RECORD_KEY)


def parsed(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The nine typed event fields of every record, keyed by position.

    ``keep`` lists extra record columns to carry along (e.g. ``timestamp``).
    """
    fields = parsing.split_fields(parsing.decode_value(F.col("value")))
    extra = [F.col(c) for c in (keep or [])]
    return (records
            .select(*RECORD_KEY, *extra, fields.alias("_fields"))
            .select(*RECORD_KEY, *extra,
                    *parsing.payload_columns(F.col("_fields"))))


def to_bronze(records: DataFrame, ingestion_time: Column,
              topic_codes: dict[str, int] | None = None) -> DataFrame:
    """Bronze rows (id, payload, ingestion_time, processed = false).

    The caller removes copies first when the input may hold them; the id
    depends only on the record's position, so a replayed record gets the same
    id and an idempotent writer can drop it.
    """
    with_id = records.withColumn(
        "id", ids.event_id(F.col("topic"), F.col("partition"),
                           F.col("offset"), topic_codes))
    return (parsed(with_id, keep=["id"])
            .withColumn("ingestion_time", ingestion_time.cast("timestamp"))
            .withColumn("processed", F.lit(False))
            .select(*BRONZE_COLUMNS))
