"""Streaming readers: the event topic and tables read as streams."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adpulse.sources.schemas import TOPIC_RECORD


def _stream_path(path: str) -> str:
    """A path a file stream source can watch.

    A folder is watched as it is. A single file is turned into a glob that
    matches exactly that file (its last character in a one-letter class),
    because the file source treats a plain path as the folder to list.
    """
    if os.path.splitext(path)[1] and not path.endswith("/"):
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (or file) read as a stream with a declared schema.

    Files are read whatever their modification time: by default Spark skips
    those a week older than the newest. The price is that the names of all
    files read stay in the driver's memory (about 200 bytes each).
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(path))


# Files per micro-batch when draining landed records, so a large backlog is
# consumed in bounded batches rather than one.
DEFAULT_MAX_FILES_PER_TRIGGER = 1000


def topic_file_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None =
                      DEFAULT_MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Landed topic records (Kafka record layout) read as a stream."""
    return file_stream(spark, path, TOPIC_RECORD, max_files_per_trigger)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None,
                 extra_options: dict[str, str] | None = None) -> DataFrame:
    """The event topic read from Kafka.

    Needs the Spark Kafka connector on the classpath. A new query starts at
    the earliest offsets; afterwards the checkpoint decides where to resume.
    Consumer-group options are not used: Spark tracks offsets itself.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for key, value in (extra_options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(*TOPIC_RECORD.fieldNames())
