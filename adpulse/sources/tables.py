"""Readers for a folder of Parquet tables (``<base_dir>/<name>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adpulse.sources.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference).

    Tables without a declared schema (shared inputs such as ``events``) are
    read with the schema stored in their Parquet footers.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def topic_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ad_messages")


def bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "bronze_events")


def silver(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "silver_events")


def rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "silver_rejects")
