"""Builders of small topic records and bronze rows for tests; every value
(advertisers, users, places) is invented for the tests."""

from __future__ import annotations

import datetime as dt

from adpulse.sources.schemas import BRONZE, TOPIC_RECORD

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def record(value: bytes | str | None, offset: int, partition: int = 0,
           key: bytes | None = b"k", seconds: float = 0.0,
           topic: str = "ad_events"):
    if isinstance(value, str):
        value = value.encode("utf-8")
    return (key, bytearray(value) if value is not None else None, topic,
            partition, offset, T0 + dt.timedelta(seconds=seconds), 0)


def records_frame(spark, rows):
    return spark.createDataFrame(rows, TOPIC_RECORD)


def message(*fields: str) -> str:
    return "\t".join(fields)


def bronze_row(id_, event_name="Impression", advertiser="Acme",
               campaign=1, gender="Male", income="100k+", region="Florida",
               country="US", processed=False, user_id=1, page_url="/p",
               seconds=0.0):
    return (id_, user_id, event_name, advertiser, campaign, gender, income,
            page_url, region, country, T0 + dt.timedelta(seconds=seconds),
            processed)


def bronze_frame(spark, rows):
    return spark.createDataFrame(rows, BRONZE)
