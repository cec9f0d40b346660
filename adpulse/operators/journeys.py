"""What users do over time: conversions and the clicks before them, repeated
exposure to an advertiser, and visits.

All reports read accepted topic records, each once, in the order of producer
time. They are running aggregates per user, and one user (a bot, a test
account) may hold a large share of all records; so they are computed over time
slices of each user's records (:mod:`adpulse.operators.ordered`), never with a
whole user in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions import rules
from adpulse.functions.rules import count_where, ratio
from adpulse.operators import ordered
from adpulse.operators.ingest import RECORD_KEY, parsed
from adpulse.operators.quality import seconds_between
from adpulse.operators.topic import unique_records
from adpulse.session import materialize


def _is(name: str) -> Column:
    return F.col("event_name") == F.lit(name)


def accepted_records(records: DataFrame, wanted: Column,
                     *columns: str | Column) -> DataFrame:
    """Accepted, wanted records, narrowed before copies are removed, with
    their time in microseconds as ``_at``."""
    events = parsed(records, keep=["timestamp"])
    return unique_records(
        events.where(~rules.is_rejected() & wanted), "timestamp", *columns
    ).withColumn("_at", F.unix_micros("timestamp"))


def _accepted(records: DataFrame, wanted: Column, *columns: str | Column
              ) -> DataFrame:
    """:func:`accepted_records` written once, since slicing reads them twice
    and parsing is the larger part of the work."""
    return materialize(accepted_records(records, wanted, *columns))


def attribute_conversions(records: DataFrame,
                          lookback_seconds: float = 3 * 86400,
                          rows_per_slice: int = ordered.DEFAULT_ROWS_PER_SLICE
                          ) -> DataFrame:
    """Every conversion with the last click of its user on its advertiser.

    A click counts if it is at most ``lookback_seconds`` older; among clicks
    of the same time the one with the greatest record key is taken. The latest
    click up to a conversion is a running maximum over clicks and conversions,
    and only that click needs its age checked. Conversions without a user or
    advertiser have no click.
    """
    events = _accepted(
        records, _is(rules.CLICK) | _is(rules.CONVERSION), "event_name",
        "user_id", "advertiser", "campaign")
    known = F.col("user_id").isNotNull() & F.col("advertiser").isNotNull()
    click = F.struct("timestamp", *RECORD_KEY, "campaign")
    # Clicks sort before conversions of the same microsecond.
    steps = events.where(known).withColumn(
        "_step", 2 * F.col("_at") + _is(rules.CONVERSION).cast("int")
    ).withColumn("_own", F.when(_is(rules.CLICK), click))
    credited = ordered.prior_aggregates(
        steps, ["user_id", "advertiser"], "_step", max_of={"_click": "_own"},
        rows_per_slice=rows_per_slice).where(_is(rules.CONVERSION))
    unknown = events.where(~known & _is(rules.CONVERSION)).withColumn(
        "_click", F.lit(None).cast(credited.schema["_click"].dataType))
    columns = [*RECORD_KEY, "user_id", "advertiser", "timestamp", "_click"]
    age = seconds_between(F.col("timestamp"), F.col("_click.timestamp"))
    return (credited.select(*columns).unionByName(unknown.select(*columns))
            .withColumn("_click", F.when(age <= F.lit(float(lookback_seconds)),
                                         F.col("_click")))
            .select(*RECORD_KEY, "user_id", "advertiser",
                    F.col("timestamp").alias("conversion_time"),
                    F.col("_click.partition").alias("click_partition"),
                    F.col("_click.offset").alias("click_offset"),
                    F.col("_click.timestamp").alias("click_time"),
                    F.col("_click.campaign").alias("click_campaign"),
                    age.alias("seconds_to_convert")))


def click_rate_by_exposure(records: DataFrame,
                           rows_per_slice: int =
                           ordered.DEFAULT_ROWS_PER_SLICE) -> DataFrame:
    """Impressions and clicks per advertiser and exposure: how many of the
    advertiser's impressions the user had seen by then, this one included.
    Clicks before any impression have exposure 0."""
    seen = _is(rules.IMPRESSION)
    events = _accepted(
        records, (seen | _is(rules.CLICK)) & F.col("user_id").isNotNull()
        & F.col("advertiser").isNotNull(), "user_id", "advertiser",
        seen.alias("_seen"))
    counted = ordered.prior_aggregates(
        events, ["user_id", "advertiser"], "_at", count_as="_before",
        counted="_seen", then_by=RECORD_KEY, rows_per_slice=rows_per_slice)
    return (counted.groupBy("advertiser", (F.col("_before")
                                           + F.col("_seen").cast("int"))
                            .alias("exposure"))
            .agg(count_where(F.col("_seen")).alias("impressions"),
                 count_where(~F.col("_seen")).alias("clicks"))
            .withColumn("ctr", ratio(F.col("clicks"), F.col("impressions"))))


def user_sessions(records: DataFrame, gap_seconds: float = 30 * 60,
                  rows_per_slice: int = ordered.DEFAULT_ROWS_PER_SLICE
                  ) -> DataFrame:
    """Visits: a user's records with no pause longer than ``gap_seconds``.

    A record starts a visit if the user's latest earlier record is too old;
    the latest start up to a record then names its visit.
    """
    events = _accepted(records, F.col("user_id").isNotNull(), "user_id",
                       "event_name", "advertiser", "page_url")
    before = ordered.prior_aggregates(
        events, ["user_id"], "_at", max_of={"_last": "timestamp"},
        then_by=RECORD_KEY, rows_per_slice=rows_per_slice)
    pause = seconds_between(F.col("timestamp"), F.col("_last"))
    starts = materialize(before.withColumn("_start", F.when(
        F.col("_last").isNull() | (pause > F.lit(float(gap_seconds))),
        F.col("timestamp"))).drop("_last", "_first_order"))
    visits = ordered.prior_aggregates(
        starts, ["user_id"], "_at", max_of={"_open": "_start"},
        then_by=RECORD_KEY, rows_per_slice=rows_per_slice).withColumn(
            "session_start", F.coalesce("_start", "_open"))
    order = F.struct("timestamp", *RECORD_KEY)
    # Counted per advertiser first, so distinct advertisers are a plain count.
    parts = visits.groupBy("user_id", "session_start", "advertiser").agg(
        F.max("timestamp").alias("_end"), F.count(F.lit(1)).alias("_n"),
        count_where(_is(rules.IMPRESSION)).alias("_i"),
        count_where(_is(rules.CLICK)).alias("_c"),
        count_where(_is(rules.CONVERSION)).alias("_d"),
        F.min(F.struct(order.alias("at"), "page_url")).alias("_first"),
        F.max(F.struct(order.alias("at"), "page_url")).alias("_final"))
    return parts.groupBy("user_id", "session_start").agg(
        F.max("_end").alias("session_end"), F.sum("_n").alias("records"),
        F.sum("_i").alias("impressions"), F.sum("_c").alias("clicks"),
        F.sum("_d").alias("conversions"),
        F.count("advertiser").alias("advertisers"),
        F.min("_first")["page_url"].alias("first_page"),
        F.max("_final")["page_url"].alias("last_page"))
