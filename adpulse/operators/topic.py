"""Reports over raw topic records: parsing views, producer health, partition
balance and delivery problems.

A record is identified by (topic, partition, offset); the landing table may
hold identical copies of a record, which every report counts once. Copies are
removed with a DISTINCT over the few columns a report needs (the record key
included), which keeps the shuffle narrow and lets Spark hash-aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions import ids, parsing, rules
from adpulse.functions.rules import count_where, ratio
from adpulse.operators import ordered
from adpulse.operators.ingest import RECORD_KEY, parsed
from adpulse.operators.quality import seconds_between


def unique_records(records: DataFrame, *columns: str | Column) -> DataFrame:
    """Distinct records restricted to the key and the given columns."""
    return records.select(*RECORD_KEY, *columns).distinct()


def decode_message_value(records: DataFrame) -> DataFrame:
    return (unique_records(records, "value")
            .select(*RECORD_KEY,
                    parsing.decode_value(F.col("value")).alias("text")))


def split_message_fields(records: DataFrame) -> DataFrame:
    fields = parsing.split_fields(parsing.decode_value(F.col("value")))
    return (unique_records(records, "value")
            .select(*RECORD_KEY, fields.alias("fields"),
                    F.size(fields).cast("int").alias("n_fields")))


def parse_message_fields(records: DataFrame) -> DataFrame:
    return parsed(unique_records(records, "value"))


def parse_campaign_id(records: DataFrame) -> DataFrame:
    """Copies parse identically, so records are parsed first and only the
    campaign text is carried through the dedup shuffle."""
    fields = parsing.split_fields(parsing.decode_value(F.col("value")))
    campaign_text = parsing.field(fields, 3)
    return (unique_records(records, campaign_text.alias("campaign_text"))
            .where(F.col("campaign_text").isNotNull())
            .groupBy("campaign_text")
            .agg(F.count(F.lit(1)).alias("records"))
            .select("campaign_text",
                    parsing.campaign_id(F.col("campaign_text"))
                    .alias("campaign"), "records"))


def assign_event_ids(records: DataFrame,
                     topic_codes: dict[str, int] | None = None) -> DataFrame:
    return (records.select(*RECORD_KEY).distinct()
            .withColumn("id", ids.event_id(F.col("topic"), F.col("partition"),
                                           F.col("offset"), topic_codes)))


def malformed_message_report(records: DataFrame) -> DataFrame:
    """One row per record and problem; clean records give no row.

    Copies are removed after the problems are known, so a stream keeps neither
    clean records nor message bytes in its state.
    """
    value = F.col("value")
    fields = parsing.split_fields(parsing.decode_value(value))
    n_fields = F.size(fields).cast("int")
    non_empty = F.octet_length(value) > 0
    user_field = parsing.field(fields, 0)
    campaign_field = parsing.field(fields, 3)
    problems = [
        ("null_value", value.isNull()),
        ("empty_value", F.octet_length(value) == 0),
        ("invalid_utf8", ~parsing.is_valid_utf8(value)),
        ("too_few_fields",
         non_empty & (n_fields < F.lit(parsing.EXPECTED_FIELDS))),
        ("too_many_fields", n_fields > F.lit(parsing.EXPECTED_FIELDS)),
        ("bad_user_id", user_field.isNotNull()
         & parsing.whole_number(user_field, "bigint").isNull()),
        ("bad_campaign", campaign_field.isNotNull()
         & parsing.campaign_id(campaign_field).isNull()),
    ]
    found = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                  for name, cond in problems]),
        lambda x: x.isNotNull())
    return (records
            .select(*RECORD_KEY, F.explode(found).alias("problem"),
                    F.when(value.isNotNull(), n_fields).alias("n_fields"))
            .distinct())


def landing_record_copies(records: DataFrame) -> DataFrame:
    return (records.groupBy(*RECORD_KEY)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def producer_retry_payloads(records: DataFrame) -> DataFrame:
    """Groups of records with byte-equal (topic, partition, key, value) at
    two or more offsets. Grouping keys are the raw bytes, so the match is
    exact; NULL keys group together.

    Hashes are counted first: only records whose hash occurs at two offsets
    have their bytes grouped and their offsets gathered.
    """
    sent = records.where(F.octet_length("value") > 0).withColumn(
        "_payload", F.xxhash64("topic", "partition", "key", "value"))
    repeated = (unique_records(sent, "_payload").groupBy("_payload")
                .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2))
    candidates = sent.join(repeated, "_payload", "left_semi")
    unique = unique_records(candidates, "key", "value", "timestamp")
    return (unique.groupBy("topic", "partition", "key", "value")
            .agg(F.min("offset").alias("first_offset"),
                 F.array_sort(F.collect_list("offset")).alias("offsets"),
                 F.count(F.lit(1)).alias("n_records"),
                 F.max("timestamp").alias("_last"),
                 F.min("timestamp").alias("_first"))
            .where(F.col("n_records") >= 2)
            .select("topic", "partition", "first_offset", "offsets",
                    "n_records",
                    seconds_between(F.col("_last"), F.col("_first"))
                    .alias("span_seconds")))


def late_messages(records: DataFrame, lateness_seconds: float = 600.0,
                  rows_per_slice: int = ordered.DEFAULT_ROWS_PER_SLICE
                  ) -> DataFrame:
    """Records whose timestamp lags the greatest earlier timestamp of their
    partition by more than ``lateness_seconds``.

    The running maximum is computed over offset slices of each partition,
    since one partition may hold a large share of the topic. Copies of a
    record share its offset, so they never count as earlier records; they
    are removed from the (small) result instead of the input.
    """
    with_prior = ordered.prior_aggregates(
        records.select(*RECORD_KEY, "timestamp"), ["topic", "partition"],
        "offset", max_of={"prior_max": "timestamp"},
        slice_width=rows_per_slice)
    lag = seconds_between(F.col("prior_max"), F.col("timestamp"))
    return (with_prior.withColumn("lag_seconds", lag)
            .where(F.col("lag_seconds") > F.lit(float(lateness_seconds)))
            .select(*RECORD_KEY, "timestamp", "prior_max", "lag_seconds")
            .distinct())


def offset_gap_report(records: DataFrame,
                      rows_per_slice: int = ordered.DEFAULT_ROWS_PER_SLICE
                      ) -> DataFrame:
    """Missing offset ranges between consecutive present offsets.

    The previous offset is the greatest strictly smaller one, so copies of a
    record change nothing and are removed from the result only.
    """
    with_prev = ordered.prior_aggregates(
        records.select("topic", "partition", "offset"),
        ["topic", "partition"], "offset",
        max_of={"_previous": "offset"}, slice_width=rows_per_slice)
    return (with_prev.where(F.col("offset") > F.col("_previous") + 1)
            .select("topic", "partition",
                    (F.col("_previous") + 1).alias("gap_start"),
                    (F.col("offset") - 1).alias("gap_end"),
                    (F.col("offset") - F.col("_previous") - 1)
                    .alias("missing"))
            .distinct())


def partition_throughput_hourly(records: DataFrame) -> DataFrame:
    unique = unique_records(
        records, F.date_trunc("hour", "timestamp").alias("hour"),
        F.coalesce(F.octet_length("value"), F.lit(0)).alias("_bytes"),
        F.col("key").isNull().alias("_null_key"))
    return (unique.groupBy("topic", "partition", "hour")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum("_bytes").cast("bigint").alias("value_bytes"),
                 count_where(F.col("_null_key")).alias("null_keys"),
                 F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset")))


def advertiser_partition_skew(records: DataFrame) -> DataFrame:
    """Records per partition and the advertiser dominating each partition.

    Counting is per (topic, partition, advertiser) with partial aggregation;
    the topic totals come from a window over one row per partition.
    """
    fields = parsing.split_fields(parsing.decode_value(F.col("value")))
    per_advertiser = (unique_records(records,
                                     parsing.field(fields, 2)
                                     .alias("advertiser"))
                      .groupBy("topic", "partition", "advertiser")
                      .agg(F.count(F.lit(1)).alias("n")))
    best = F.min(F.struct((-F.col("n")).alias("neg"),
                          F.col("advertiser").isNull().alias("is_null"),
                          F.col("advertiser").alias("name")))
    per_partition = (per_advertiser.groupBy("topic", "partition")
                     .agg(F.sum("n").alias("records"), best.alias("_top")))
    topic_total = F.sum("records").over(Window.partitionBy("topic"))
    return per_partition.select(
        "topic", "partition", "records",
        ratio(F.col("records"), topic_total).alias("share_of_topic"),
        F.col("_top.name").alias("top_advertiser"),
        (-F.col("_top.neg")).alias("top_records"),
        ratio(-F.col("_top.neg"), F.col("records")).alias("top_share"))


def daily_funnel_trend(records: DataFrame) -> DataFrame:
    """Daily funnel per advertiser by producer time, accepted records only.

    Records are parsed and filtered before copies are removed, so the dedup
    shuffle carries four narrow columns instead of raw message bytes.
    """
    events = parsed(records, keep=["timestamp"])
    accepted = unique_records(
        events.where(~rules.is_rejected()), "advertiser", "event_name",
        F.to_date("timestamp").alias("day"))
    event = F.col("event_name")
    return (accepted.groupBy("advertiser", "day")
            .agg(count_where(event == F.lit(rules.IMPRESSION))
                 .alias("impressions"),
                 count_where(event == F.lit(rules.CLICK)).alias("clicks"),
                 count_where(event == F.lit(rules.CONVERSION))
                 .alias("conversions"))
            .withColumn("ctr", ratio(F.col("clicks"), F.col("impressions")))
            .withColumn("conversion_rate",
                        ratio(F.col("conversions"), F.col("impressions"))))


def creative_funnel(records: DataFrame) -> DataFrame:
    """Funnel per advertiser, campaign and creative over accepted records.

    The creative is the second token of the campaign field ("3 9" is
    campaign 3, creative 9); the landing tables keep only the campaign, so
    this report reads the topic. Records are parsed and filtered by the
    cleaning rule before copies are removed on narrow columns.
    """
    fields = parsing.split_fields(parsing.decode_value(F.col("value")))
    events = (records
              .select(*RECORD_KEY, fields.alias("_fields"))
              .select(*RECORD_KEY,
                      *parsing.payload_columns(F.col("_fields")),
                      parsing.creative_id(parsing.field(F.col("_fields"), 3))
                      .alias("creative")))
    accepted = unique_records(events.where(~rules.is_rejected()),
                              "advertiser", "campaign", "creative",
                              "event_name")
    event = F.col("event_name")
    return (accepted.groupBy("advertiser", "campaign", "creative")
            .agg(count_where(event == F.lit(rules.IMPRESSION))
                 .alias("impressions"),
                 count_where(event == F.lit(rules.CLICK)).alias("clicks"),
                 count_where(event == F.lit(rules.CONVERSION))
                 .alias("conversions"))
            .withColumn("ctr", ratio(F.col("clicks"), F.col("impressions")))
            .withColumn("conversion_rate",
                        ratio(F.col("conversions"), F.col("impressions"))))
