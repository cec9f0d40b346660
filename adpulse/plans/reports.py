"""Named read-only reports over a folder of tables.

Every function takes ``(spark, base_dir)`` where ``base_dir`` holds
``ad_messages``, ``bronze_events``, ``silver_events`` and ``silver_rejects``
as Parquet, and returns a lazy DataFrame. Nothing is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import approx, attribution, audience, billing, \
    cleaning, funnels, gold, journeys, kpis, models, quality, reach, topic
from adpulse.session import ensure_utc, run_folder
from adpulse.sources import tables


def silver_as_of(silver: DataFrame) -> Column:
    """Default snapshot time: the start of the newest cleaning run covered,
    so a rebuild over the same data always carries the same time."""
    return silver.select(F.max("cleaning_time")).scalar()


# ------------------------------------------------------------- gold family

def gold_kpi_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    silver = tables.silver(spark, base_dir)
    return gold.gold_snapshot(silver, silver_as_of(silver))


def event_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.event_type_counts(tables.silver(spark, base_dir))


def gender_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.gender_counts(tables.silver(spark, base_dir))


def income_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.income_counts(tables.silver(spark, base_dir))


def funnel_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.funnel_rates(tables.silver(spark, base_dir))


def male_female_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.male_female_rate(tables.silver(spark, base_dir))


def income_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.income_shares(tables.silver(spark, base_dir))


def income_shares_legacy(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.income_shares(tables.silver(spark, base_dir), legacy=True)


def location_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.location_frequencies(tables.silver(spark, base_dir))


def campaign_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.campaign_frequencies(tables.silver(spark, base_dir))


def location_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.location_rank(tables.silver(spark, base_dir))


def top_locations_per_advertiser(spark: SparkSession, base_dir: str,
                                 k: int = 3) -> DataFrame:
    return kpis.top_locations(tables.silver(spark, base_dir), k)


def top_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.top_location(tables.silver(spark, base_dir))


def top_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.top_campaign(tables.silver(spark, base_dir))


def top_advertisers_by_impressions(spark: SparkSession, base_dir: str,
                                   k: int = 20) -> DataFrame:
    return kpis.top_advertisers_by_impressions(tables.silver(spark, base_dir),
                                               k)


def gold_daily_history(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return gold.daily_history(tables.silver(spark, base_dir))


# ---------------------------------------------------------------- funnels

def campaign_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return funnels.campaign_funnel(tables.silver(spark, base_dir))


def location_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return funnels.location_funnel(tables.silver(spark, base_dir))


def audience_funnel_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return funnels.audience_funnel_rollup(tables.silver(spark, base_dir))


def creative_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic.creative_funnel(tables.topic_records(spark, base_dir))


def daily_funnel_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return topic.daily_funnel_trend(tables.topic_records(spark, base_dir))


# --------------------------------------------------------------- audience

def distinct_users_per_advertiser(spark: SparkSession, base_dir: str
                                  ) -> DataFrame:
    return audience.distinct_users_per_advertiser(
        tables.silver(spark, base_dir))


def user_event_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return audience.user_event_profile(tables.silver(spark, base_dir))


def top_users_by_events(spark: SparkSession, base_dir: str, k: int = 100
                        ) -> DataFrame:
    return audience.top_users_by_events(tables.silver(spark, base_dir), k)


def converting_clickers(spark: SparkSession, base_dir: str) -> DataFrame:
    return audience.converting_clickers(tables.silver(spark, base_dir))


def advertiser_audience_overlap(spark: SparkSession, base_dir: str,
                                min_shared: int = 20) -> DataFrame:
    return audience.advertiser_audience_overlap(
        tables.silver(spark, base_dir), min_shared)


# --------------------------------------------------------------- journeys

def attribute_conversions(spark: SparkSession, base_dir: str,
                          lookback_seconds: float = 3 * 86400) -> DataFrame:
    return journeys.attribute_conversions(
        tables.topic_records(spark, base_dir), lookback_seconds)


def click_rate_by_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    return journeys.click_rate_by_exposure(
        tables.topic_records(spark, base_dir))


def user_sessions(spark: SparkSession, base_dir: str,
                  gap_seconds: float = 30 * 60) -> DataFrame:
    return journeys.user_sessions(tables.topic_records(spark, base_dir),
                                  gap_seconds)


def billable_clicks(spark: SparkSession, base_dir: str,
                    min_gap_seconds: float = 120) -> DataFrame:
    return billing.billable_clicks(tables.topic_records(spark, base_dir),
                                   min_gap_seconds)


def campaign_removal_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    return attribution.campaign_removal_effect(
        tables.topic_records(spark, base_dir))


def page_reach_plan(spark: SparkSession, base_dir: str, pages: int = 20
                    ) -> DataFrame:
    return reach.page_reach_plan(tables.silver(spark, base_dir), pages)


# ------------------------------------------------------------ approximate

def approx_distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_distinct_users(tables.silver(spark, base_dir))


def approx_top_pages(spark: SparkSession, base_dir: str,
                     support: float = 0.001, error: float = 0.0001
                     ) -> DataFrame:
    return approx.approx_top_pages(tables.silver(spark, base_dir), support,
                                   error)


def approx_user_activity_quantiles(spark: SparkSession, base_dir: str
                                   ) -> DataFrame:
    return approx.approx_user_activity_quantiles(
        tables.silver(spark, base_dir))


def sampled_funnel_estimate(spark: SparkSession, base_dir: str,
                            fraction: float = 0.2, seed: int = 17
                            ) -> DataFrame:
    return approx.sampled_funnel_estimate(tables.silver(spark, base_dir),
                                          fraction, seed)


# ----------------------------------------------------------------- models

def advertiser_kpi_clusters(spark: SparkSession, base_dir: str, k: int = 5
                            ) -> DataFrame:
    return models.advertiser_kpi_clusters(tables.silver(spark, base_dir), k)


def click_propensity_model(spark: SparkSession, base_dir: str,
                           model_path: str | None = None) -> DataFrame:
    """Train, save the pipeline (under the checkpoint root unless a path is
    given) and score the held-out events."""
    path = model_path or run_folder(spark, "click_propensity_model")
    return models.click_propensity(tables.silver(spark, base_dir), path)


# ---------------------------------------------------------- bronze health

def pending_bronze_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.pending(tables.bronze(spark, base_dir))


def quality_rule_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.quality_rule_flags(tables.bronze(spark, base_dir))


def reject_reason_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.reject_reason_breakdown(tables.bronze(spark, base_dir))


def cleaning_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return quality.cleaning_backlog(tables.bronze(spark, base_dir))


def ingest_batch_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.ingest_batch_profile(tables.bronze(spark, base_dir))


def out_of_order_bronze_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.out_of_order_bronze_rows(tables.bronze(spark, base_dir))


def replayed_bronze_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.replayed_bronze_batches(tables.bronze(spark, base_dir))


def bronze_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.bronze_null_profile(tables.bronze(spark, base_dir))


def categorical_value_profile(spark: SparkSession, base_dir: str
                              ) -> DataFrame:
    return quality.categorical_value_profile(tables.bronze(spark, base_dir))


def advertiser_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.advertiser_name_variants(tables.bronze(spark, base_dir))


def cleaning_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.cleaning_run_summary(tables.silver(spark, base_dir),
                                        tables.rejects(spark, base_dir))


def table_constraint_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.table_constraint_report(tables.bronze(spark, base_dir),
                                           tables.silver(spark, base_dir),
                                           tables.rejects(spark, base_dir))


def routing_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.routing_reconciliation(tables.bronze(spark, base_dir),
                                          tables.silver(spark, base_dir),
                                          tables.rejects(spark, base_dir))


# ------------------------------------------------------------ topic health

def decode_message_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic.decode_message_value(tables.topic_records(spark, base_dir))


def split_message_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic.split_message_fields(tables.topic_records(spark, base_dir))


def parse_message_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic.parse_message_fields(tables.topic_records(spark, base_dir))


def parse_campaign_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic.parse_campaign_id(tables.topic_records(spark, base_dir))


def assign_event_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic.assign_event_ids(tables.topic_records(spark, base_dir))


def malformed_message_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic.malformed_message_report(
        tables.topic_records(spark, base_dir))


def landing_record_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic.landing_record_copies(tables.topic_records(spark, base_dir))


def producer_retry_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic.producer_retry_payloads(
        tables.topic_records(spark, base_dir))


def late_messages(spark: SparkSession, base_dir: str,
                  lateness_seconds: float = 600.0) -> DataFrame:
    return topic.late_messages(tables.topic_records(spark, base_dir),
                               lateness_seconds)


def offset_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic.offset_gap_report(tables.topic_records(spark, base_dir))


def partition_throughput_hourly(spark: SparkSession, base_dir: str
                                ) -> DataFrame:
    ensure_utc(spark)
    return topic.partition_throughput_hourly(
        tables.topic_records(spark, base_dir))


def advertiser_partition_skew(spark: SparkSession, base_dir: str
                              ) -> DataFrame:
    return topic.advertiser_partition_skew(
        tables.topic_records(spark, base_dir))
