"""The per-advertiser gold KPI snapshot.

One row per advertiser (NULL being one group) with the funnel rates, the
male/female ratio, the five income shares, the most engaged location and
campaign, and the snapshot time.

A batch rebuild runs three column-pruned aggregations over silver: all counts
per advertiser, and the winning location and campaign (counted per pair,
then reduced to the winner per advertiser). Each uses map-side partial
aggregation, so a dominant advertiser never lands whole in one task, and the
three results, one row per advertiser, are joined on advertiser. This was
measured faster than one grouping-sets aggregation, which updates every
counter at all three grouping levels for every row.

A stream keeps the grouping-sets form (:func:`grouping_counts`): one
aggregation whose rows are mergeable counts, held as streaming state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions import rules
from adpulse.operators import cleaning, kpis
from adpulse.session import materialize
from adpulse.sources.schemas import GOLD_COLUMNS

_ADVERTISER_LEVEL = 3   # grouping id of (advertiser)
_LOCATION_LEVEL = 1     # grouping id of (advertiser, location)
_CAMPAIGN_LEVEL = 2     # grouping id of (advertiser, campaign)

_COUNTS = (["clicks", "impressions", "conversions", "male", "female"]
           + kpis.INCOME_COUNT_COLUMNS)

# Columns of the NULL advertiser that stay populated: the funnel rates and
# the snapshot time. All other KPIs of that group are NULL.
_KEPT_FOR_NULL_ADVERTISER = {"advertiser", "ctr", "conversion_rate",
                             "conversion_click_rate", "agg_time"}


def grouping_counts(silver: DataFrame) -> DataFrame:
    """Counts per (advertiser), (advertiser, location), (advertiser, campaign)
    in one aggregation with grouping sets: the streaming form, whose rows are
    mergeable counts kept as aggregation state and folded into gold by
    :func:`gold_from_grouping_counts` on every publication."""
    rows = silver.select("advertiser", "event_name", "gender", "income",
                         "location", "campaign")
    return (rows.groupingSets(
        [["advertiser"], ["advertiser", "location"],
         ["advertiser", "campaign"]],
        "advertiser", "location", "campaign")
        .agg(*kpis.funnel_aggregates(), *kpis.gender_aggregates(),
             *kpis.income_aggregates(), F.count(F.lit(1)).alias("_rows"),
             F.grouping_id().alias("_level")))


def kpi_counts(grouped: DataFrame) -> DataFrame:
    """Per advertiser: all counts plus the winning location and campaign,
    folded from :func:`grouping_counts` by one small aggregation."""

    def at_level(level: int, value: Column) -> Column:
        return F.when(F.col("_level") == F.lit(level), value)

    def winner(level: int, column: str) -> Column:
        return F.min(at_level(level, F.when(
            F.col(column).isNotNull(),
            F.struct((-F.col("_rows")).alias("neg"),
                     F.col(column).alias("value")))))

    return (grouped.groupBy("advertiser")
            .agg(*[F.max(at_level(_ADVERTISER_LEVEL, F.col(c))).alias(c)
                   for c in _COUNTS],
                 winner(_LOCATION_LEVEL, "location").alias("_location"),
                 winner(_CAMPAIGN_LEVEL, "campaign").alias("_campaign"))
            .withColumn("city_most_engaged", F.col("_location.value"))
            .withColumn("campaign_most_engaged",
                        F.col("_campaign.value").cast("string"))
            .drop("_location", "_campaign"))


def _winner(silver: DataFrame, column: str) -> DataFrame:
    """Per advertiser, the non-NULL value with the most rows, ties to the
    smallest value: counted per (advertiser, value), then the minimum of
    (-count, value) per advertiser."""
    pairs = kpis.value_frequencies(silver, column)
    best = F.min(F.struct((-F.col("events")).alias("neg"),
                          F.col(column).alias("value")))
    return pairs.groupBy("advertiser").agg(best.alias("_best")).select(
        "advertiser", F.col("_best.value").alias(column))


def advertiser_kpi_counts(silver: DataFrame) -> DataFrame:
    """Per advertiser: all counts plus the winning location and campaign, in
    the layout of :func:`kpi_counts`, from three aggregations."""
    counts = silver.groupBy("advertiser").agg(
        *kpis.funnel_aggregates(), *kpis.gender_aggregates(),
        *kpis.income_aggregates())
    location = _winner(silver, "location").withColumnRenamed(
        "location", "city_most_engaged")
    campaign = _winner(silver, "campaign").select(
        "advertiser",
        F.col("campaign").cast("string").alias("campaign_most_engaged"))
    return (counts.join(location, "advertiser", "left")
            .join(campaign, "advertiser", "left"))


def gold_snapshot(silver: DataFrame, agg_time: Column,
                  legacy_income_share: bool = False) -> DataFrame:
    """The gold table rows for all of ``silver`` at ``agg_time``."""
    return _finish(advertiser_kpi_counts(silver), agg_time,
                   legacy_income_share)


def gold_from_grouping_counts(grouped: DataFrame, agg_time: Column,
                              legacy_income_share: bool = False
                              ) -> DataFrame:
    """Gold rows from the output of :func:`grouping_counts`."""
    return _finish(kpi_counts(grouped), agg_time, legacy_income_share)


def daily_history(silver: DataFrame) -> DataFrame:
    """The snapshot as it stood at the end of each day of cleaning.

    ``day``, then the snapshot's columns without its time: one row for every
    day on which rows were cleaned and every advertiser seen by then. Silver is
    counted once per day; the counts are then summed up over the days, so the
    windows see one row per day and value, not events. As running counts never
    fall, the most engaged value so far is the best of all (count, value) pairs
    reached up to that day.
    """
    dated = silver.withColumn("day", F.to_date("cleaning_time"))
    daily = materialize(dated.groupBy("advertiser", "day").agg(
        *kpis.funnel_aggregates(), *kpis.gender_aggregates(),
        *kpis.income_aggregates()))
    # One element per calendar day with data.
    days = sorted(r.day for r in daily.select("day").distinct().collect())
    listed = F.array(*map(F.lit, days)) if days else F.array().cast(
        "array<date>")
    later = daily.groupBy("advertiser").agg(F.min("day").alias("_seen")).select(
        "advertiser", F.explode(F.filter(
            listed, lambda day: day >= F.col("_seen"))).alias("day"))
    so_far = Window.partitionBy("advertiser").orderBy("day")
    winners = []
    for column in ("location", "campaign"):
        counts = (dated.where(F.col(column).isNotNull())
                  .groupBy("advertiser", column, "day")
                  .agg(F.count(F.lit(1)).alias("n")))
        reached = F.sum("n").over(
            Window.partitionBy("advertiser", column).orderBy("day"))
        winners.append(counts.select(
            "advertiser", "day", column, (-reached).alias("neg"))
            .groupBy("advertiser", "day")
            .agg(F.min(F.struct("neg", F.col(column).alias("value")))
                 .alias(f"_{column}")))
    rows = daily.unionByName(later, allowMissingColumns=True)
    for winner in winners:
        rows = rows.unionByName(winner, allowMissingColumns=True)
    # Each part has at most one row per advertiser and day.
    per_day = rows.groupBy("advertiser", "day").agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in _COUNTS],
        F.min("_location").alias("_location"),
        F.min("_campaign").alias("_campaign"))
    totals = per_day.select(
        "advertiser", "day", *[F.sum(c).over(so_far).alias(c)
                               for c in _COUNTS],
        F.min("_location").over(so_far)["value"].alias("city_most_engaged"),
        F.min("_campaign").over(so_far)["value"].cast("string")
        .alias("campaign_most_engaged"))
    return _finish(totals, F.lit(None), False, ["day"]).drop("agg_time")


def _finish(counts: DataFrame, agg_time: Column, legacy_income_share: bool,
            keys: list[str] | None = None) -> DataFrame:
    """Rates, winners and the snapshot time from per-advertiser counts; the
    NULL advertiser keeps only its funnel rates and the time. ``keys`` are
    columns to keep in front."""
    keys = keys or []
    male_female = F.try_divide(F.col("male").cast("double"),
                               F.nullif(F.col("female"), F.lit(0)))
    snapshot = counts.select(
        *keys, "advertiser",
        *kpis.funnel_rate_columns(),
        male_female.alias("male_female_rate"),
        *kpis.income_rate_columns(legacy_income_share),
        "city_most_engaged", "campaign_most_engaged",
        agg_time.cast("timestamp").alias("agg_time"))
    is_null = F.col("advertiser").isNull()
    return snapshot.select(*keys, *[
        F.col(c) if c in _KEPT_FOR_NULL_ADVERTISER
        else F.when(~is_null, F.col(c)).alias(c)
        for c in GOLD_COLUMNS])


def gold_from_bronze(bronze: DataFrame, run_time: Column) -> DataFrame:
    """Route every pending row of ``bronze`` and build gold over the accepted
    ones, without writing anything: the whole flow as one lazy plan."""
    routed = cleaning.route_rows(cleaning.pending(bronze), run_time)
    return gold_snapshot(cleaning.to_table(routed, rules.SILVER_ROUTE),
                         run_time)
