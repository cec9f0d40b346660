"""Per-advertiser counts and rates over accepted events.

Counts are rows, not users: a repeated payload counts each time. Values are
compared exactly and a NULL advertiser forms one group of its own. Every
aggregate here runs with map-side partial aggregation, so an advertiser that
holds a large share of all rows is pre-counted in every task before the
shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions import rules
from adpulse.functions.rules import count_where, ratio

ADVERTISER = "advertiser"


def _event(name: str) -> Column:
    return F.col("event_name") == F.lit(name)


def funnel_aggregates() -> list[Column]:
    return [
        count_where(_event(rules.CLICK)).alias("clicks"),
        count_where(_event(rules.IMPRESSION)).alias("impressions"),
        count_where(_event(rules.CONVERSION)).alias("conversions"),
    ]


def gender_aggregates() -> list[Column]:
    return [
        count_where(F.col("gender") == F.lit(rules.MALE)).alias("male"),
        count_where(F.col("gender") == F.lit(rules.FEMALE)).alias("female"),
    ]


INCOME_COUNT_COLUMNS = ["income_25k_below", "income_25k_50k",
                        "income_50k_75k", "income_75k_99k",
                        "income_100k_above"]


def income_aggregates() -> list[Column]:
    return [count_where(F.col("income") == F.lit(band)).alias(name)
            for name, band in zip(INCOME_COUNT_COLUMNS, rules.INCOME_BANDS)]


def event_type_counts(silver: DataFrame) -> DataFrame:
    return (silver.groupBy(ADVERTISER)
            .agg(*funnel_aggregates(), F.count(F.lit(1)).alias("_rows"))
            .select(ADVERTISER, "clicks", "impressions", "conversions",
                    (F.col("_rows") - F.col("clicks") - F.col("impressions")
                     - F.col("conversions")).alias("other_events")))


def gender_counts(silver: DataFrame) -> DataFrame:
    return (silver.groupBy(ADVERTISER)
            .agg(*gender_aggregates(), F.count(F.lit(1)).alias("_rows"))
            .select(ADVERTISER, "male", "female",
                    (F.col("_rows") - F.col("male") - F.col("female"))
                    .alias("other_gender")))


def income_counts(silver: DataFrame) -> DataFrame:
    banded = sum((F.col(c) for c in INCOME_COUNT_COLUMNS[1:]),
                 F.col(INCOME_COUNT_COLUMNS[0]))
    return (silver.groupBy(ADVERTISER)
            .agg(*income_aggregates(), F.count(F.lit(1)).alias("_rows"))
            .select(ADVERTISER, *INCOME_COUNT_COLUMNS,
                    (F.col("_rows") - banded).alias("other_income")))


def funnel_rate_columns() -> list[Column]:
    """ctr, conversion_rate, conversion_click_rate from the three counts."""
    return [
        ratio(F.col("clicks"), F.col("impressions")).alias("ctr"),
        ratio(F.col("conversions"), F.col("impressions"))
        .alias("conversion_rate"),
        ratio(F.col("conversions"), F.col("clicks"))
        .alias("conversion_click_rate"),
    ]


def funnel_rates(silver: DataFrame) -> DataFrame:
    return (silver.groupBy(ADVERTISER).agg(*funnel_aggregates())
            .select(ADVERTISER, "clicks", "impressions", "conversions",
                    *funnel_rate_columns()))


def male_female_rate(silver: DataFrame) -> DataFrame:
    return (silver.groupBy(ADVERTISER).agg(*gender_aggregates())
            .select(ADVERTISER, "male", "female",
                    ratio(F.col("male"), F.col("female"))
                    .alias("male_female_rate")))


INCOME_RATE_COLUMNS = ["income_25k_below_rate", "income_25k_50k_rate",
                       "income_50k_75k_rate", "income_75k_99k_rate",
                       "income_100k_above_rate"]


def income_rate_columns(legacy: bool = False) -> list[Column]:
    """Each band's share of the five banded counts.

    With ``legacy`` the 25k-50k share uses the historical denominator that
    counts the lowest band twice and leaves its own band out, for comparison
    with old reports.
    """
    a, b, c, d, e = (F.col(n) for n in INCOME_COUNT_COLUMNS)
    total = a + b + c + d + e
    rates = [ratio(col, total) for col in (a, b, c, d, e)]
    if legacy:
        rates[1] = ratio(b, a + a + c + d + e)
    return [r.alias(n) for r, n in zip(rates, INCOME_RATE_COLUMNS)]


def income_shares(silver: DataFrame, legacy: bool = False) -> DataFrame:
    return (silver.groupBy(ADVERTISER).agg(*income_aggregates())
            .select(ADVERTISER, *income_rate_columns(legacy)))


def value_frequencies(silver: DataFrame, column: str) -> DataFrame:
    """Rows per (advertiser, value) for non-NULL values of ``column``."""
    return (silver.where(F.col(column).isNotNull())
            .groupBy(ADVERTISER, column)
            .agg(F.count(F.lit(1)).alias("events")))


def location_frequencies(silver: DataFrame) -> DataFrame:
    return value_frequencies(silver, "location")


def campaign_frequencies(silver: DataFrame) -> DataFrame:
    return value_frequencies(silver, "campaign")


def ranked_values(silver: DataFrame, column: str, k: int | None = None
                  ) -> DataFrame:
    """Values of each advertiser ranked by rows desc, then value ascending.

    The window runs over the already counted (advertiser, value) pairs, so a
    task holds one advertiser's distinct values, not its rows. With ``k`` the
    filter on the row number lets Spark keep only the top k per advertiser
    before the window's shuffle.
    """
    order = Window.partitionBy(ADVERTISER).orderBy(
        F.col("events").desc(), F.col(column).asc())
    ranked = value_frequencies(silver, column).withColumn(
        "rank", F.row_number().over(order).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= F.lit(k))
    return ranked.select(ADVERTISER, column, "events", "rank")


def location_rank(silver: DataFrame) -> DataFrame:
    return ranked_values(silver, "location")


def top_locations(silver: DataFrame, k: int = 3) -> DataFrame:
    return ranked_values(silver, "location", k)


def _most_frequent(silver: DataFrame, column: str) -> DataFrame:
    """Per advertiser, the non-NULL value with the most rows (ties to the
    smallest value) and its count; every advertiser appears, NULL when it
    has no non-NULL value.

    Two partial aggregations, no window: the minimum of (-count, value) picks
    the winner and its tie order in one pass over the counted pairs.
    """
    pairs = silver.groupBy(ADVERTISER, column).agg(
        F.count(column).alias("events"))
    best = F.min(F.when(F.col(column).isNotNull(),
                        F.struct((-F.col("events")).alias("neg"),
                                 F.col(column).alias("value"))))
    return (pairs.groupBy(ADVERTISER).agg(best.alias("_best"))
            .select(ADVERTISER, F.col("_best.value").alias(column),
                    F.coalesce(-F.col("_best.neg"), F.lit(0))
                    .cast("bigint").alias("events")))


def top_location(silver: DataFrame) -> DataFrame:
    return (_most_frequent(silver, "location")
            .select(ADVERTISER, F.col("location").alias("city_most_engaged"),
                    "events"))


def top_campaign(silver: DataFrame) -> DataFrame:
    return (_most_frequent(silver, "campaign")
            .select(ADVERTISER, "campaign",
                    F.col("campaign").cast("string")
                    .alias("campaign_most_engaged"), "events"))


def top_advertisers_by_impressions(silver: DataFrame, k: int = 20
                                   ) -> DataFrame:
    """League table of non-NULL advertisers by accepted impressions.

    The limit comes first, so the unpartitioned ranking window numbers k rows
    however large k is.
    """
    per_advertiser = (silver.where(F.col(ADVERTISER).isNotNull())
                      .groupBy(ADVERTISER)
                      .agg(count_where(_event(rules.IMPRESSION))
                           .alias("impressions"),
                           count_where(_event(rules.CLICK)).alias("clicks")))
    order = [F.col("impressions").desc(), F.col(ADVERTISER).asc()]
    return (per_advertiser.orderBy(*order).limit(k)
            .withColumn("rank", F.row_number().over(Window.orderBy(*order))
                        .cast("int"))
            .select("rank", ADVERTISER, "impressions", "clicks",
                    ratio(F.col("clicks"), F.col("impressions")).alias("ctr")))
