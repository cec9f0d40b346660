"""Funnel breakdowns of accepted events below the advertiser level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions import rules
from adpulse.functions.rules import count_where, ratio
from adpulse.operators.kpis import funnel_aggregates

# Grouping id -> level name for (advertiser, gender, income) grouping sets;
# a bit is set for each column left out of the grouping.
_ROLLUP_LEVELS = {3: "advertiser", 1: "gender", 2: "income",
                  0: "gender_income"}


def campaign_funnel(silver: DataFrame) -> DataFrame:
    return (silver.groupBy("advertiser", "campaign").agg(*funnel_aggregates())
            .select("advertiser", "campaign", "impressions", "clicks",
                    "conversions",
                    ratio(F.col("clicks"), F.col("impressions")).alias("ctr"),
                    ratio(F.col("conversions"), F.col("impressions"))
                    .alias("conversion_rate")))


def location_funnel(silver: DataFrame) -> DataFrame:
    return (silver.groupBy("advertiser", "location").agg(*funnel_aggregates())
            .select("advertiser", "location", "impressions", "clicks",
                    "conversions",
                    ratio(F.col("clicks"), F.col("impressions")).alias("ctr")))


def audience_funnel_rollup(silver: DataFrame) -> DataFrame:
    """Click-through by advertiser, by gender, by income and by both, with
    subtotals. Rows are counted once at the finest level (advertiser,
    gender, income), a small table, and the four grouping levels are rolled
    up from those counts with grouping sets; the grouping id tells a NULL
    gender group apart from a subtotal."""
    event = F.col("event_name")
    finest = (silver.groupBy("advertiser", "gender", "income")
              .agg(count_where(event == F.lit(rules.IMPRESSION))
                   .alias("impressions"),
                   count_where(event == F.lit(rules.CLICK)).alias("clicks")))
    sets = (finest.groupingSets([["advertiser"], ["advertiser", "gender"],
                                 ["advertiser", "income"],
                                 ["advertiser", "gender", "income"]],
                                "advertiser", "gender", "income")
            .agg(F.sum("impressions").cast("bigint").alias("impressions"),
                 F.sum("clicks").cast("bigint").alias("clicks"),
                 F.grouping_id().alias("_level")))
    name = F.lit(None).cast("string")
    for gid, label in _ROLLUP_LEVELS.items():
        name = F.when(F.col("_level") == F.lit(gid), F.lit(label)
                      ).otherwise(name)
    return sets.select(name.alias("level"), "advertiser", "gender", "income",
                       "impressions", "clicks",
                       ratio(F.col("clicks"), F.col("impressions"))
                       .alias("ctr"))
