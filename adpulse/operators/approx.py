"""Approximate analytics: sketches and samples that stay cheap on very large
tables. Each function states the error it guarantees."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions import rules
from adpulse.functions.rules import count_where, ratio


def approx_distinct_users(silver: DataFrame, log2_registers: int = 14
                          ) -> DataFrame:
    """HyperLogLog estimate of distinct non-NULL users per advertiser.

    With ``2**14`` registers the relative standard error is below 1%. The
    sketch lists the users of small sets one by one, so those are counted
    exactly. It is merged across tasks, so memory per advertiser is fixed
    whatever its size.
    """
    return silver.groupBy("advertiser").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(
            "user_id", log2_registers)), F.lit(0)).cast("double")
        .alias("users_estimate"))


def approx_top_pages(silver: DataFrame, support: float = 0.001,
                     error: float = 0.0001) -> DataFrame:
    """Pages with at least ``support`` of the non-NULL page rows, one pass.

    A frequent-items sketch (``approx_top_k``) runs next to the row count in
    the same aggregation, so memory is bounded by the sketch size, not the
    number of pages. The sketch tracks enough items that its count error is
    at most error / 2 of the rows; reporting pages whose estimate reaches
    (support - error / 2) of the rows then includes every page at or above
    ``support``, excludes every page below ``support - error``, and each
    estimate is within ``error`` of the true count.
    """
    if not 0 < error < support <= 1:
        raise ValueError("need 0 < error < support <= 1")
    # The sketch's error is about 3.5 / tracked items of the rows.
    tracked = 1 << max(10, math.ceil(math.log2(3.5 / (error / 2))))
    k = math.ceil(2.0 / support)
    pages = silver.where(F.col("page_url").isNotNull())
    summary = pages.agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k(page_url, {k}, {tracked})").alias("_top"))
    threshold = (F.lit(support) - F.lit(error) / 2) * F.col("_n")
    return (summary.select("_n", F.explode("_top").alias("_item"))
            .select(F.col("_item.item").alias("page_url"),
                    F.col("_item.count").cast("double")
                    .alias("events_estimate"), "_n")
            .where(F.col("events_estimate") >= threshold)
            .drop("_n"))


def approx_user_activity_quantiles(silver: DataFrame,
                                   accuracy: int = 10_000) -> DataFrame:
    """Quantiles of events per user for each advertiser.

    Rows are first counted per (advertiser, user); ``percentile_approx``
    then returns observed values whose rank error is at most 1/accuracy of
    the users.
    """
    per_user = (silver.where(F.col("user_id").isNotNull()
                             & F.col("advertiser").isNotNull())
                .groupBy("advertiser", "user_id")
                .agg(F.count(F.lit(1)).alias("events")))
    q = F.percentile_approx("events", [0.5, 0.9, 0.99], accuracy)
    return (per_user.groupBy("advertiser")
            .agg(F.count(F.lit(1)).alias("users"), q.alias("_q"))
            .select("advertiser", "users",
                    F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"),
                    F.col("_q")[2].cast("bigint").alias("p99")))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int,
                     key: str = "id") -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of the row's key and the seed, so the same seed gives
    the same sample whatever the partitioning, task retries or file order.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    bits = 53
    draw = (F.xxhash64(F.col(key), F.lit(seed))
            .bitwiseAND(F.lit((1 << bits) - 1)) / F.lit(float(1 << bits)))
    return df.where(draw < F.lit(fraction))


def sampled_funnel_estimate(silver: DataFrame, fraction: float = 0.2,
                            seed: int = 17) -> DataFrame:
    """Impressions, clicks and click-through per advertiser from a sample."""
    sample = bernoulli_sample(silver.where(F.col("advertiser").isNotNull()),
                              fraction, seed)
    event = F.col("event_name")
    return (sample.groupBy("advertiser")
            .agg(count_where(event == F.lit(rules.IMPRESSION)).alias("_imp"),
                 count_where(event == F.lit(rules.CLICK)).alias("_clk"))
            .select("advertiser",
                    (F.col("_imp") / F.lit(fraction)).alias("impressions_estimate"),
                    (F.col("_clk") / F.lit(fraction)).alias("clicks_estimate"),
                    ratio(F.col("_clk"), F.col("_imp")).alias("ctr_estimate")))
