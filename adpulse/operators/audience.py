"""User-level views of accepted events: reach, activity and audience overlap.

Distinct-user counts are done in two aggregation steps, first by
(advertiser, user) and then by advertiser, instead of COUNT(DISTINCT) next to
other aggregates: both steps use map-side partial aggregation and no Expand,
and an advertiser or user holding a large share of the rows is pre-aggregated
in every task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions import rules
from adpulse.functions.rules import count_where, ratio


def _event(name: str):
    return F.col("event_name") == F.lit(name)


def _user_flags(silver: DataFrame) -> DataFrame:
    """One row per (advertiser, user_id) with whether the user clicked and
    converted for that advertiser."""
    return silver.groupBy("advertiser", "user_id").agg(
        F.max(_event(rules.CLICK).cast("int")).alias("clicked"),
        F.max(_event(rules.CONVERSION).cast("int")).alias("converted"))


def distinct_users_per_advertiser(silver: DataFrame) -> DataFrame:
    flags = _user_flags(silver)
    known = F.col("user_id").isNotNull()
    return flags.groupBy("advertiser").agg(
        F.count("user_id").alias("users"),
        count_where(known & (F.col("clicked") == 1)).alias("clickers"),
        count_where(known & (F.col("converted") == 1)).alias("converters"))


def converting_clickers(silver: DataFrame) -> DataFrame:
    flags = _user_flags(silver.where(F.col("user_id").isNotNull()
                                     & F.col("advertiser").isNotNull()))
    clicked = F.col("clicked") == 1
    return (flags.groupBy("advertiser")
            .agg(count_where(clicked).alias("clickers"),
                 count_where(clicked & (F.col("converted") == 1))
                 .alias("converting_clickers"))
            .withColumn("share", ratio(F.col("converting_clickers"),
                                       F.col("clickers"))))


def user_event_profile(silver: DataFrame) -> DataFrame:
    per_pair = (silver.where(F.col("user_id").isNotNull())
                .groupBy("user_id", "advertiser")
                .agg(F.count(F.lit(1)).alias("events"),
                     count_where(_event(rules.IMPRESSION)).alias("impressions"),
                     count_where(_event(rules.CLICK)).alias("clicks"),
                     count_where(_event(rules.CONVERSION)).alias("conversions"),
                     F.min("cleaning_time").alias("first_seen"),
                     F.max("cleaning_time").alias("last_seen")))
    return per_pair.groupBy("user_id").agg(
        F.sum("events").alias("events"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversions"),
        F.count("advertiser").alias("advertisers"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"))


def top_users_by_events(silver: DataFrame, k: int = 100) -> DataFrame:
    """The k most active users; share is relative to all rows with a user.

    The total is a scalar subquery. The limit comes first, so the unpartitioned
    ranking window numbers k rows however large k is.
    """
    known = silver.where(F.col("user_id").isNotNull())
    total = known.select(F.count(F.lit(1))).scalar()
    per_pair = known.groupBy("user_id", "advertiser").agg(
        F.count(F.lit(1)).alias("events"))
    per_user = per_pair.groupBy("user_id").agg(
        F.sum("events").alias("events"),
        F.count("advertiser").alias("advertisers"))
    order = [F.col("events").desc(), F.col("user_id").asc()]
    return (per_user.orderBy(*order).limit(k)
            .withColumn("rank", F.row_number().over(Window.orderBy(*order))
                        .cast("int"))
            .select("rank", "user_id", "events", "advertisers",
                    (F.col("events") / total.cast("double")).alias("share")))


OVERLAP_SCHEMA = "advertiser_a string, advertiser_b string, shared bigint"
_MAX_INCIDENCE_CELLS = 1 << 24
_TILE = 1024


def _tile_overlaps(pdf: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Shared-user counts of advertiser pairs within one block of users.

    With M the block's user x advertiser incidence matrix, M.T @ M holds all
    pair counts. It is computed tile by tile, for ``_TILE`` advertisers against
    as many others, and each tile's pairs that share a user are passed on before
    the next is computed, so memory does not grow with the pairs of a block.
    """
    users, user_idx = np.unique(pdf["user_id"].to_numpy(), return_inverse=True)
    names = np.array(sorted(set(pdf["advertiser"])), dtype=object)
    position = {name: i for i, name in enumerate(names)}
    adv_idx = pdf["advertiser"].map(position).to_numpy()
    width = min(_TILE, max(1, _MAX_INCIDENCE_CELLS // max(1, len(users))))

    def incidence(start: int) -> np.ndarray:
        inside = (adv_idx >= start) & (adv_idx < start + width)
        cells = np.zeros((len(users), min(width, len(names) - start)),
                         dtype=np.float32)
        cells[user_idx[inside], adv_idx[inside] - start] = 1.0
        return cells

    for left in range(0, len(names), width):
        first = incidence(left)
        for right in range(left, len(names), width):
            if right == left:  # each pair once, and no advertiser with itself
                shared = np.triu(first.T @ first, k=1)
            else:
                shared = first.T @ incidence(right)
            a, b = np.nonzero(shared)
            if len(a):
                yield pd.DataFrame({
                    "advertiser_a": names[a + left],
                    "advertiser_b": names[b + right],
                    "shared": np.rint(shared[a, b]).astype(np.int64)})


def _block_overlaps(pdf: pd.DataFrame) -> pd.DataFrame:
    """All pairs of a block in one table, for blocks known to be small."""
    none = pd.DataFrame({"advertiser_a": [], "advertiser_b": [], "shared": []})
    return pd.concat([*_tile_overlaps(pdf)] or [none], ignore_index=True)


def _group_overlaps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    yield from _tile_overlaps(pd.concat(batches, ignore_index=True))


def advertiser_audience_overlap(silver: DataFrame, min_shared: int = 20,
                                users_per_block: int = 4096) -> DataFrame:
    """Advertiser pairs sharing at least ``min_shared`` distinct users.

    Users are hashed into blocks of about ``users_per_block`` users; each
    block computes its pair counts with matrix products and the partial
    counts are summed per pair. Work per block is bounded by the block's
    size, a user reaching every advertiser costs one matrix row, and no
    per-user list of advertiser pairs is ever materialised.

    Two exact prunings come first: an advertiser with fewer than
    ``min_shared`` users cannot be in a reported pair, and a user reaching
    fewer than two of the remaining advertisers adds to no pair.
    """
    audience = (silver.where(F.col("user_id").isNotNull()
                             & F.col("advertiser").isNotNull())
                .select("advertiser", "user_id").distinct())
    sizes = audience.groupBy("advertiser").agg(F.count(F.lit(1)).alias("users"))
    eligible = sizes.where(F.col("users") >= F.lit(min_shared)).select(
        "advertiser")
    kept = audience.join(eligible, "advertiser", "left_semi")
    reach = Window.partitionBy("user_id")
    kept = (kept.withColumn("_reach", F.count(F.lit(1)).over(reach))
            .where(F.col("_reach") >= 2).drop("_reach"))
    n_users = kept.select(F.approx_count_distinct("user_id")).scalar()
    blocks = F.greatest(F.lit(1), F.ceil(n_users / F.lit(users_per_block)))
    partial = (kept
               .withColumn("_block", F.pmod(F.xxhash64("user_id"), blocks))
               .groupBy("_block")
               .applyInPandas(_group_overlaps, OVERLAP_SCHEMA))
    pairs = (partial.groupBy("advertiser_a", "advertiser_b")
             .agg(F.sum("shared").alias("shared"))
             .where(F.col("shared") >= F.lit(min_shared)))
    size_a = sizes.select(F.col("advertiser").alias("advertiser_a"),
                          F.col("users").alias("users_a"))
    size_b = sizes.select(F.col("advertiser").alias("advertiser_b"),
                          F.col("users").alias("users_b"))
    return (pairs.join(size_a, "advertiser_a").join(size_b, "advertiser_b")
            .select("advertiser_a", "advertiser_b",
                    F.col("shared").cast("bigint").alias("shared"),
                    "users_a", "users_b",
                    (F.col("shared") / (F.col("users_a") + F.col("users_b")
                                        - F.col("shared"))).alias("jaccard")))
