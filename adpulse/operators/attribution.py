"""Credit for conversions, shared among all campaigns a user met.

A user's impressions and clicks of one advertiser up to a conversion form a
path over campaigns. All paths together give the chance of each next step, and
a campaign's worth is the share of conversions that would be lost if every
step into it ended the path.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions import rules
from adpulse.operators import ordered
from adpulse.operators.ingest import RECORD_KEY
from adpulse.operators.journeys import accepted_records
from adpulse.session import materialize

EFFECTS = ("advertiser string, campaign int, touches bigint, "
           "removal_effect double, credit double")


def path_steps(records: DataFrame, rows_per_slice: int =
               ordered.DEFAULT_ROWS_PER_SLICE) -> DataFrame:
    """How often paths step ``source -> target``, per advertiser.

    A NULL ``source`` is the start of a path, a NULL ``target`` a conversion.
    Touches that no step leaves ended their path without one.
    """
    converted = F.col("event_name") == rules.CONVERSION
    touched = (F.col("event_name").isin(rules.IMPRESSION, rules.CLICK)
               & F.col("campaign").isNotNull())
    events = materialize(accepted_records(
        records, (converted | touched) & F.col("user_id").isNotNull()
        & F.col("advertiser").isNotNull(), "user_id", "advertiser",
        F.when(~converted, F.col("campaign")).alias("target")))
    before = ordered.prior_aggregates(
        events.withColumn("_own", F.struct("timestamp", *RECORD_KEY,
                                           "target")),
        ["user_id", "advertiser"], "_at", max_of={"_last": "_own"},
        then_by=RECORD_KEY, rows_per_slice=rows_per_slice)
    return (before.groupBy("advertiser",
                           F.col("_last.target").alias("source"), "target")
            .agg(F.count(F.lit(1)).alias("steps"))
            .where("source is not null or target is not null"))


def removal_effects(steps: pd.DataFrame) -> pd.DataFrame:
    """Effects and credit of one advertiser's campaigns from its steps.

    With ``N = (I - Q)^-1`` over the campaigns, a path from campaign ``i``
    converts with probability ``x_i = (N r)_i`` and passes through ``k`` with
    probability ``(s N)_k / N_kk``. Conversions lost without ``k`` are those
    whose path passes through it.
    """
    campaigns = np.sort(steps["target"].dropna().unique())
    n = len(campaigns)
    # One more row for the start, one more column for conversions.
    source, target = (
        np.where(c.isna(), n, np.searchsorted(campaigns, c.fillna(0)))
        for c in (steps["source"], steps["target"]))
    count = np.zeros((n + 1, n + 1))
    count[source, target] = steps["steps"]
    touches = count[:, :n].sum(0)
    conversions = count[:n, n].sum()
    effect, credit = np.full(n, np.nan), np.zeros(n)
    if conversions:
        visits = np.linalg.inv(np.eye(n) - count[:n, :n] / touches[:, None])
        converts = visits @ (count[:n, n] / touches)
        start = count[n, :n] / count[n, :n].sum()
        passes = start @ visits / np.diag(visits)
        effect = passes * converts / (start @ converts)
        credit = conversions * effect / effect.sum()
    return pd.DataFrame({
        "advertiser": steps["advertiser"].iloc[0],
        "campaign": campaigns.astype("int32"),
        "touches": touches.astype("int64"),
        "removal_effect": pd.Series(effect, dtype=object).where(
            ~np.isnan(effect), None),
        "credit": credit})


def campaign_removal_effect(records: DataFrame, rows_per_slice: int =
                            ordered.DEFAULT_ROWS_PER_SLICE) -> DataFrame:
    """Touches, removal effect and credit per advertiser and campaign.

    Without any converted path the effect is NULL and the credit 0. Users are
    followed in time slices; what one task solves has a row and a column for
    each campaign of one advertiser.
    """
    steps = path_steps(records, rows_per_slice)
    # A stated number keeps adaptive execution from merging the few bytes of
    # all advertisers into one task; solving them is the longer part.
    tasks = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return steps.repartition(tasks, "advertiser").groupBy(
        "advertiser").applyInPandas(removal_effects, EFFECTS)
