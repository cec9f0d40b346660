"""Routing rule, locations, KPI edge cases and the laws of the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adpulse.operators import cleaning, gold, kpis
from adpulse.sources.schemas import SILVER
from records import T0, bronze_row, bronze_frame

RUN = dt.datetime(2026, 3, 9)


def _routed(spark, rows):
    return {r.id: r for r in cleaning.route_rows(
        cleaning.pending(bronze_frame(spark, rows)), F.lit(RUN)).collect()}


def test_rule_is_exact_and_case_sensitive(spark):
    out = _routed(spark, [
        bronze_row(1),
        bronze_row(2, gender="unknown"),
        bronze_row(3, income="unknown"),
        bronze_row(4, region="undefined"),
        bronze_row(5, gender="Unknown"),
        bronze_row(6, income="unknown "),
        bronze_row(7, gender=None, region=None, income=None),
    ])
    assert out[1].route == "silver_events" and out[1].location == "Florida - US"
    assert out[2].route == "silver_rejects" and out[2].location == "Florida-US"
    assert out[3].route == "silver_rejects"
    assert out[4].route == "silver_rejects" and out[4].location == "undefined-US"
    assert out[5].route == "silver_events"
    assert out[6].route == "silver_events"
    assert out[7].route == "silver_events" and out[7].location is None


def test_only_false_flags_are_pending(spark):
    out = _routed(spark, [bronze_row(1, processed=False),
                          bronze_row(2, processed=True),
                          bronze_row(3, processed=None)])
    assert set(out) == {1}
    assert out[1].processed is False and out[1].cleaning_time == RUN


def _silver(spark, rows):
    """rows: (id, advertiser, event_name, gender, income, location, campaign)"""
    full = [(i, 1, e, a, c, g, inc, "/p", loc, T0, False)
            for i, a, e, g, inc, loc, c in rows]
    return spark.createDataFrame(full, SILVER)


def test_zero_denominators_null_only_that_rate(spark):
    silver = _silver(spark, [(1, "A", "Impression", "Male", "100k+", "L", 1),
                             (2, "A", "Downstream Conversion", "Male",
                              "100k+", "L", 1)])
    row = gold.gold_snapshot(silver, F.lit(RUN)).first()
    assert row.ctr == 0.0 and row.conversion_rate == 1.0
    assert row.conversion_click_rate is None
    assert row.male_female_rate is None


def test_income_shares_corrected_and_legacy(spark):
    bands = (["25k and below"] * 1 + ["25k - 50k"] * 3 + ["50k - 75k"] * 2
             + ["75k - 99k"] * 2 + ["100k+"] * 2 + ["unknown", None])
    silver = _silver(spark, [(i, "A", "Impression", "Male", b, "L", 1)
                             for i, b in enumerate(bands)])
    assert kpis.income_shares(silver).first().income_25k_50k_rate == 0.3
    legacy = kpis.income_shares(silver, legacy=True).first()
    assert legacy.income_25k_50k_rate == 0.375
    assert legacy.income_25k_below_rate == 0.1
    snap = gold.gold_snapshot(silver, F.lit(RUN)).first()
    total = sum(getattr(snap, c) for c in kpis.INCOME_RATE_COLUMNS)
    assert abs(total - 1.0) < 1e-12


def test_ties_go_to_the_smallest_value(spark):
    silver = _silver(spark, [
        (1, "A", "Click", "Male", "100k+", "b - US", 10),
        (2, "A", "Click", "Male", "100k+", "a - US", 2),
        (3, "A", "Click", "Male", "100k+", None, None),
        (4, "A", "Click", "Male", "100k+", None, None)])
    snap = gold.gold_snapshot(silver, F.lit(RUN)).first()
    assert snap.campaign_most_engaged == "2"
    assert snap.city_most_engaged == "a - US"
    top = kpis.top_campaign(silver).first()
    assert (top.campaign, top.campaign_most_engaged, top.events) == (2, "2", 1)


def test_null_advertiser_keeps_only_funnel_rates(spark):
    silver = _silver(spark, [(1, None, "Impression", "Male", "100k+", "L", 1),
                             (2, None, "Click", "Female", "100k+", "L", 1)])
    snap = gold.gold_snapshot(silver, F.lit(RUN)).first().asDict()
    assert snap["ctr"] == 1.0 and snap["agg_time"] == RUN
    for column in ["male_female_rate", "income_100k_above_rate",
                   "city_most_engaged", "campaign_most_engaged"]:
        assert snap[column] is None


def test_counts_partition_every_row(spark, sf001):
    silver = spark.read.parquet(f"{sf001}/silver_events.parquet")
    counts = kpis.event_type_counts(silver).join(
        silver.groupBy("advertiser").count(), "advertiser")
    bad = counts.where(F.col("clicks") + F.col("impressions")
                       + F.col("conversions") + F.col("other_events")
                       != F.col("count"))
    assert bad.count() == 0


def test_routes_partition_pending_ids_and_rerun_adds_nothing(spark, sf001,
                                                              scratch):
    from adpulse.plans import jobs
    routed = jobs.clean_bronze_to_silver(spark, sf001, RUN,
                                         warehouse_root=scratch)
    bronze = spark.read.parquet(f"{sf001}/bronze_events.parquet")
    routed_before = spark.read.parquet(f"{sf001}/silver_events.parquet"
                                       ).select("id").union(
        spark.read.parquet(f"{sf001}/silver_rejects.parquet").select("id"))
    expected = (bronze.where(F.col("processed") == F.lit(False))
                .join(routed_before, "id", "left_anti").select("id"))
    assert routed.select("id").distinct().count() == routed.count()
    assert sorted(r.id for r in routed.select("id").collect()) == sorted(
        r.id for r in expected.collect())
    count = routed.count()
    again = jobs.clean_bronze_to_silver(spark, sf001, RUN,
                                        warehouse_root=scratch)
    assert again.count() == count
    after = jobs.bronze_after_cleaning(spark, sf001, RUN,
                                       warehouse_root=scratch)
    assert after.where(F.col("processed") == F.lit(False)).count() == 0
    assert after.count() == bronze.count()


def test_gold_after_cleaning_is_stable_and_published_whole(spark, sf001,
                                                           scratch):
    from adpulse.plans import jobs
    first = jobs.gold_after_cleaning(spark, sf001, RUN,
                                     warehouse_root=scratch).collect()
    second = jobs.gold_after_cleaning(spark, sf001, RUN,
                                      warehouse_root=scratch).collect()
    key = lambda r: repr(r.advertiser)
    assert sorted(first, key=key) == sorted(second, key=key)


def test_end_to_end_equals_gold_over_its_own_silver(spark, sf0001, scratch):
    from adpulse.plans import jobs
    from adpulse.sources.warehouse import Warehouse
    result = jobs.end_to_end_refresh(spark, sf0001, RUN,
                                     warehouse_root=scratch)
    wh = Warehouse(spark, scratch)
    direct = gold.gold_snapshot(wh.silver(), F.lit(RUN))
    key = lambda r: repr(r.advertiser)
    assert sorted(result.collect(), key=key) == sorted(direct.collect(),
                                                       key=key)
    assert wh.ingested_bronze().select("id").distinct().count() == \
        spark.read.parquet(f"{sf0001}/ad_messages.parquet").select(
            "topic", "partition", "offset").distinct().count()


def test_failed_rebuild_keeps_the_previous_snapshot(spark, sf0001, scratch):
    import pytest
    from adpulse.sources.warehouse import Warehouse
    wh = Warehouse(spark, scratch, sf0001)
    silver = spark.read.parquet(f"{sf0001}/silver_events.parquet")
    good = gold.gold_snapshot(silver, F.lit(RUN))
    wh.publish_gold(good)
    before = sorted(map(tuple, wh.gold().collect()), key=repr)
    broken = good.withColumn(
        "ctr", F.when(F.col("advertiser").isNotNull(),
                      F.raise_error(F.lit("rebuild failed"))))
    with pytest.raises(Exception):
        wh.publish_gold(broken)
    assert sorted(map(tuple, wh.gold().collect()), key=repr) == before
