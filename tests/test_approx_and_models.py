"""Error bounds of the approximate reports and the quality bars of the
models, checked against exact answers on the test tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from adpulse.operators import approx, audience, kpis, models
from adpulse.sources.schemas import SILVER
from records import T0


def _silver(spark, folder):
    return spark.read.parquet(f"{folder}/silver_events.parquet")


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_distinct_user_estimates_within_five_percent(spark, data_root, size):
    silver = _silver(spark, f"{data_root}/{size}")
    exact = {r.advertiser: r.users for r in
             audience.distinct_users_per_advertiser(silver).collect()}
    for r in approx.approx_distinct_users(silver).collect():
        assert abs(r.users_estimate - exact[r.advertiser]) <= \
            0.05 * exact[r.advertiser]


def test_small_audiences_are_estimated_within_five_percent(spark):
    silver = spark.range(4000).select(
        F.col("id").cast("string").alias("advertiser"),
        F.explode(F.sequence(F.col("id") * 100,
                             F.col("id") * 100 + F.col("id") % 39 + 1))
        .alias("user_id"))
    got = approx.approx_distinct_users(silver).collect()
    assert len(got) == 4000
    for r in got:
        users = int(r.advertiser) % 39 + 2
        assert abs(r.users_estimate - users) <= 0.05 * users


def test_top_pages_meet_the_support_bounds(spark):
    pages = ([f"/hot{i}" for i in range(5) for _ in range(300 + i)]
             + [f"/tail{i}" for i in range(4000)] + ["/edge"] * 7)
    rows = [(i, 1, "Click", "A", 1, "Male", "x", p, "L", T0, False)
            for i, p in enumerate(pages)]
    silver = spark.createDataFrame(rows, SILVER)
    n = len(pages)
    support, error = 0.01, 0.005
    got = {r.page_url: r.events_estimate for r in
           approx.approx_top_pages(silver, support, error).collect()}
    truth = {}
    for p in pages:
        truth[p] = truth.get(p, 0) + 1
    for page, count in truth.items():
        if count >= support * n:
            assert page in got
        if count < (support - error) * n:
            assert page not in got
    for page, estimate in got.items():
        assert abs(estimate - truth[page]) <= error * n


def test_activity_quantiles_within_rank_error(spark, sf001):
    silver = _silver(spark, sf001)
    per_user = (silver.where(F.col("user_id").isNotNull()
                             & F.col("advertiser").isNotNull())
                .groupBy("advertiser", "user_id").count())
    values = {}
    for r in per_user.collect():
        values.setdefault(r.advertiser, []).append(r["count"])
    for r in approx.approx_user_activity_quantiles(silver).collect():
        vals = values[r.advertiser]
        n = len(vals)
        assert r.users == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert v in vals
            assert sum(x < v for x in vals) <= (q + 0.01) * n
            assert sum(x <= v for x in vals) >= (q - 0.01) * n


def test_sample_is_reproducible_and_unbiased_enough(spark, sf001):
    silver = _silver(spark, sf001)
    a = approx.sampled_funnel_estimate(silver, 0.5, seed=3).collect()
    b = approx.sampled_funnel_estimate(silver.repartition(5), 0.5,
                                       seed=3).collect()
    key = lambda r: r.advertiser
    assert sorted(a, key=key) == sorted(b, key=key)
    total = sum(r.impressions_estimate for r in a)
    exact = sum(r.impressions for r in kpis.funnel_rates(silver).collect()
                if r.advertiser is not None)
    assert abs(total - exact) <= 0.1 * exact


def test_kmeans_result_is_a_fixed_point(spark, sf001):
    silver = _silver(spark, sf001)
    clusters = models.advertiser_kpi_clusters(silver, k=5).collect()
    snapshot = {r.advertiser: [getattr(r, c) for c in models.KPI_FEATURES]
                for r in models.gold.gold_snapshot(
                    silver, F.current_timestamp()).collect()
                if r.advertiser is not None}
    members = {}
    for r in clusters:
        members.setdefault(r.cluster, []).append(snapshot[r.advertiser])
    distinct = {tuple(p) for p in snapshot.values() if None not in p}
    assert sorted(members) == list(range(min(5, len(distinct))))
    centroids = {c: [sum(col) / len(col) for col in zip(*pts)]
                 for c, pts in members.items()}
    for r in clusters:
        point = snapshot[r.advertiser]
        dist = {c: math.dist(point, centre) for c, centre in centroids.items()}
        assert abs(dist[r.cluster] - r.distance) < 1e-9
        assert dist[r.cluster] <= min(dist.values()) + 1e-9


def test_kmeans_fills_every_cluster_whatever_the_scale(spark):
    clicks = {"A": 1, "B": 10, "C": 100, "D": 1000, "E": 5000}
    events = [(a, e) for a, n in clicks.items() for e in
              ["Impression", "Downstream Conversion"] + ["Click"] * n]
    rows = [(i, 1, e, a, 1, "Male", "100k+", "/p", "L", T0, False)
            for i, (a, e) in enumerate(events)]
    found = models.advertiser_kpi_clusters(
        spark.createDataFrame(rows, SILVER), k=5).collect()
    assert sorted(r.cluster for r in found) == [0, 1, 2, 3, 4]


def test_click_model_beats_a_constant(spark, sf001, scratch):
    silver = _silver(spark, sf001)
    scored = models.click_propensity(silver, model_path=scratch + "/model")
    rows = scored.collect()
    train = models.click_training_rows(silver).where(F.col("id") % 5 != 0)
    base = train.agg(F.avg("label")).first()[0]
    eps = 1e-12

    def logloss(p, y):
        p = min(max(p, eps), 1 - eps)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model_loss = sum(logloss(r.p_click, r.label) for r in rows) / len(rows)
    const_loss = sum(logloss(base, r.label) for r in rows) / len(rows)
    assert model_loss < const_loss
    assert all(0.0 <= r.p_click <= 1.0 for r in rows)
    reloaded = models.PipelineModel.load(scratch + "/model")
    again = models.score_clicks(reloaded, models.click_training_rows(silver)
                                .where(F.col("id") % 5 == 0)).collect()
    assert sorted((r.id, round(r.p_click, 12)) for r in again) == sorted(
        (r.id, round(r.p_click, 12)) for r in rows)


def test_top_pages_bounds_on_the_silver_table(spark, sf001):
    silver = _silver(spark, sf001)
    pages = silver.where(F.col("page_url").isNotNull())
    n = pages.count()
    truth = {r.page_url: r["count"] for r in
             pages.groupBy("page_url").count().collect()}
    support, error = 0.001, 0.0001
    got = {r.page_url: r.events_estimate for r in
           approx.approx_top_pages(silver, support, error).collect()}
    assert got
    for page, count in truth.items():
        if count >= support * n:
            assert page in got
        if count < (support - error) * n:
            assert page not in got
    for page, estimate in got.items():
        assert abs(estimate - truth[page]) <= error * n
