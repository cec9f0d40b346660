"""Streaming stages: resume after a stop, replays, dedup across restarts and
stream results equal to the same computation in one batch."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from adpulse.operators import gold, ingest
from adpulse.plans import jobs
from adpulse.sources.warehouse import Warehouse
from adpulse.streaming import monitors
from records import message, record, records_frame

RUN_1 = dt.datetime(2026, 3, 5)
RUN_2 = dt.datetime(2026, 3, 6)
PAYLOAD_COLUMNS = ["id", "user_id", "event_name", "advertiser", "campaign",
                   "gender", "income", "page_url", "region", "country"]


def _msg(i: int) -> str:
    return message(str(1000 + i), "Click" if i % 3 else "Impression",
                   f"adv{i % 4}", f"{i % 5} 1", "Male", "100k+", f"/p{i}",
                   "R", "US")


def _rows(df):
    return sorted(tuple(r) for r in df.select(*PAYLOAD_COLUMNS).collect())


def test_stopped_ingest_resumes_without_gap_or_repeat(spark, scratch):
    first = [record(_msg(i), i, partition=i % 2) for i in range(20)]
    second = [record(_msg(i), i, partition=i % 2) for i in range(20, 35)]
    second.append(first[3])  # a copy of a record ingested before the stop
    landing = os.path.join(scratch, "landing")
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    records_frame(spark, first).write.mode("append").parquet(landing)
    jobs.ingest(wh, landing, RUN_1)
    ids_before = {r.id for r in wh.ingested_bronze().collect()}
    jobs.ingest(wh, landing, RUN_1)  # a rerun with nothing new adds nothing
    assert wh.ingested_bronze().count() == 20
    records_frame(spark, second).write.mode("append").parquet(landing)
    jobs.ingest(wh, landing, RUN_2)
    bronze = wh.ingested_bronze()
    assert bronze.count() == 35
    assert bronze.select("id").distinct().count() == 35
    times = {r.id: r.ingestion_time for r in bronze.collect()}
    assert all(times[i] == RUN_1 for i in ids_before)
    assert sum(t == RUN_2 for t in times.values()) == 15

    single = ingest.to_bronze(
        ingest.distinct_records(records_frame(spark, first + second)),
        F.lit(RUN_1))
    assert _rows(bronze) == _rows(single)


def test_backlog_batches_are_bounded_and_equal_one_run(spark, sf0001,
                                                       scratch):
    batched = jobs.clean_backlog_in_batches(
        spark, sf0001, batch_rows=40,
        warehouse_root=os.path.join(scratch, "a"))
    once = jobs.clean_bronze_to_silver(
        spark, sf0001, warehouse_root=os.path.join(scratch, "b"))
    columns = [c for c in once.columns if c != "cleaning_time"]
    assert sorted(map(tuple, batched.select(*columns).collect()), key=repr) \
        == sorted(map(tuple, once.select(*columns).collect()), key=repr)
    sizes = [r["count"] for r in
             batched.groupBy("cleaning_time").count().collect()]
    assert max(sizes) <= 40 and len(sizes) >= 2


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_stream_cleaning_equals_batch_cleaning(spark, tables_dir, scratch):
    sf0001 = tables_dir
    streamed = jobs.stream_clean_bronze(
        spark, sf0001, warehouse_root=os.path.join(scratch, "a"))
    once = jobs.clean_bronze_to_silver(
        spark, sf0001, warehouse_root=os.path.join(scratch, "b"))
    columns = [c for c in once.columns if c != "cleaning_time"]
    assert sorted(map(tuple, streamed.select(*columns).collect()), key=repr) \
        == sorted(map(tuple, once.select(*columns).collect()), key=repr)


def test_stream_gold_equals_batch_gold(spark, tables_dir, scratch):
    sf0001 = tables_dir
    streamed = jobs.stream_gold_hourly(spark, sf0001, warehouse_root=scratch)
    silver = spark.read.parquet(f"{sf0001}/silver_events.parquet")
    batch = gold.gold_snapshot(silver, F.lit(None))
    columns = [c for c in batch.columns if c != "agg_time"]
    key = repr
    assert sorted(map(tuple, streamed.select(*columns).collect()), key=key) \
        == sorted(map(tuple, batch.select(*columns).collect()), key=key)


def test_window_counts_equal_one_batch(spark, tables_dir, scratch):
    sf0001 = tables_dir
    streamed = jobs.stream_event_counts_by_window(spark, sf0001,
                                                  warehouse_root=scratch)
    records = spark.read.parquet(f"{sf0001}/ad_messages.parquet")
    batch = monitors.event_counts_by_window(records)
    assert sorted(map(tuple, streamed.collect()), key=repr) == \
        sorted(map(tuple, batch.collect()), key=repr)


def test_window_counts_follow_records_that_arrive_later(spark, scratch):
    landing = os.path.join(scratch, "ad_messages.parquet")
    warehouse = os.path.join(scratch, "wh")
    for start in (0, 20, 40):
        records_frame(spark, [record(_msg(i), i) for i in
                              range(start, start + 20)]
                      ).write.mode("append").parquet(landing)
        streamed = jobs.stream_event_counts_by_window(spark, scratch,
                                                      warehouse)
        batch = monitors.event_counts_by_window(spark.read.parquet(landing))
        assert sorted(map(tuple, streamed.collect()), key=repr) == \
            sorted(map(tuple, batch.collect()), key=repr)


def test_dedup_copy_holds_each_record_once(spark, tables_dir, scratch):
    sf0001 = tables_dir
    out = jobs.stream_dedup_records(spark, sf0001, warehouse_root=scratch)
    keys = out.select("topic", "partition", "offset")
    assert keys.count() == keys.distinct().count()
    records = spark.read.parquet(f"{sf0001}/ad_messages.parquet")
    assert keys.count() == records.select("topic", "partition",
                                          "offset").distinct().count()


def test_reject_rate_and_running_totals_equal_one_batch(spark, tables_dir,
                                                        scratch):
    sf0001 = tables_dir
    rates = jobs.stream_reject_rate_by_hour(
        spark, sf0001, warehouse_root=os.path.join(scratch, "a"))
    bronze = spark.read.parquet(f"{sf0001}/bronze_events.parquet")
    batch = monitors.reject_counts_by_hour(bronze)
    got = {(r.hour, r.advertiser): (r.rows, r.rejected) for r in
           rates.collect()}
    assert got == {(r.hour, r.advertiser): (r.rows, r.rejected)
                   for r in batch.collect()}
    totals = jobs.stream_running_advertiser_totals(
        spark, sf0001, warehouse_root=os.path.join(scratch, "b"))
    records = spark.read.parquet(f"{sf0001}/ad_messages.parquet")
    want = monitors.running_advertiser_totals(records)
    assert sorted(map(tuple, totals.collect()), key=repr) == \
        sorted(map(tuple, want.collect()), key=repr)


def _routed_once(wh, pending):
    routed = [r.id for r in wh.routed().select("id").collect()]
    assert len(routed) == len(set(routed))
    assert set(routed) == pending


def _pending_ids(wh):
    """Rows that wait for cleaning and sit in neither silver nor rejects."""
    from adpulse.operators import cleaning
    return {r.id for r in cleaning.not_yet_routed(
        cleaning.pending(wh.raw_bronze()), wh.routed_ids()).collect()}


def test_backlog_drain_stopped_after_one_batch_resumes(spark, sf0001,
                                                       scratch):
    from adpulse.streaming import pipeline
    wh = jobs.open_warehouse(spark, "backlog", sf0001, scratch)
    pending = _pending_ids(wh)
    jobs.stage_backlog(wh, 50)
    run_to_end = pipeline.run_to_end

    def stop_after_one(query):
        deadline = time.time() + 120
        while not any(p["numInputRows"] > 0 for p in query.recentProgress) \
                and query.isActive and time.time() < deadline:
            time.sleep(0.05)
        query.stop()

    pipeline.run_to_end = stop_after_one
    try:
        jobs.drain_backlog(wh)
    finally:
        pipeline.run_to_end = run_to_end
    assert wh.routed().count() > 0
    jobs.clean_backlog_in_batches(spark, sf0001, 70, scratch)
    _routed_once(wh, pending)


@pytest.mark.parametrize("order", [["clean", 200, 70], [200, "clean", 70]])
def test_mixed_cleaning_jobs_route_every_row_once(spark, sf0001, scratch,
                                                  order):
    wh = jobs.open_warehouse(spark, "mixed", sf0001, scratch)
    pending = _pending_ids(wh)
    for turn, job in enumerate(order):
        if turn == 1:  # new rows arrive between the first two jobs
            jobs.ingest(wh, f"{sf0001}/ad_messages.parquet")
            pending |= _pending_ids(wh)
        if job == "clean":
            jobs.clean(wh)
        else:
            jobs.clean_backlog_in_batches(spark, sf0001, job, scratch)
    jobs.clean(wh)
    _routed_once(wh, pending)


def test_streams_restart_after_their_sources_gain_rows(spark, sf0001,
                                                       scratch):
    from adpulse.streaming import pipeline
    wh = jobs.open_warehouse(spark, "restart", sf0001, scratch)

    def publish():
        pipeline.run_to_end(pipeline.start_gold(
            wh, pipeline.silver_stream(wh), {"availableNow": True}))

    publish()
    jobs.clean(wh)
    publish()
    jobs.ingest(wh, f"{sf0001}/ad_messages.parquet")
    jobs.clean(wh)
    assert not _pending_ids(wh)


def test_files_with_an_old_modification_time_are_read(spark, scratch):
    from records import record, records_frame
    folder = os.path.join(scratch, "topic")
    wh = jobs.open_warehouse(spark, "old", None, os.path.join(scratch, "wh"))
    for turn in range(2):
        records_frame(spark, [record("x", turn * 10 + i) for i in range(5)]
                      ).coalesce(1).write.mode("append").parquet(folder)
        if turn:
            month_ago = time.time() - 30 * 86400
            newest = max((os.path.join(folder, f) for f in os.listdir(folder)
                          if f.endswith(".parquet")), key=os.path.getmtime)
            os.utime(newest, (month_ago, month_ago))
        jobs.ingest(wh, folder)
    assert wh.ingested_bronze().count() == 10


def test_watermarked_windows_are_final_counts(spark, sf0001, scratch):
    streamed = jobs.stream_windowed_counts_watermark(spark, sf0001,
                                                     warehouse_root=scratch)
    records = spark.read.parquet(f"{sf0001}/ad_messages.parquet")
    batch = {(r.window_start, r.advertiser): tuple(r)[2:] for r in
             monitors.event_counts_by_window(records).collect()}
    newest = records.agg(F.max("timestamp")).first()[0]
    watermark = newest - dt.timedelta(hours=1)
    got = {}
    for r in streamed.collect():
        key = (r.window_start, r.advertiser)
        assert key not in got  # each window is emitted once
        got[key] = (r.records, r.impressions, r.clicks, r.conversions)
        assert r.window_end <= watermark
    for key, counts in got.items():
        assert counts == batch[key]
    missing = set(batch) - set(got)
    assert all(start + dt.timedelta(minutes=10) > watermark
               for start, _ in missing)
