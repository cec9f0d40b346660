"""Repairs that change several tables at once: what they keep, what a stop half
way leaves behind, and what a second run does."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adpulse.plans import maintenance
from adpulse.sources import tables
from adpulse.sources.schemas import BRONZE, SILVER, TOPIC_RECORD
from adpulse.sources.table_set import Change
from records import bronze_frame, bronze_row, message, record

TABLES = ["ad_messages", "bronze_events", "silver_events", "silver_rejects"]


def _rows(frame):
    return Counter(tuple(tuple(v) if isinstance(v, bytearray) else v
                         for v in row) for row in frame.collect())


def _stop(self):
    raise InterruptedError("stopped before the commit")


@pytest.fixture()
def stopped(monkeypatch):
    """Runs a job that stops just before its commit."""
    def run(job, *args, **options):
        with monkeypatch.context() as patch:
            patch.setattr(Change, "commit", _stop)
            with pytest.raises(InterruptedError):
                job(*args, **options)
    return run


def test_rebuild_switches_all_tables_or_none(spark, sf0001, scratch, stopped):
    tables_ = maintenance.open_tables(spark, sf0001, scratch)
    before = {t: tables_.read(t).count() for t in TABLES}
    stopped(maintenance.rebuild_after_replay, spark, sf0001,
            warehouse_root=scratch)
    assert {t: tables_.read(t).count() for t in TABLES} == before
    assert tables_.read("gold").count() == 0

    first = maintenance.rebuild_after_replay(spark, sf0001,
                                             warehouse_root=scratch)
    first = _rows(first)
    bronze = tables_.read("bronze_events")
    assert 0 < bronze.count() < before["bronze_events"]
    assert bronze.where("not processed or processed is null").count() == 0
    assert _rows(tables_.read("gold")) == first
    ids = _rows(bronze.select("id"))
    assert ids == _rows(tables_.read("silver_events").select("id")) \
        + _rows(tables_.read("silver_rejects").select("id"))
    # Every payload keeps its first row.
    landed = tables.bronze(spark, sf0001)
    payload = [c for c in landed.columns
               if c not in ("id", "ingestion_time", "processed")]
    firsts = landed.groupBy(*payload).agg(F.min("id").alias("id"))
    assert firsts.join(bronze, "id", "left_anti").count() == 0

    again = maintenance.rebuild_after_replay(spark, sf0001,
                                             warehouse_root=scratch)
    assert _rows(again) == first
    assert _rows(tables_.read("bronze_events").select("id")) == ids


def _save(spark, folder, bronze, silver=(), rejects=(), messages=()):
    for name, rows, schema in (("silver_events", silver, SILVER),
                               ("silver_rejects", rejects, SILVER),
                               ("ad_messages", messages, TOPIC_RECORD)):
        spark.createDataFrame(list(rows), schema).write.parquet(
            tables.table_path(folder, name))
    bronze_frame(spark, bronze).write.parquet(
        tables.table_path(folder, "bronze_events"))
    return folder


def _routed(id_, gender="Male", income="100k+", user_id=1):
    return (id_, user_id, "Click", "Acme", 1, gender, income, "/p", "x", None,
            False)


def test_recovered_events_are_in_one_table(spark, scratch, stopped):
    folder = _save(
        spark, os.path.join(scratch, "in"),
        [bronze_row(i, region="undefined" if i == 13 else "Ohio")
         for i in range(1, 17)],
        silver=[_routed(1, "Male"), _routed(2, "Female"), _routed(3, "male"),
                _routed(4, "Male", "25k - 50k", 2), _routed(16, None)],
        rejects=[_routed(10, "unknown"),                 # tie: Female
                 _routed(11, "unknown", "unknown", 2),
                 _routed(12, "unknown", user_id=None),   # no known user
                 _routed(13, "unknown"),                 # region stays unknown
                 _routed(14, "unknown", user_id=9),      # user never accepted
                 _routed(16, "unknown"), _routed(99, "unknown")])
    root = os.path.join(scratch, "out")
    tables_ = maintenance.open_tables(spark, folder, root)
    stopped(maintenance.recover_rejected_events, spark, folder,
            warehouse_root=root)
    assert tables_.read("silver_events").count() == 5
    assert tables_.read("silver_rejects").count() == 7
    moved = maintenance.recover_rejected_events(spark, folder,
                                                warehouse_root=root)
    assert [(r.id, r.gender, r.income, r.location) for r in
            moved.orderBy("id").collect()] == [
        (10, "Female", "100k+", "Ohio - US"),
        (11, "Male", "25k - 50k", "Ohio - US")]
    assert sorted(r.id for r in tables_.read("silver_events").collect()) \
        == [1, 2, 3, 4, 10, 11, 16]
    assert sorted(r.id for r in tables_.read("silver_rejects").collect()) \
        == [12, 13, 14, 16, 99]
    assert maintenance.recover_rejected_events(
        spark, folder, warehouse_root=root).count() == 0


def _stored_users(root):
    """User ids in every Parquet file below ``root``, current or not."""
    found = set()
    for path in glob.glob(os.path.join(root, "**", "*.parquet"),
                          recursive=True):
        table = pq.ParquetFile(path).read()
        if "user_id" in table.column_names:
            found |= set(table["user_id"].to_pylist())
        if "value" in table.column_names:
            found |= {v.split(b"\t")[0] for v in table["value"].to_pylist()
                      if v}
    return found


def test_no_file_keeps_an_erased_user(spark, scratch, stopped):
    sent = [record(message(user, "Click"), i) for i, user in enumerate(
        ["42", " 42", "42.7", "7", "n/a", "142", "42"])]
    folder = _save(
        spark, os.path.join(scratch, "in"),
        [bronze_row(i, user_id=u) for i, u in enumerate([42, 42, 7, None])],
        silver=[_routed(0, user_id=42), _routed(2, user_id=7)],
        rejects=[_routed(3, user_id=None)],
        messages=sent + sent[:1] + [record(None, 8)])
    root = os.path.join(scratch, "out")
    job = dict(user_ids=[42, 42, 5], warehouse_root=root)
    maintenance.rebuild_after_replay(spark, folder, warehouse_root=root)
    assert 42 in _stored_users(root)
    stopped(maintenance.erase_users, spark, folder, **job)
    report = maintenance.erase_users(spark, folder, **job)
    assert sorted(map(tuple, report.collect())) == [
        ("ad_messages", 9, 5, 4), ("bronze_events", 3, 1, 2),
        ("silver_events", 3, 1, 2), ("silver_rejects", 0, 0, 0)]
    assert _stored_users(root) == {7, None, b"7", b"n/a", b"142"}
    tables_ = maintenance.open_tables(spark, folder, root)
    assert tables_.unused() == [] and tables_.read("gold").count() == 1
    assert {r.rows_removed for r in maintenance.erase_users(
        spark, folder, **job).collect()} == {0}


def test_archive_and_bronze_hold_every_row_once(spark, sf0001, scratch,
                                                stopped):
    tables_ = maintenance.open_tables(spark, sf0001, scratch)
    before = _rows(tables_.read("bronze_events"))
    stopped(maintenance.archive_settled_bronze, spark, sf0001,
            warehouse_root=scratch)
    assert _rows(tables_.read("bronze_events")) == before
    report = maintenance.archive_settled_bronze(spark, sf0001,
                                                warehouse_root=scratch)
    archived = _rows(tables_.read("bronze_archive"))
    assert archived and before == archived + _rows(
        tables_.read("bronze_events"))
    assert report.agg(F.sum("rows_archived")).first()[0] == archived.total()
    again = maintenance.archive_settled_bronze(spark, sf0001,
                                               warehouse_root=scratch)
    assert again.agg(F.sum("rows_archived")).first()[0] == 0


def test_a_change_does_not_overwrite_a_newer_one(spark, scratch):
    tables_ = maintenance.open_tables(spark, scratch, scratch)
    late, early = tables_.change(), tables_.change()
    early.replace("bronze_events", bronze_frame(spark, [bronze_row(1)]))
    early.commit()
    late.replace("bronze_events", spark.createDataFrame([], BRONZE))
    with pytest.raises(RuntimeError):
        late.commit()
    assert tables_.read("bronze_events").count() == 1
