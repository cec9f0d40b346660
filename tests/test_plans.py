"""Physical plans keep the properties the jobs rely on at scale: filters
reach the Parquet scan, scans read only the needed columns, no Python runs
in the KPI plans, top-k is a per-task limit, and running-aggregate windows
are partitioned by key slice."""

from __future__ import annotations

import contextlib
import io
import re

from adpulse.operators import audience, kpis
from adpulse.plans import reports
from adpulse.sources import tables


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<.*>)", text)


def test_pending_filter_reaches_the_scan(spark, sf001):
    text = plan(reports.pending_bronze_rows(spark, sf001))
    assert "PushedFilters: [IsNotNull(processed)" in text
    assert "Exchange" not in text


def test_gold_reads_only_its_columns_without_python(spark, sf001):
    text = plan(reports.gold_kpi_snapshot(spark, sf001))
    schemas = read_schemas(text)
    assert schemas
    for schema in schemas:
        for unused in ("page_url", "user_id", "id:"):
            assert unused not in schema
    assert "Python" not in text and "ArrowEval" not in text


def test_topic_reports_skip_unneeded_record_columns(spark, sf001):
    for query in (reports.daily_funnel_trend, reports.late_messages,
                  reports.offset_gap_report):
        for schema in read_schemas(plan(query(spark, sf001))):
            assert "key:" not in schema and "timestampType" not in schema


def test_league_table_is_a_per_task_limit(spark, sf001):
    text = plan(reports.top_advertisers_by_impressions(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_a_large_league_table_is_a_limit_before_it_is_numbered(spark, sf001):
    silver = tables.silver(spark, sf001)
    for query in (kpis.top_advertisers_by_impressions,
                  audience.top_users_by_events):
        text = plan(query(silver, k=5000))
        assert text.index("TakeOrderedAndProject") > text.index("Window")


def test_malformed_report_drops_copies_without_message_bytes(spark, sf001):
    text = plan(reports.malformed_message_report(spark, sf001))
    keys = re.findall(r"HashAggregate\n.*\nKeys \[\d+\]: \[(.*?)\]", text)
    assert keys and all("problem" in k and "value" not in k for k in keys)


def test_running_aggregate_windows_are_sliced(spark, sf001):
    """Every window either sees raw rows clustered by key slice, or only the
    per-slice totals (one row per slice)."""
    text = plan(reports.late_messages(spark, sf001))
    nodes = re.findall(r"\(\d+\) Window\nInput \[\d+\]: \[(.*?)\]\n"
                       r"Arguments: .*\], \[(.*?)\], \[", text)
    assert len(nodes) == 2
    for inputs, partition_by in nodes:
        assert "_slice" in partition_by or "_smax_" in inputs
    assert any("_slice" in partition_by and "timestamp" in inputs
               for inputs, partition_by in nodes)


def test_running_aggregates_shuffle_the_rows_once(spark, sf001):
    """Also where the slice totals are too large to broadcast."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        text = plan(reports.late_messages(spark, sf001))
    finally:
        spark.conf.set(key, before)
    exchanges = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*?)\]", text)
    assert len(exchanges) == 5
    # The join takes the rows as the first shuffle left them.
    assert not any("timestamp" in x and "_in_" in x for x in exchanges)
