"""Topic-record reports against a plain-Python reading of every record.

The oracle below decodes, splits and parses each landed record one by one
(the slow, obvious way) and aggregates with pandas; the Spark reports must
agree on the real tables and on the odd ones.
"""

from __future__ import annotations

import datetime as dt
import os
import re

import pandas as pd
import pyarrow.parquet as pq
import pytest

from adpulse.plans import reports

WHOLE = re.compile(r"([+-]?[0-9]+)(\.[0-9]*)?")
EDGES = "".join(chr(c) for c in range(0x21)) + "\x7f"
INT32, INT64 = (-2**31, 2**31 - 1), (-2**63, 2**63 - 1)


def whole(text, bounds):
    if text is None:
        return None
    match = WHOLE.fullmatch(text.strip(EDGES))
    if not match:
        return None
    value = int(match.group(1))
    return value if bounds[0] <= value <= bounds[1] else None


def parse(value: bytes | None):
    if value is None:
        return None, None, [None] * 9
    text = value.decode("utf-8", errors="replace")
    fields = text.split("\t")
    at = lambda i: fields[i] if i < len(fields) else None
    campaign = at(3)
    parsed = [whole(at(0), INT64), at(1), at(2),
              whole(campaign.split(" ", 1)[0], INT32) if campaign is not None
              else None, at(4), at(5), at(6), at(7), at(8)]
    return text, fields, parsed


COLUMNS = ["user_id", "event_name", "advertiser", "campaign", "gender",
           "income", "page_url", "region", "country"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def landed(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    table = pq.read_table(os.path.join(folder, "ad_messages.parquet"))
    frame = table.to_pandas().drop_duplicates(["topic", "partition", "offset"])
    rows = []
    for rec in frame.itertuples(index=False):
        text, fields, parsed = parse(rec.value)
        rows.append((rec.topic, rec.partition, rec.offset, rec.timestamp,
                     rec.value, text, fields, *parsed))
    ref = pd.DataFrame(rows, columns=["topic", "partition", "offset",
                                      "timestamp", "value", "text", "fields",
                                      *COLUMNS], dtype=object)
    return folder, ref


def _key(r):
    return (r.topic, r.partition, r.offset)


def test_decode_split_and_parse(spark, landed):
    folder, ref = landed
    want = {_key(r): r for r in ref.itertuples(index=False)}
    decoded = {_key(r): r.text for r in
               reports.decode_message_value(spark, folder).collect()}
    assert decoded == {k: r.text for k, r in want.items()}
    split = {_key(r): (r.fields, r.n_fields) for r in
             reports.split_message_fields(spark, folder).collect()}
    assert split == {k: (r.fields, None if r.fields is None
                         else len(r.fields)) for k, r in want.items()}
    parsed = {_key(r): [getattr(r, c) for c in COLUMNS] for r in
              reports.parse_message_fields(spark, folder).collect()}
    assert parsed == {k: [getattr(r, c) for c in COLUMNS]
                      for k, r in want.items()}


def test_campaign_ids(spark, landed):
    folder, ref = landed
    fields = ref["fields"].map(lambda f: f[3] if f is not None and len(f) > 3
                               else None)
    counts = fields.dropna().value_counts()
    want = {text: (whole(text.split(" ", 1)[0], INT32), int(n))
            for text, n in counts.items()}
    got = {r.campaign_text: (r.campaign, r.records) for r in
           reports.parse_campaign_id(spark, folder).collect()}
    assert got == want


def _accepted(ref):
    rejected = ((ref["gender"] == "unknown") | (ref["region"] == "undefined")
                | (ref["income"] == "unknown"))
    return ref[~rejected.fillna(False).astype(bool)]


def test_daily_funnel_trend(spark, landed):
    folder, ref = landed
    acc = _accepted(ref).copy()
    acc["day"] = acc["timestamp"].map(
        lambda t: t.tz_convert("UTC").date() if t.tzinfo else t.date())
    want = {}
    for (adv, day), grp in acc.groupby(["advertiser", "day"], dropna=False):
        names = grp["event_name"]
        imp = int((names == "Impression").sum())
        clk = int((names == "Click").sum())
        conv = int((names == "Downstream Conversion").sum())
        want[(None if pd.isna(adv) else adv, day)] = (imp, clk, conv)
    got = {(r.advertiser, r.day): (r.impressions, r.clicks, r.conversions)
           for r in reports.daily_funnel_trend(spark, folder).collect()}
    assert got == want


def test_partition_skew(spark, landed):
    folder, ref = landed
    got = {(r.topic, r.partition): r for r in
           reports.advertiser_partition_skew(spark, folder).collect()}
    total = len(ref)
    for (topic, part), grp in ref.groupby(["topic", "partition"]):
        counts = grp["advertiser"].value_counts(dropna=False)
        best = sorted(counts.items(),
                      key=lambda kv: (-kv[1], pd.isna(kv[0]),
                                      "" if pd.isna(kv[0]) else kv[0]))[0]
        row = got[(topic, part)]
        assert row.records == len(grp)
        assert abs(row.share_of_topic - len(grp) / total) < 1e-12
        assert row.top_advertiser == (None if pd.isna(best[0]) else best[0])
        assert row.top_records == best[1]


def test_malformed_report(spark, landed):
    folder, ref = landed
    want = set()
    for r in ref.itertuples(index=False):
        k = _key(r)
        if r.value is None:
            want.add((*k, "null_value"))
            continue
        if len(r.value) == 0:
            want.add((*k, "empty_value"))
        try:
            r.value.decode("utf-8")
        except UnicodeDecodeError:
            want.add((*k, "invalid_utf8"))
        n = len(r.fields)
        if len(r.value) > 0 and n < 9:
            want.add((*k, "too_few_fields"))
        if n > 9:
            want.add((*k, "too_many_fields"))
        if whole(r.fields[0], INT64) is None:
            want.add((*k, "bad_user_id"))
        if n > 3 and whole(r.fields[3].split(" ", 1)[0], INT32) is None:
            want.add((*k, "bad_campaign"))
    got = {(r.topic, r.partition, r.offset, r.problem) for r in
           reports.malformed_message_report(spark, folder).collect()}
    assert got == want


def test_ingest_matches_the_plain_parse(spark, landed, scratch):
    from adpulse.plans import jobs
    folder, ref = landed
    run = dt.datetime(2026, 3, 9)
    bronze = jobs.ingest_messages_to_bronze(spark, folder, run,
                                            warehouse_root=scratch)
    got = {r.id: r for r in bronze.collect()}
    assert len(got) == len(ref) == bronze.count()
    for r in ref.itertuples(index=False):
        row = got[(int(r.partition) << 40) | int(r.offset)]
        assert [getattr(row, c) for c in COLUMNS] == \
            [getattr(r, c) for c in COLUMNS]
        assert row.ingestion_time == run and row.processed is False


def test_end_to_end_gold_matches_sql_over_plain_rows(spark, landed,
                                                         scratch):
    import duckdb
    from adpulse.plans import jobs
    from oracle import rows as result_rows
    folder, ref = landed
    run = dt.datetime(2026, 3, 9)
    got = jobs.end_to_end_refresh(spark, folder, run, warehouse_root=scratch)
    parsed = ref[COLUMNS].copy()
    for c in ["user_id", "campaign"]:
        parsed[c] = parsed[c].astype("Int64")
    con = duckdb.connect()
    con.register("parsed", parsed)
    silver = """CREATE TABLE silver_events AS
        SELECT user_id, event_name, advertiser, campaign, gender, income,
               page_url, region || ' - ' || country AS location
        FROM parsed
        WHERE NOT (coalesce(gender = 'unknown', false)
                   OR coalesce(region = 'undefined', false)
                   OR coalesce(income = 'unknown', false))"""
    con.execute(silver)
    with open(os.path.join(os.path.dirname(reports.__file__), "..",
                           "operators", "gold_kpi_snapshot.sql")) as handle:
        gold_sql = handle.read().replace(
            "(SELECT max(cleaning_time) FROM silver_events) AS agg_time",
            "NULL AS agg_time")
    want = con.sql(gold_sql).df().drop(columns=["agg_time"])
    have = got.drop("agg_time").toPandas()
    assert result_rows(have) == result_rows(want)


def test_creative_funnel(spark, landed):
    folder, ref = landed
    acc = _accepted(ref).copy()

    def creative(f):
        if f is None or len(f) <= 3:
            return None
        tokens = f[3].split(" ")
        return whole(tokens[1], INT32) if len(tokens) > 1 else None

    acc["creative"] = pd.Series([creative(f) for f in acc["fields"]],
                                index=acc.index, dtype=object)
    want = {}
    for r in acc.itertuples(index=False):
        key = (r.advertiser, r.campaign, r.creative)
        imp, clk, conv = want.get(key, (0, 0, 0))
        want[key] = (imp + (r.event_name == "Impression"),
                     clk + (r.event_name == "Click"),
                     conv + (r.event_name == "Downstream Conversion"))
    got = {(r.advertiser, r.campaign, r.creative):
           (r.impressions, r.clicks, r.conversions)
           for r in reports.creative_funnel(spark, folder).collect()}
    assert got == want
