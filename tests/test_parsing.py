"""Decoding, splitting and typing of raw topic records."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adpulse.functions import parsing
from adpulse.operators import ingest, topic
from records import message, record, records_frame

# An invented ad event, used as the parsing fixture.
FIXTURE = message("9668656013", "Impression", "Dollar Tree", "3 9", "Female",
                  "100k+", "/2016/05/diy-frida-kahlo-head-vase.html/",
                  "Florida", "US")


def test_fixture_message_parses_to_typed_fields(spark):
    rows = topic.parse_message_fields(
        records_frame(spark, [record(FIXTURE, 1)])).collect()
    assert len(rows) == 1
    row = rows[0].asDict()
    assert row["user_id"] == 9668656013
    assert row["campaign"] == 3
    assert (row["event_name"], row["advertiser"], row["gender"],
            row["income"], row["region"], row["country"]) == (
        "Impression", "Dollar Tree", "Female", "100k+", "Florida", "US")


def test_short_and_long_messages_keep_every_record(spark):
    rows = [record(message("1", "Click", "Acme"), 1),
            record(FIXTURE + "\textra\tmore", 2),
            record("", 3), record(None, 4)]
    parsed = {r.offset: r for r in topic.parse_message_fields(
        records_frame(spark, rows)).collect()}
    assert set(parsed) == {1, 2, 3, 4}
    assert parsed[1].advertiser == "Acme" and parsed[1].country is None
    assert parsed[2].country == "US"
    assert parsed[3].user_id is None and parsed[3].event_name is None
    assert all(v is None for k, v in parsed[4].asDict().items()
               if k not in ("topic", "partition", "offset"))


def test_whole_numbers(spark):
    cases = {"3.": None, "42": 42, " 42": 42, "42\r": 42, "3.7": 3, "-3.7": -3,
             "+5": 5, "": None, "n/a": None, "1.234e9": None,
             "user_x": None, "99999999999999999999": None, "-0": 0}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.v for r in df.select(
        "t", parsing.whole_number(F.col("t"), "bigint").alias("v")).collect()}
    assert got == cases


def test_campaign_ids(spark):
    cases = {"3 9": 3, " 3": None, "12": 12, "3.7 2": 3, "c3 1": None,
             "": None, "4294967297 1": None, "-2 1": -2}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.v for r in df.select(
        "t", parsing.campaign_id(F.col("t")).alias("v")).collect()}
    assert got == cases


def test_invalid_utf8_becomes_replacement_characters(spark):
    # Made-up bytes: two invalid bytes inside an otherwise valid message.
    raw = b"1\tClick\tAc\xff\xfeme\t3 9"
    text = topic.decode_message_value(
        records_frame(spark, [record(raw, 1)])).first().text
    assert text == raw.decode("utf-8", errors="replace")
    assert text.count("�") == 2


def test_split_is_lossless_and_counts_fields(spark):
    rows = [record("a\t\tb\t", 1), record("", 2), record("x\"y\"\tz\r", 3),
            record(None, 4)]
    out = {r.offset: r for r in topic.split_message_fields(
        records_frame(spark, rows)).collect()}
    assert out[1].fields == ["a", "", "b", ""] and out[1].n_fields == 4
    assert out[2].fields == [""] and out[2].n_fields == 1
    assert "\t".join(out[3].fields) == "x\"y\"\tz\r"
    assert out[4].fields is None and out[4].n_fields is None


def test_exact_copies_count_once_but_retries_count_again(spark):
    rows = [record(FIXTURE, 5), record(FIXTURE, 5), record(FIXTURE, 9)]
    bronze = ingest.to_bronze(
        ingest.distinct_records(records_frame(spark, rows)), F.lit(None))
    ids = sorted(r.id for r in bronze.collect())
    assert len(ids) == 2 and ids[0] != ids[1]


def test_event_ids_depend_only_on_position(spark):
    a = records_frame(spark, [record("x", 7, partition=3),
                              record("y", 8, partition=3)])
    b = records_frame(spark, [record("other payload", 7, partition=3)]
                      ).repartition(4)
    ids_a = {r.offset: r.id for r in topic.assign_event_ids(a).collect()}
    ids_b = {r.offset: r.id for r in topic.assign_event_ids(b).collect()}
    assert ids_a[7] == ids_b[7] and ids_a[7] != ids_a[8]


def test_malformed_report_lists_each_problem(spark):
    # Made-up records, several deliberately malformed.
    rows = [record(None, 1), record("", 2), record("1\tClick", 3),
            record(FIXTURE + "\tx", 4), record("abc" + FIXTURE[10:], 5),
            record(FIXTURE.replace("3 9", " 3"), 6),
            record(b"1\tClick\tA\xff\t3 9\tMale\tunknown\t/p\tR\tUS", 7),
            record(FIXTURE, 8)]
    got = {(r.offset, r.problem) for r in topic.malformed_message_report(
        records_frame(spark, rows)).collect()}
    assert (1, "null_value") in got
    assert (2, "empty_value") in got
    assert (3, "too_few_fields") in got
    assert (4, "too_many_fields") in got
    assert (5, "bad_user_id") in got
    assert (6, "bad_campaign") in got
    assert (7, "invalid_utf8") in got
    assert not any(offset == 8 for offset, _ in got)


def test_creative_ids(spark):
    cases = {"3 9": 9, "3": None, "3 ": None, "3 x": None, " 3": 3,
             "3 9 7": 9, "": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.v for r in df.select(
        "t", parsing.creative_id(F.col("t")).alias("v")).collect()}
    assert got == cases


def test_topics_never_share_event_ids(spark):
    records = spark.createDataFrame(
        [(t, p, o) for t in ("ads", "offers") for p in (0, 1)
         for o in (0, 1, 2**40 - 1)],
        "topic string, partition int, offset long")
    found = topic.assign_event_ids(records, {"ads": 0, "offers": 1}).collect()
    assert len({r.id for r in found}) == 12
    with pytest.raises(Exception, match="cannot be packed"):
        topic.assign_event_ids(records, {"ads": 0}).collect()
