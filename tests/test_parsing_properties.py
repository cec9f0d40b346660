"""Whole-number and campaign parsing agree with a plain-Python oracle on
generated messy text."""

from __future__ import annotations

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from adpulse.functions import parsing
from test_topic_oracle import INT32, INT64, whole

PIECES = st.sampled_from(["0", "7", "42", "9" * 19, "9" * 25, "-", "+", ".",
                          " ", "\t", "\r", "\x00", "\x7f", "e", "x", " ",
                          "3.7", "1e9"])
TEXT = st.lists(PIECES, max_size=6).map("".join)


@settings(max_examples=15, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=150))
def test_numbers_match_the_oracle(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(
        "t", parsing.whole_number(F.col("t"), "bigint").alias("big"),
        parsing.whole_number(F.col("t"), "int").alias("small"),
        parsing.campaign_id(F.col("t")).alias("campaign")).collect()
    for row in got:
        assert row.big == whole(row.t, INT64), row.t
        assert row.small == whole(row.t, INT32), row.t
        assert row.campaign == whole(row.t.split(" ", 1)[0], INT32), row.t
