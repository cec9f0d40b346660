"""Merged spellings against a plain reading of every bronze row."""

from __future__ import annotations

import os
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adpulse.operators import gold, variants
from adpulse.plans import maintenance
from adpulse.sources import tables
from adpulse.sources.schemas import BRONZE
from records import bronze_frame, bronze_row

NAMES = {"event_name": ["Click", "Impression", "Downstream Conversion"],
         "gender": ["Male", "Female", "unknown"],
         "income": ["25k and below", "25k - 50k", "50k - 75k", "75k - 99k",
                    "100k+", "unknown"],
         "region": ["undefined"], "advertiser": [], "country": []}


def _form(column, value):
    folded = unicodedata.normalize("NFKC", value).casefold()
    folded = re.sub(r"\s+", " ", folded).strip(" ")
    return folded.replace(" ", "") if column in (
        "event_name", "gender", "income") else folded


def _merged(rows):
    rows = [row.asDict() for row in rows]
    for column, named in NAMES.items():
        counts = Counter(r[column] for r in rows if r[column] is not None)
        alike = defaultdict(list)
        for value, n in counts.items():
            alike[_form(column, value)].append((-n, value.encode(), value))
        known = {_form(column, v): v for v in named}
        for row in rows:
            if (value := row[column]) is not None:
                form = _form(column, value)
                row[column] = known.get(form) or (
                    min(alike[form])[2] if column in (
                        "advertiser", "region", "country") else value)
    return [tuple(row[c] for c in BRONZE.fieldNames()) for row in rows]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_gold_counts_alike_values_together(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    bronze = tables.bronze(spark, path)
    want = spark.createDataFrame(_merged(bronze.collect()), BRONZE)
    got = variants.with_merged_variants(bronze)
    assert Counter(got.collect()) == Counter(want.collect())
    when = bronze.agg(F.max("ingestion_time")).first()[0]
    snapshot = gold.gold_from_bronze(
        want.withColumn("processed", F.lit(False)), F.lit(when))
    assert Counter(maintenance.gold_with_merged_variants(spark, path)
                   .collect()) == Counter(snapshot.collect())


def test_merging_twice_changes_nothing_more(spark):
    rows = [bronze_row(i, event_name=e, advertiser=a, income=n, gender=g)
            for i, (e, a, n, g) in enumerate([
                ("click", "ACME", "100k +", "MALE"), ("CLICK ", "Acme", "", ""),
                ("Click", "acme ", "25K-50k", None), ("x y", None, "?", "f"),
                ("xy", "", " ", "Unknown")])]
    once = variants.with_merged_variants(bronze_frame(spark, rows))
    assert sorted((r.id, r.event_name, r.advertiser, r.income, r.gender)
                  for r in once.collect()) == [
        (0, "Click", "ACME", "100k+", "Male"), (1, "Click", "ACME", "", ""),
        (2, "Click", "ACME", "25k - 50k", None), (3, "x y", None, "?", "f"),
        (4, "xy", "", " ", "unknown")]
    twice = variants.with_merged_variants(once)
    assert Counter(once.collect()) == Counter(twice.collect())


def test_merging_leaves_bronze_where_it_is_read(spark, scratch, capsys):
    bronze_frame(spark, [
        bronze_row(i, event_name="click" if i % 9 == 0 else "Impression",
                   page_url=f"/{i}", user_id=i * i) for i in range(3000)]
    ).repartition(4).write.parquet(scratch + "/bronze")
    bronze = spark.read.schema(BRONZE).parquet(scratch + "/bronze")
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "20000")  # less than bronze, more than the changes
    try:
        merged = variants.with_merged_variants(bronze)
        capsys.readouterr()
        merged.explain()
        plan = capsys.readouterr().out
        assert "BroadcastHashJoin" in plan
        assert "hashpartitioning" not in plan
        assert merged.where("event_name = 'Click'").count() == 334
    finally:
        spark.conf.set(key, before)


def test_nothing_to_merge(spark):
    bronze = bronze_frame(spark, [bronze_row(1), bronze_row(2, country=None)])
    assert Counter(variants.with_merged_variants(bronze).collect()) == Counter(
        bronze.collect())
