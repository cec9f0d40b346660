"""Health checks of the landing and routed tables.

These reports explain what the cleaning job will do or did: which rule tests
fail, how much is waiting, whether silver and rejects hold exactly the routed
bronze rows, which rows break the declared constraints and where replays or
out-of-order landings left traces.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions import rules
from adpulse.functions.rules import count_where, ratio
from adpulse.operators import ordered
from adpulse.session import materialize
from adpulse.sources.schemas import BRONZE, COPIED_COLUMNS, \
    MAX_STRING_LENGTH, PAYLOAD_COLUMNS, SILVER


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


# ---------------------------------------------------------------- the rule

def quality_rule_flags(bronze: DataFrame) -> DataFrame:
    return bronze.select("id", rules.is_rejected().alias("reject"),
                         rules.reject_reasons().alias("reasons"))


def reject_reason_breakdown(bronze: DataFrame) -> DataFrame:
    flags = dict(rules.reason_flags())
    return (bronze.groupBy("advertiser")
            .agg(F.count(F.lit(1)).alias("rows"),
                 count_where(rules.is_rejected()).alias("rejected"),
                 *[count_where(flag).alias(name)
                   for name, flag in flags.items()])
            .withColumn("reject_share", ratio(F.col("rejected"), F.col("rows"))))


# ------------------------------------------------------------- bronze state

def cleaning_backlog(bronze: DataFrame) -> DataFrame:
    flag = F.col("processed")
    return (bronze.groupBy(F.date_trunc("hour", "ingestion_time").alias("hour"))
            .agg(count_where(flag == F.lit(False)).alias("pending"),
                 count_where(flag.isNull()).alias("unknown_flag"),
                 count_where(flag == F.lit(True)).alias("processed_rows"),
                 F.min(F.when(flag == F.lit(False), F.col("ingestion_time")))
                 .alias("oldest_pending"))
            .where((F.col("pending") + F.col("unknown_flag")) > 0))


def ingest_batch_profile(bronze: DataFrame) -> DataFrame:
    """Batches are rows sharing one ingestion_time. Distinct advertisers are
    counted in two aggregation steps so both are partial aggregations."""
    per_advertiser = bronze.groupBy("ingestion_time", "advertiser").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("id").alias("min_id"), F.max("id").alias("max_id"),
        count_where(F.col("user_id").isNull()).alias("unparsed_user"),
        count_where(F.col("processed") == F.lit(False)).alias("pending"))
    return per_advertiser.groupBy("ingestion_time").agg(
        F.sum("rows").alias("rows"), F.min("min_id").alias("min_id"),
        F.max("max_id").alias("max_id"),
        F.count("advertiser").alias("advertisers"),
        F.sum("unparsed_user").alias("unparsed_user"),
        F.sum("pending").alias("pending"))


def cleaning_run_summary(silver: DataFrame, rejects: DataFrame) -> DataFrame:
    routed = (silver.select("cleaning_time", "id", F.lit(1).alias("_acc"))
              .unionByName(rejects.select("cleaning_time", "id",
                                          F.lit(0).alias("_acc"))))
    return (routed.groupBy("cleaning_time")
            .agg(F.sum("_acc").cast("bigint").alias("accepted"),
                 F.sum(1 - F.col("_acc")).cast("bigint").alias("rejected"),
                 F.min("id").alias("min_id"), F.max("id").alias("max_id"))
            .withColumn("reject_share",
                        ratio(F.col("rejected"),
                              F.col("accepted") + F.col("rejected"))))


def out_of_order_bronze_rows(bronze: DataFrame,
                             rows_per_slice: int = ordered.DEFAULT_ROWS_PER_SLICE
                             ) -> DataFrame:
    """Rows landed earlier than some row with a smaller id.

    prior_max is a running maximum over the whole table in id order; it is
    computed over id slices (see :mod:`adpulse.operators.ordered`) so no task
    has to see the table whole.
    """
    with_prior = ordered.prior_aggregates(
        bronze.select("id", "ingestion_time"), [], "id",
        max_of={"prior_max": "ingestion_time"},
        slice_width=rows_per_slice)
    return (with_prior.where(F.col("ingestion_time") < F.col("prior_max"))
            .select("id", "ingestion_time", "prior_max",
                    seconds_between(F.col("prior_max"),
                                    F.col("ingestion_time"))
                    .alias("lag_seconds")))


def payload_hash(columns: list[str]) -> Column:
    """A 64-bit hash of a row's payload; each value is tagged with whether it
    is NULL, so equal payloads (NULL equal to NULL) always hash equally."""
    parts = []
    for c in columns:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.xxhash64(*parts)


def replayed_bronze_batches(bronze: DataFrame,
                            rows_per_slice: int = ordered.DEFAULT_ROWS_PER_SLICE
                            ) -> DataFrame:
    """Rows repeating an earlier row's whole payload (NULL equal to NULL).

    copy_number is 1 + the number of rows with the same payload and a smaller
    id. Repeats are rare, so rows are first narrowed to those whose payload
    hash occurs at least twice: a count per hash with partial aggregation,
    then a semi join against the few repeated hashes. Equal payloads always
    share a hash, so no replay is missed; the exact comparison and ranking
    run on the candidates only, which are checkpointed once so bronze is
    scanned twice in all. A payload may be extremely common (an
    all-NULL payload from empty messages), so ranking runs over id slices of
    each payload group.
    """
    rows = bronze.select("id", *PAYLOAD_COLUMNS, "ingestion_time").withColumn(
        "_hash", payload_hash(PAYLOAD_COLUMNS))
    repeated = (rows.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= 2).select("_hash"))
    candidates = materialize(
        rows.join(repeated, "_hash", "left_semi").drop("_hash"))
    with_rank = ordered.prior_aggregates(
        candidates, PAYLOAD_COLUMNS, "id", count_as="_earlier",
        first_values={"_first_time": "ingestion_time"},
        rows_per_slice=rows_per_slice, min_group_rows=2)
    return (with_rank.where(F.col("_earlier") >= 1)
            .select("id", F.col("_first_order").alias("first_id"),
                    (F.col("_earlier") + 1).cast("int").alias("copy_number"),
                    seconds_between(F.col("ingestion_time"),
                                    F.col("_first_time"))
                    .alias("delay_seconds")))


# ----------------------------------------------------------- column health

def _string_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields
            if isinstance(f.dataType, T.StringType)]


# Values that are empty once white space is removed ((?U): Unicode classes,
# so no-break and other Unicode spaces count as white space).
_BLANK = r"(?U)^\s*\z"


def bronze_null_profile(bronze: DataFrame) -> DataFrame:
    """One row per bronze column, computed in a single scan."""
    strings = set(_string_columns(BRONZE))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for name in BRONZE.fieldNames():
        c = F.col(name)
        aggs.append(count_where(c.isNull()).alias(f"{name}__nulls"))
        if name in strings:
            aggs.append(count_where(c == F.lit("")).alias(f"{name}__empties"))
            aggs.append(count_where(c.rlike(_BLANK)).alias(f"{name}__blanks"))
    wide = bronze.agg(*aggs)
    entries = []
    for name in BRONZE.fieldNames():
        zero = F.lit(0).cast("bigint")
        entries.append(F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"{name}__nulls").alias("nulls"),
            (F.col(f"{name}__empties") if name in strings else zero)
            .alias("empties"),
            (F.col(f"{name}__blanks") if name in strings else zero)
            .alias("blanks")))
    return (wide.select(F.col("_rows").alias("rows"),
                        F.explode(F.array(*entries)).alias("_c"))
            .select("_c.column_name", "rows", "_c.nulls", "_c.empties",
                    "_c.blanks",
                    ratio(F.col("_c.nulls"), F.col("rows")).alias("null_share")))


# Values the cleaning and KPI rules use as they are.
RECOGNISED_VALUES = {
    "event_name": [rules.CLICK, rules.IMPRESSION, rules.CONVERSION],
    "gender": [rules.MALE, rules.FEMALE, rules.GENDER_UNKNOWN],
    "income": rules.INCOME_BANDS + [rules.INCOME_UNKNOWN],
}
# A country is recognised when it is exactly two upper-case letters A-Z
# (\z: a trailing carriage return or newline does not match).
COUNTRY_CODE_PATTERN = r"^[A-Z]{2}\z"
PROFILED_COLUMNS = ["event_name", "gender", "income", "country"]


def categorical_value_profile(bronze: DataFrame) -> DataFrame:
    """Rows per (column, raw value) for the categorical columns, one scan."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
        for c in PROFILED_COLUMNS]))
    counted = (bronze.select(pairs.alias("_p"))
               .groupBy("_p.column_name", "_p.value")
               .agg(F.count(F.lit(1)).alias("rows")))
    value = F.col("value")
    recognised = F.lit(False)
    for column, values in RECOGNISED_VALUES.items():
        recognised = F.when(F.col("column_name") == F.lit(column),
                            value.isin(values)).otherwise(recognised)
    recognised = F.when(F.col("column_name") == F.lit("country"),
                        value.rlike(COUNTRY_CODE_PATTERN)).otherwise(recognised)
    return counted.withColumn("recognised",
                              F.coalesce(recognised, F.lit(False)))


# ------------------------------------------------------------- constraints

CONSTRAINT_REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("violation", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("length", T.IntegerType()),
    T.StructField("count_rows", T.LongType()),
])


def id_violations(table: DataFrame, table_name: str) -> DataFrame:
    """NULL and repeated ids of one table, from one aggregation by id (NULL
    ids form one group, counted with partial aggregation)."""
    name = F.lit(table_name)
    return (table.groupBy("id").agg(F.count(F.lit(1)).alias("count_rows"))
            .where(F.col("id").isNull() | (F.col("count_rows") > 1))
            .select(name.alias("table_name"),
                    F.when(F.col("id").isNull(), F.lit("null_id"))
                    .otherwise(F.lit("duplicate_id")).alias("violation"),
                    "id", F.lit(None).cast("string").alias("column_name"),
                    F.lit(None).cast("int").alias("length"), "count_rows"))


def long_strings(table: DataFrame, table_name: str,
                 string_columns: list[str],
                 max_length: int = MAX_STRING_LENGTH) -> DataFrame:
    """One row per row and string column longer than ``max_length`` code
    points; a row-level projection, so it also runs on a stream."""
    lengths = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                 F.length(c).alias("length"))
                        for c in string_columns])
    return (table.select("id", F.explode(F.filter(
        lengths, lambda x: x["length"] > F.lit(max_length))).alias("_v"))
        .select(F.lit(table_name).alias("table_name"),
                F.lit("too_long").alias("violation"), "id", "_v.column_name",
                F.col("_v.length").cast("int").alias("length"),
                F.lit(1).cast("bigint").alias("count_rows")))


def constraint_violations(table: DataFrame, table_name: str,
                          string_columns: list[str],
                          max_length: int = MAX_STRING_LENGTH) -> DataFrame:
    """NULL ids, repeated ids and over-long strings of one table.

    Reporting never fails and never drops rows: it is a separate read of
    the table.
    """
    return id_violations(table, table_name).unionByName(
        long_strings(table, table_name, string_columns, max_length))


def table_constraint_report(bronze: DataFrame, silver: DataFrame,
                            rejects: DataFrame) -> DataFrame:
    return (constraint_violations(bronze, "bronze_events",
                                  _string_columns(BRONZE))
            .unionByName(constraint_violations(silver, rules.SILVER_ROUTE,
                                               _string_columns(SILVER)))
            .unionByName(constraint_violations(rejects, rules.REJECT_ROUTE,
                                               _string_columns(SILVER))))


# ----------------------------------------------------------- reconciliation

def routing_reconciliation(bronze: DataFrame, silver: DataFrame,
                           rejects: DataFrame) -> DataFrame:
    """Every discrepancy between bronze and the two routed tables.

    Each table is scanned once. Routed rows are clustered by id once (a
    window counts the tables an id sits in, at most two distinct values per
    id), and one full outer join with bronze on the unique id finds all
    other issues, including processed rows routed nowhere.
    """
    routed_cols = COPIED_COLUMNS + ["location"]
    routed = (silver.select(*routed_cols,
                            F.lit(rules.SILVER_ROUTE).alias("table_name"))
              .unionByName(rejects.select(
                  *routed_cols, F.lit(rules.REJECT_ROUTE).alias("table_name"))))
    by_id = Window.partitionBy("id")
    # NULL ids can match nothing, so they skip the window instead of forming
    # one (possibly huge) window partition.
    routed = (routed.where(F.col("id").isNotNull())
              .withColumn("_tables",
                          F.size(F.collect_set("table_name").over(by_id)))
              .unionByName(routed.where(F.col("id").isNull())
                           .withColumn("_tables", F.lit(1))))
    b = bronze.select(
        F.col("id").alias("_b_id"), "processed", "region", "country",
        *[F.col(c).alias(f"_b_{c}") for c in COPIED_COLUMNS[1:]],
        rules.is_rejected().alias("_b_rejected"))
    joined = routed.join(b, routed["id"] == b["_b_id"], "full")
    in_rejects = F.col("table_name") == F.lit(rules.REJECT_ROUTE)
    expected_location = rules.location(F.col("region"), F.col("country"),
                                       in_rejects)
    field_differs = F.lit(False)
    for c in COPIED_COLUMNS[1:]:
        field_differs = field_differs | ~F.col(c).eqNullSafe(F.col(f"_b_{c}"))
    in_bronze = F.col("_b_id").isNotNull()
    is_routed = F.col("table_name").isNotNull()
    checks = [
        ("missing", ~is_routed & (F.col("processed") == F.lit(True))),
        ("orphan", is_routed & ~in_bronze),
        ("both", is_routed & (F.col("_tables") > 1)),
        ("unprocessed_routed", is_routed & in_bronze
         & ~F.coalesce(F.col("processed"), F.lit(False))),
        ("wrong_table", is_routed & in_bronze
         & (F.col("_b_rejected") != in_rejects)),
        ("field_mismatch", is_routed & in_bronze & field_differs),
        ("location_mismatch", is_routed & in_bronze
         & ~F.col("location").eqNullSafe(expected_location)),
    ]
    issues = F.filter(F.array(*[F.when(cond, F.lit(name))
                                for name, cond in checks]),
                      lambda x: x.isNotNull())
    return (joined.select(F.coalesce(F.col("id"), F.col("_b_id")).alias("id"),
                          F.explode(issues).alias("issue"), "table_name")
            .distinct())


# ---------------------------------------------------------------- names

def normal_name(name: str | None) -> str | None:
    """NFKC, full case folding, white space runs to one space, trimmed."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFKC", name).casefold()
    return re.sub(r"\s+", " ", folded).strip(" ")


@F.pandas_udf(T.StringType())
def normal_name_udf(names: pd.Series) -> pd.Series:
    return names.map(normal_name)


def advertiser_name_variants(bronze: DataFrame) -> DataFrame:
    """Raw advertiser spellings sharing one normal form.

    Rows are first counted per raw name (partial aggregation), so the Python
    normalisation runs once per distinct name, not once per row.
    """
    per_name = (bronze.where(F.col("advertiser").isNotNull())
                .groupBy("advertiser").agg(F.count(F.lit(1)).alias("rows")))
    normalised = per_name.withColumn("normal_name",
                                     normal_name_udf(F.col("advertiser")))
    top = F.min(F.struct((-F.col("rows")).alias("neg"),
                         F.col("advertiser").alias("name")))
    return (normalised.groupBy("normal_name")
            .agg(F.array_sort(F.collect_list("advertiser")).alias("variants"),
                 F.sum("rows").alias("rows"), top.alias("_top"))
            .where(F.size("variants") >= 2)
            .select("normal_name", "variants", "rows",
                    F.col("_top.name").alias("top_variant")))
