"""Spellings of one value, merged.

Producers write ``click``, ``Click `` and ``Click``; counted apart, one
advertiser's or event type's numbers are split. Two values are alike if they are
equal after Unicode normalisation, case folding and trimming; where the rules
name a value, spaces inside do not matter either.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions import rules
from adpulse.operators.quality import normal_name, normal_name_udf
from adpulse.session import materialize, run_folder

#: The values that the cleaning rule and the KPIs name, per column.
NAMED = {
    "event_name": [rules.CLICK, rules.IMPRESSION, rules.CONVERSION],
    "gender": [rules.MALE, rules.FEMALE, rules.GENDER_UNKNOWN],
    "income": [*rules.INCOME_BANDS, rules.INCOME_UNKNOWN],
    "region": [rules.REGION_UNDEFINED],
}
#: Columns whose other values become their most frequent spelling.
BY_FREQUENCY = ["advertiser", "region", "country"]
#: Columns in which spaces make no difference.
SPACELESS = ["event_name", "gender", "income"]


def _named(column: Column, normal: Column) -> Column:
    """The named value of a column that a normal form stands for, or NULL."""
    found = F.lit(None).cast("string")
    for name, values in NAMED.items():
        for value in values:
            form = normal_name(value)
            if name in SPACELESS:
                form = form.replace(" ", "")
            found = F.when((column == F.lit(name)) & (normal == F.lit(form)),
                           F.lit(value)).otherwise(found)
    return found


def merged_spellings(bronze: DataFrame) -> DataFrame:
    """``(name, value, merged)``: the values of each column that change.

    Values are counted in one pass; only distinct ones are normalised.
    """
    columns = list(dict.fromkeys([*NAMED, *BY_FREQUENCY]))
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("name"),
                                         F.col(c).alias("value"))
                                for c in columns])).alias("pair")
    counts = (bronze.select(pairs).select("pair.*").where("value is not null")
              .groupBy("name", "value").agg(F.count(F.lit(1)).alias("n")))
    normal = normal_name_udf(F.col("value"))
    forms = materialize(counts.withColumn("_normal", normal).withColumn(
        "normal", F.when(F.col("name").isin(SPACELESS),
                         F.replace("_normal", F.lit(" "), F.lit("")))
        .otherwise(F.col("_normal"))).drop("_normal"))
    usual = forms.where(F.col("name").isin(BY_FREQUENCY)).groupBy(
        "name", "normal").agg(F.min(F.struct(
            (-F.col("n")).alias("neg"), "value"))["value"].alias("usual"))
    merged = F.coalesce(_named(F.col("name"), F.col("normal")), "usual",
                        "value")
    return (forms.join(usual, ["name", "normal"], "left")
            .select("name", "value", merged.alias("merged"))
            .where("value != merged"))


def with_merged_variants(bronze: DataFrame) -> DataFrame:
    """Bronze with every value in its merged spelling; doing it twice changes
    nothing more. Columns that no rule covers, and NULLs, stay.

    The changes are written as one folder per column, so that Spark knows how
    small each is before it joins and leaves bronze where it is read. Shuffled
    by an event type or country, most of bronze would meet in a few tasks.
    """
    spark = bronze.sparkSession
    folder = run_folder(spark, "spellings")
    merged_spellings(bronze).write.partitionBy("name").parquet(folder)
    changed = {row.name for row in spark.read.schema(
        "value string, merged string, name string").parquet(folder)
        .select("name").distinct().collect()}  # at most one per column
    rows = bronze
    for column in dict.fromkeys([*NAMED, *BY_FREQUENCY]):
        if column not in changed:
            continue
        changes = (spark.read.schema("value string, merged string")
                   .parquet(os.path.join(folder, f"name={column}"))
                   .select(F.col("value").alias(column),
                           F.col("merged").alias("_merged")))
        rows = rows.join(changes, column, "left").withColumn(
            column, F.coalesce("_merged", column)).drop("_merged")
    return rows.select(*bronze.columns)
