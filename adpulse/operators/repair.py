"""Which rows to drop, bring back or move when landed tables are repaired.

Pure ``DataFrame -> DataFrame`` steps; :mod:`adpulse.plans.maintenance` writes
their results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions import rules
from adpulse.operators import quality
from adpulse.sources.schemas import SILVER_COLUMNS


def without_replays(bronze: DataFrame, max_delay_seconds: float = 3600.0
                    ) -> DataFrame:
    """Bronze without rows that repeat an earlier row's payload and landed at
    most ``max_delay_seconds`` before or after it.

    The row with the smallest id of every payload stays, and the others are
    measured from it, so doing it again drops nothing.
    """
    copies = quality.replayed_bronze_batches(bronze).where(
        F.abs("delay_seconds") <= F.lit(float(max_delay_seconds)))
    return bronze.join(copies.select("id"), "id", "left_anti").select(
        *bronze.columns)


def _usual(silver: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Each user's most frequent of ``values``, ties to the smallest."""
    counts = (silver.where(F.col("user_id").isNotNull()
                           & F.col(column).isin(values))
              .groupBy("user_id", column).agg(F.count(F.lit(1)).alias("n")))
    return counts.groupBy("user_id").agg(F.min(F.struct(
        (-F.col("n")).alias("neg"), column))[column].alias(f"_{column}"))


def recovered_rejects(bronze: DataFrame, silver: DataFrame,
                      rejects: DataFrame, cleaning_time: Column) -> DataFrame:
    """Rejected events that pass the rule once an unknown gender or income is
    taken from the user's accepted events, in the layout of silver.

    Regions and countries come from the bronze row of the same id; events
    without one, or already in silver, are not recovered.
    """
    known = (rejects
             .join(_usual(silver, "gender", [rules.MALE, rules.FEMALE]),
                   "user_id", "left")
             .join(_usual(silver, "income", rules.INCOME_BANDS), "user_id",
                   "left"))
    for column, unknown in (("gender", rules.GENDER_UNKNOWN),
                            ("income", rules.INCOME_UNKNOWN)):
        known = known.withColumn(column, F.when(
            F.col(column) == F.lit(unknown),
            F.coalesce(f"_{column}", column)).otherwise(F.col(column)))
    landed = bronze.select("id", "region", "country")
    accepted = (known.drop("_gender", "_income").join(landed, "id")
                .where(~rules.is_rejected())
                .join(silver.select("id"), "id", "left_anti"))
    return (accepted.withColumn("location", rules.location(
        F.col("region"), F.col("country"), F.lit(False)))
        .withColumn("cleaning_time", cleaning_time.cast("timestamp"))
        .withColumn("processed", F.lit(False)).select(*SILVER_COLUMNS))


def settled_ids(bronze: DataFrame, silver: DataFrame, rejects: DataFrame,
                before: Column) -> DataFrame:
    """Ids of bronze rows that landed before ``before`` and need no more work:
    processed, and in exactly one of silver and rejects."""
    placed = (silver.select("id", F.lit(0).alias("_at"))
              .unionAll(rejects.select("id", F.lit(1).alias("_at")))
              .groupBy("id").agg(F.min("_at").alias("a"), F.max("_at").alias("b"))
              .where("a = b").select("id"))
    old = bronze.where(F.col("processed") & (F.col("ingestion_time") < before))
    return old.select("id").join(placed, "id", "left_semi")
