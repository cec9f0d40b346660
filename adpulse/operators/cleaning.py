"""Routing of landed bronze rows to the accepted and quarantine tables.

A bronze row is pending while its ``processed`` flag is FALSE; a NULL flag is
never pending. Each pending row is routed on its own (payload repeats included)
to ``silver_events`` unless the cleaning rule rejects it, in which case it goes
to ``silver_rejects``. The rule matches exact values only, so rows whose
tested fields are NULL are accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions import rules
from adpulse.sources.schemas import COPIED_COLUMNS, ROUTED_COLUMNS, \
    SILVER_COLUMNS


def pending(bronze: DataFrame) -> DataFrame:
    """Bronze rows waiting for the cleaning job (flag exactly FALSE)."""
    return bronze.where(F.col("processed") == F.lit(False))


def route_rows(rows: DataFrame, cleaning_time: Column) -> DataFrame:
    """Routed rows: id, route, copied fields, location, cleaning_time,
    processed = FALSE (the flag of routed rows is never set)."""
    rejected = rules.is_rejected()
    return rows.select(
        F.col("id"),
        F.when(rejected, F.lit(rules.REJECT_ROUTE))
        .otherwise(F.lit(rules.SILVER_ROUTE)).alias("route"),
        *[F.col(c) for c in COPIED_COLUMNS[1:]],
        rules.location(F.col("region"), F.col("country"), rejected)
        .alias("location"),
        cleaning_time.cast("timestamp").alias("cleaning_time"),
        F.lit(False).alias("processed"),
    ).select(*ROUTED_COLUMNS)


def to_table(routed: DataFrame, route: str) -> DataFrame:
    """Rows of one route, in the silver table layout."""
    return routed.where(F.col("route") == F.lit(route)).select(*SILVER_COLUMNS)


def not_yet_routed(rows: DataFrame, *routed_tables: DataFrame) -> DataFrame:
    """Drop rows whose id already sits in one of the routed tables.

    An anti join on the unique id: the shuffle is balanced whatever the
    payload distribution.
    """
    for table in routed_tables:
        rows = rows.join(table.select("id"), "id", "left_anti")
    return rows


def bronze_with_routed_flags(bronze: DataFrame, routed_ids: DataFrame
                             ) -> DataFrame:
    """Bronze as readers see it after routing.

    A pending row (flag FALSE) whose id sits in silver or rejects reads TRUE;
    TRUE and NULL flags are left as they are, since NULL rows are never
    pending. Only pending rows can change, so only they are joined with the
    routed ids; the rest of bronze passes through without a shuffle.
    """
    is_pending = F.col("processed") == F.lit(False)
    settled = bronze.where(~is_pending | F.col("processed").isNull())
    marked = routed_ids.select("id").distinct().withColumn(
        "_routed", F.lit(True))
    flipped = (bronze.where(is_pending).join(marked, "id", "left")
               .withColumn("processed",
                           F.coalesce(F.col("_routed"), F.lit(False)))
               .select(*bronze.columns))
    return settled.unionByName(flipped)
