"""Repairs of whole tables, each published in one commit.

Every job takes ``(spark, base_dir)`` and works on the tables of a
:class:`~adpulse.sources.table_set.TableSet` over that folder, under
``warehouse_root`` or a new folder below the session's checkpoint root. With the
same ``warehouse_root``, each job continues from what the one before it
committed. A job that stops before its commit changes nothing; run it again. Run
them while no cleaning or ingest is running.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions import parsing, rules
from adpulse.operators import cleaning, gold, repair, variants
from adpulse.plans.jobs import TimeLike, newest
from adpulse.session import ensure_utc, materialize, run_folder
from adpulse.sources.table_set import ARCHIVE_TABLE, GOLD_TABLE, Change, \
    TableSet

BRONZE, SILVER, REJECTS = "bronze_events", "silver_events", "silver_rejects"


def open_tables(spark: SparkSession, base_dir: str,
                warehouse_root: str | None = None) -> TableSet:
    ensure_utc(spark)
    return TableSet(spark, warehouse_root or run_folder(spark, "maintenance"),
                    base_dir)


def _when(run_time: TimeLike, bronze: DataFrame) -> Column:
    """``run_time``, or else the newest landing time."""
    if run_time is None:
        run_time = newest(bronze, "ingestion_time")
    return F.lit(run_time).cast("timestamp")


def _route_all(change: Change, bronze: DataFrame, when: Column) -> DataFrame:
    """Write silver, rejects and gold anew from all of ``bronze``; returns
    gold."""
    routed = cleaning.route_rows(bronze, when)
    silver = change.replace(SILVER, cleaning.to_table(routed,
                                                      rules.SILVER_ROUTE))
    change.replace(REJECTS, cleaning.to_table(routed, rules.REJECT_ROUTE))
    return change.replace(GOLD_TABLE, gold.gold_snapshot(silver, when))


def rebuild_after_replay(spark: SparkSession, base_dir: str,
                         run_time: TimeLike = None,
                         max_delay_seconds: float = 3600.0,
                         warehouse_root: str | None = None) -> DataFrame:
    """Drop bronze rows that replayed batches landed again, route all others
    afresh and rebuild gold; returns gold. All four tables switch together."""
    tables = open_tables(spark, base_dir, warehouse_root)
    bronze = tables.read(BRONZE)
    when = _when(run_time, bronze)
    change = tables.change()
    kept = change.replace(BRONZE, repair.without_replays(
        bronze, max_delay_seconds).withColumn("processed", F.lit(True)))
    result = _route_all(change, kept, when)
    change.commit()
    return result


def gold_with_merged_variants(spark: SparkSession, base_dir: str,
                              run_time: TimeLike = None,
                              warehouse_root: str | None = None) -> DataFrame:
    """Route all of bronze afresh with spellings of one value merged, and
    rebuild gold; returns gold. Bronze keeps the raw values."""
    tables = open_tables(spark, base_dir, warehouse_root)
    bronze = tables.read(BRONZE)
    change = tables.change()
    result = _route_all(change, variants.with_merged_variants(bronze),
                        _when(run_time, bronze))
    change.commit()
    return result


def recover_rejected_events(spark: SparkSession, base_dir: str,
                            run_time: TimeLike = None,
                            warehouse_root: str | None = None) -> DataFrame:
    """Move rejected events to silver whose unknown gender or income is known
    from the user's accepted events; returns the events moved.

    One commit appends them to silver and marks them as deleted in the rejects,
    so neither table is rewritten and every event is in exactly one of them.
    """
    tables = open_tables(spark, base_dir, warehouse_root)
    bronze = tables.read(BRONZE)
    change = tables.change()
    moved = change.append(SILVER, repair.recovered_rejects(
        bronze, tables.read(SILVER), tables.read(REJECTS),
        _when(run_time, bronze)))
    change.delete(REJECTS, moved)
    change.commit()
    return moved


def erase_users(spark: SparkSession, base_dir: str,
                user_ids: Iterable[int] = (2999999999,),
                warehouse_root: str | None = None) -> DataFrame:
    """Remove all events of some users, raw records included, and rebuild gold;
    returns how many rows each table had, lost and kept.

    All tables are written without these users, whatever an earlier attempt
    did, and older versions written by this process are removed. Versions of
    earlier processes, and the folder ``base_dir``, are the storage owner's to
    remove: :meth:`TableSet.unused` lists the former.
    """
    tables = open_tables(spark, base_dir, warehouse_root)
    users = spark.createDataFrame([(user,) for user in sorted(set(user_ids))],
                                  "_user long")
    fields = parsing.split_fields(parsing.decode_value(F.col("value")))
    sent_by = parsing.whole_number(parsing.field(fields, 0), "bigint")
    change, counts = tables.change(), []
    for table in ("ad_messages", BRONZE, SILVER, REJECTS, ARCHIVE_TABLE):
        rows = tables.read(table)
        if table == ARCHIVE_TABLE and table not in change.tables:
            continue
        user = sent_by if table == "ad_messages" else F.col("user_id")
        kept = change.replace(table, rows.withColumn("_user", user).join(
            users, "_user", "left_anti").select(*rows.columns))
        if table != ARCHIVE_TABLE:
            counts.append((table, rows.count(), kept.count()))
        if table == SILVER:
            change.replace(GOLD_TABLE, gold.gold_snapshot(
                kept, F.current_timestamp()))
    change.commit()
    tables.remove_unused()
    return spark.createDataFrame(
        [(table, before, before - after, after)
         for table, before, after in counts],
        "table_name string, rows_before long, rows_removed long, "
        "rows_after long")


def archive_settled_bronze(spark: SparkSession, base_dir: str,
                           keep_days: int = 3,
                           warehouse_root: str | None = None) -> DataFrame:
    """Move bronze rows that are older than ``keep_days`` full days and need no
    more cleaning to an archive; returns the rows moved and kept per day.

    Archive and bronze switch in one commit, so every row is in exactly one.
    """
    tables = open_tables(spark, base_dir, warehouse_root)
    bronze = tables.read(BRONZE)
    last = newest(bronze, "ingestion_time")
    cutoff = F.date_trunc("day", F.lit(last).cast("timestamp")) - F.lit(
        dt.timedelta(days=keep_days))
    settled = materialize(repair.settled_ids(
        bronze, tables.read(SILVER), tables.read(REJECTS), cutoff))
    change = tables.change()
    moved = change.append(ARCHIVE_TABLE, bronze.join(settled, "id", "left_semi")
                          .select(*bronze.columns))
    kept = change.replace(BRONZE, bronze.join(settled, "id", "left_anti")
                          .select(*bronze.columns))
    change.commit()
    tables.remove_unused()
    day = F.to_date("ingestion_time").alias("day")
    return (moved.select(day, F.lit(1).alias("_moved"))
            .unionAll(kept.select(day, F.lit(0)))
            .groupBy("day").agg(
                F.count(F.lit(1)).alias("rows_before"),
                F.sum("_moved").alias("rows_archived"),
                F.count_if(F.col("_moved") == 0).alias("rows_kept")))
