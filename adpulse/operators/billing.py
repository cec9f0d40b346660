"""Clicks that can be charged for.

A click within a short time of the last billable click of the same user on the
same campaign is a double click or a retry and is not billed again. Whether a
click is billable so depends on all clicks before it, and one user (a bot) may
hold a large share of them, so no task follows a user click by click.

Instead each hour of clicks is summed up on its own: for every moment from
which the user's clicks may be billable again, how many clicks of the hour are
billed and when the next one may be. Only the few clicks right after the
hour's start can tell such moments apart. One short row for each hour then
suffices to follow a user through time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions import rules
from adpulse.operators.journeys import accepted_records

DAY = 86_400_000_000
BILLED = ["user_id", "advertiser", "campaign"]


def billed_from(times: np.ndarray, hours: np.ndarray, gap: int, width: int
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What follows if a click is billable, for each click that may be the
    first billable one of its hour.

    ``times`` are sorted microseconds since the start of their hour, ``hours``
    the row each belongs to. Returns the positions of those clicks, the
    position of the hour's last billable click, and the number of billable
    clicks. Neighbours with the same outcome are given once, by the latest.
    """
    n = len(times)
    keys = hours * (width + gap) + times
    following = np.searchsorted(keys, keys + gap)
    inside = following < n
    inside[inside] = hours[following[inside]] == hours[inside]
    # Leap twice as far each turn: clicks billed on the way, and the last one.
    leap = np.append(np.where(inside, following, n), n)
    billed = np.append(np.ones(n, np.int64), 0)
    last = np.arange(n + 1)
    while (leap < n).any():
        billed = billed + billed[leap]
        last = np.where(leap < n, last[leap], last)
        leap = leap[leap]
    starts = np.append(True, hours[1:] != hours[:-1])[:n]
    first = np.flatnonzero(starts | np.append(True, times[:-1] < gap)[:n])
    same = ((hours[first[1:]] == hours[first[:-1]])
            & (last[first[1:]] == last[first[:-1]])
            & (billed[first[1:]] == billed[first[:-1]]))
    first = first[~np.append(same, False)[:len(first)]]
    return first, last[first], billed[first]


def _with_outcomes(cells: DataFrame, gap: int, width: int) -> DataFrame:
    """Replace ``times`` by the lists ``until, ready, billed``."""
    kept = [f for f in cells.schema.fields if f.name != "times"]
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in kept]
                       + ["until array<bigint>", "ready array<bigint>",
                          "billed array<bigint>"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("times")
            rows = np.repeat(np.arange(batch.num_rows),
                             lists.value_lengths().to_numpy())
            start = batch.column("slice").to_numpy()[rows] * width
            at = lists.flatten().to_numpy() - start
            first, last, billed = billed_from(at, rows, gap, width)
            ends = np.searchsorted(rows[first], np.arange(batch.num_rows + 1))
            columns = [(at + start)[first], (at + start)[last] + gap, billed]
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in kept]
                + [pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                            pa.array(c, pa.int64()))
                   for c in columns],
                [f.name for f in kept] + ["until", "ready", "billed"])

    return cells.mapInArrow(run, schema)


def _followed(hours: Column) -> Column:
    """Billable clicks of each hour, from a user's hours in order."""
    start = F.struct(F.lit(-(1 << 62)).cast("long").alias("ready"),
                     F.array().cast("array<bigint>").alias("billed"))

    def step(so_far: Column, hour: Column) -> Column:
        fits = F.filter(hour["outcomes"],
                        lambda o: o["until"] >= so_far["ready"])
        return F.struct(
            F.coalesce(F.get(fits, F.lit(0))["ready"], so_far["ready"])
            .alias("ready"),
            F.concat(so_far["billed"], F.array(F.coalesce(
                F.get(fits, F.lit(0))["billed"], F.lit(0).cast("long"))))
            .alias("billed"))

    return F.aggregate(hours, start, step, lambda end: end["billed"])


def billable_clicks(records: DataFrame, min_gap_seconds: float = 120,
                    slice_seconds: int = 3600) -> DataFrame:
    """Clicks, and how many are billable, per advertiser, campaign and day.

    A user's first click on a campaign is billable, and each later one at
    least ``min_gap_seconds`` after the last billable one, across midnight
    too. Of clicks at the same time one is billable, or all without a gap.
    Clicks without a user are counted apart. NULL advertisers and campaigns
    are groups of their own. Days are UTC.

    A task holds the different times of one user's clicks on a campaign in
    ``slice_seconds``, which must divide a day; producer times are
    milliseconds, so an hour has at most 3.6 million.
    """
    width = slice_seconds * 1_000_000
    if slice_seconds < 1 or DAY % width:
        raise ValueError("slice_seconds must divide a day")
    gap = round(min_gap_seconds * 1e6)
    if gap < 0:
        raise ValueError("min_gap_seconds must not be negative")
    clicks = accepted_records(records, F.col("event_name") == rules.CLICK,
                              *BILLED)
    known = F.col("user_id").isNotNull()
    cells = clicks.groupBy(*BILLED, F.floor(F.col("_at") / width)
                           .alias("slice")).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.array_sort(F.collect_set(F.when(known, F.col("_at"))))
        .alias("times"))
    if gap:
        outcomes = F.arrays_zip("until", "ready", "billed")
        hours = _with_outcomes(cells, gap, width).groupBy(*BILLED).agg(
            F.array_sort(F.collect_list(F.struct(
                "slice", "clicks", outcomes.alias("outcomes"))))
            .alias("hours"))
        counted = F.zip_with("hours", _followed(F.col("hours")), lambda h, b:
                             F.struct(h["slice"].alias("slice"),
                                      h["clicks"].alias("clicks"),
                                      b.alias("billable")))
        cells = hours.select(*BILLED, F.explode(counted).alias("hour")
                             ).select(*BILLED, "hour.*")
    else:
        cells = cells.withColumn("billable", F.when(known, F.col("clicks"))
                                 .otherwise(0))
    day = F.date_from_unix_date(
        F.floor(F.col("slice") / (DAY // width)).cast("int"))
    unknown = F.when(known, 0).otherwise(F.col("clicks"))
    return cells.groupBy("advertiser", "campaign", day.alias("day")).agg(
        F.sum("clicks").alias("clicks"), F.sum("billable").alias("billable"),
        F.sum(F.col("clicks") - F.col("billable") - unknown)
        .alias("repeated"), F.sum(unknown).alias("unknown_user"))
