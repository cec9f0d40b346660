"""Running aggregates over rows with a smaller ordering key, without letting a
large group land in one task.

Questions like "the greatest timestamp among earlier offsets of this
partition", "the previous offset" or "how many earlier rows share this
payload" are running aggregates. A plain window partitioned by the group (or
not partitioned at all) sends each whole group to one task, and one topic
partition or one payload may hold a third of all rows.

Instead, every group's key range is cut into slices:

* with ``slice_width`` the slice is ``key div slice_width``: for dense
  integer keys such as offsets or serial ids a slice then holds at most
  ``slice_width`` distinct keys, and no statistics pass is needed;
* otherwise the width is fitted per group from its min, max and count (one
  small aggregation) so that a slice holds about ``rows_per_slice`` rows.

Then one shuffle clusters rows by (group, slice). On that clustering a window
computes the aggregate inside each slice and a partial aggregation the total
of each slice; a window over the (few) slices of each group turns those
totals into "everything in earlier slices", which is joined back. The answer
combines both parts. Ordering keys must be integral; rows with equal keys do
not see each other ("smaller" is strict) unless further columns order them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_SLICE = 1_000_000

_ALL = "_adpulse_all"


def _null_safe_match(left: DataFrame, right: DataFrame, keys: list[str],
                     prefix: str) -> Column:
    return reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(right[f"{prefix}{k}"]) for k in keys])


def with_slices(df: DataFrame, group_cols: list[str], order_col: str,
                rows_per_slice: int = DEFAULT_ROWS_PER_SLICE,
                first_values: dict[str, str] | None = None,
                min_group_rows: int = 1,
                slice_width: int | None = None
                ) -> tuple[DataFrame, list[str]]:
    """Add ``_slice``; with fitted slices also the group's ``_first_order``
    and the requested ``first_values`` (value columns taken at the smallest
    key). Groups with fewer than ``min_group_rows`` rows are dropped.

    Returns the sliced frame and the group columns to use downstream (a
    constant column stands in when ``group_cols`` is empty).
    """
    if rows_per_slice < 1 or (slice_width is not None and slice_width < 1):
        raise ValueError("slices must hold at least one row")
    groups = list(group_cols)
    if not groups:
        df = df.withColumn(_ALL, F.lit(0))
        groups = [_ALL]
    order = F.col(order_col).cast("bigint")
    first_values = first_values or {}
    if slice_width is not None and not first_values and min_group_rows <= 1:
        return df.withColumn("_slice", F.floor(order / F.lit(slice_width))
                             .cast("bigint")), groups
    stats = df.groupBy(*groups).agg(
        F.min(order).alias("_first_order"),
        F.max(order).alias("_last_order"),
        F.count(F.lit(1)).alias("_rows"),
        *[F.min_by(F.col(src), order).alias(out)
          for out, src in first_values.items()])
    if min_group_rows > 1:
        stats = stats.where(F.col("_rows") >= F.lit(min_group_rows))
    if slice_width is not None:
        width = F.lit(slice_width).cast("bigint")
    else:
        slices_needed = F.ceil(F.col("_rows") / F.lit(rows_per_slice))
        span = (F.col("_last_order") - F.col("_first_order")
                ).cast("double") + 1
        width = F.greatest(F.ceil(span / slices_needed), F.lit(1))
    stats = stats.withColumn("_width", width.cast("bigint"))
    stats = stats.select(*[F.col(g).alias(f"_s_{g}") for g in groups],
                         "_first_order", "_width", *first_values.keys())
    joined = df.join(stats, _null_safe_match(df, stats, groups, "_s_"),
                     "inner").drop(*[f"_s_{g}" for g in groups])
    sliced = joined.withColumn(
        "_slice", F.floor((order - F.col("_first_order")) / F.col("_width"))
        .cast("bigint")).drop("_width")
    return sliced, groups


def prior_aggregates(df: DataFrame, group_cols: list[str], order_col: str,
                     max_of: dict[str, str] | None = None,
                     count_as: str | None = None,
                     rows_per_slice: int = DEFAULT_ROWS_PER_SLICE,
                     first_values: dict[str, str] | None = None,
                     min_group_rows: int = 1,
                     slice_width: int | None = None,
                     then_by: list[str] | None = None,
                     counted: str | None = None) -> DataFrame:
    """For every row, aggregates over rows of its group with a smaller key.

    ``max_of`` maps output column -> value column: the greatest value among
    earlier rows (NULL for the first row). ``count_as`` names a column with
    the number of earlier rows. ``first_values`` maps output column -> value
    column taken from the group's row with the smallest key; the smallest
    key itself is then ``_first_order``. Groups smaller than
    ``min_group_rows`` are left out of the result. ``then_by`` lists columns
    that put rows with equal keys in order; ``counted`` names a boolean column
    of the rows that ``count_as`` counts.
    """
    max_of = max_of or {}
    one = F.lit(1) if counted is None else F.when(F.col(counted), F.lit(1))
    sliced, groups = with_slices(df, group_cols, order_col, rows_per_slice,
                                 first_values, min_group_rows, slice_width)
    # A struct is never NULL, so plain equality on it also matches groups whose
    # columns are NULL. The one large shuffle clusters by it; the window, the
    # slice totals and the join all need just that clustering and reuse it.
    key = "_slice_key"
    clustered = sliced.withColumn(key, F.struct(*groups, "_slice")
                                  ).repartition(key)

    totals = [F.max(src).alias(f"_smax_{out}") for out, src in max_of.items()]
    if count_as:
        totals.append(F.count(one).alias("_scount"))
    earlier_slices = Window.partitionBy(
        *[F.col(key)[g] for g in groups]).orderBy(
        F.col(key)["_slice"]).rowsBetween(Window.unboundedPreceding, -1)
    before = clustered.groupBy(key).agg(*totals).select(
        key,
        *[F.max(f"_smax_{out}").over(earlier_slices).alias(f"_before_{out}")
          for out in max_of],
        *([F.coalesce(F.sum("_scount").over(earlier_slices), F.lit(0))
           .alias("_before_count")] if count_as else []))

    inside = Window.partitionBy(key).orderBy(
        F.col(order_col).cast("bigint"), *(then_by or []))
    inside = (inside.rowsBetween if then_by else inside.rangeBetween)(
        Window.unboundedPreceding, -1)
    out = clustered
    for name, src in max_of.items():
        out = out.withColumn(f"_in_{name}", F.max(src).over(inside))
    if count_as:
        out = out.withColumn("_in_count", F.count(one).over(inside))
    out = out.join(before, key, "left")
    for name in max_of:
        out = out.withColumn(name, F.greatest(F.col(f"_in_{name}"),
                                              F.col(f"_before_{name}")))
    if count_as:
        out = out.withColumn(count_as, (F.col("_in_count")
                                        + F.col("_before_count"))
                             .cast("bigint"))
    drop = [c for c in out.columns
            if c in ("_slice", key, _ALL) or c.startswith("_before_")
            or c.startswith("_in_")]
    return out.drop(*drop)
