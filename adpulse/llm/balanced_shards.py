"""Even shards that keep linked documents together, by label propagation.

Documents are linked if they share a value of a link column, such as a hash of
the text or the host of a page. Every round, each document asks for the shard
where most of its linked documents are, and the shards take as many documents
as their quota allows, whole groups first. Documents without links, and those
that found no room, fill what is left. Rounds go on while fewer links are cut.

Only column functions run here. A group is never gathered: its documents are
counted by shard, and places are given out by position in a distributed sort,
so one group may hold any share of the documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.common import stage

#: Position of a row: the partition above these bits, the row in it below.
ROW_BITS = 33


def numbered(rows: DataFrame, order: list[Column | str], name: str
             ) -> DataFrame:
    """``rows``, written in ``order``, with their position from 0 in ``name``.

    A range sort deals the rows to partitions and the counts of the partitions
    give each its first position, so no task sees more than its part.
    """
    at = F.col("_at")
    written = stage(rows.orderBy(*order).withColumn(
        "_at", F.monotonically_increasing_id()))
    part = F.shiftright(at, ROW_BITS)
    sizes = written.groupBy(part.alias("_part")).agg(
        F.count("*").alias("_rows"))
    first = sizes.select("_part", (F.sum("_rows").over(
        Window.orderBy("_part")) - F.col("_rows")).alias("_first"))
    return (written.withColumn("_part", part).join(first, "_part")
            .withColumn(name, F.col("_first") + at.bitwiseAND(
                F.lit((1 << ROW_BITS) - 1)))
            .drop("_part", "_first", "_at"))


def _quotas(rows: int, shards: int) -> list[int]:
    return [rows // shards + (shard < rows % shards)
            for shard in range(shards)]


def _longs(values: list[int]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<long>")


def _wishes(rows: DataFrame, links: list[str]) -> DataFrame:
    """Each row with ``_wish``, the shard that holds most rows of its largest
    group there (NULL without links), and ``_pull``, how many rows that is."""
    for link in links:
        here = (rows.where(F.col(link).isNotNull()).groupBy(link, "shard")
                .agg(F.count("*").alias("_here")))
        # Equal counts: any of the shards, but the same for the whole group.
        best = F.max(F.struct("_here", F.xxhash64(link, "shard").alias("_tie"),
                              "shard"))
        homes = stage(here.groupBy(link).agg(
            best.alias(f"_home_{link}"), F.sum("_here").alias("_all"))
            .where("_all > 1").drop("_all"))
        rows = rows.join(homes, link, "left")
    homes = [F.col(f"_home_{link}") for link in links]
    best = F.greatest(*homes) if len(homes) > 1 else homes[0]
    return (rows.withColumn("_wish", best["shard"])
            .withColumn("_pull", F.coalesce(best["_here"], F.lit(0)))
            .drop(*[f"_home_{link}" for link in links]))


def _cut(rows: DataFrame, links: list[str]) -> int:
    """How many times groups continue in a further shard."""
    return sum(rows.where(F.col(link).isNotNull()).groupBy(link)
               .agg((F.count_distinct("shard") - 1).alias("n"))
               .agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
               for link in links)


def _placed(rows: DataFrame, links: list[str], shards: int, total: int
            ) -> DataFrame:
    """Give every row a shard: its wish, as long as there is room."""
    quotas = _quotas(total, shards)
    ranked = stage(numbered(rows, [
        F.col("_wish").asc_nulls_last(), F.desc("_pull"), *links, "_row"],
        "_place"))
    asked = {r[0]: r[1] for r in ranked.groupBy("_wish").count().collect()}
    claims = [asked.get(shard, 0) for shard in range(shards)]
    before = [sum(claims[:s]) for s in range(shards + 1)]
    taken = [min(c, q) for c, q in zip(claims, quotas)]
    spare = [sum(claims[:s]) - sum(taken[:s]) for s in range(shards + 1)]
    room = [sum(quotas[:s + 1]) - sum(taken[:s + 1]) for s in range(shards)]
    # Rows without a wish, or beyond the quota of it, queue for what is left.
    wish = F.coalesce("_wish", F.lit(shards))
    rank = F.col("_place") - F.get(_longs(before), wish)
    fits = rank < F.get(_longs(taken + [0]), wish)
    queue = (rank - F.get(_longs(taken + [0]), wish)
             + F.get(_longs(spare), wish))
    left = F.size(F.filter(_longs(room), lambda last: last <= queue))
    return ranked.withColumn("shard", F.when(fits, wish).otherwise(left)
                             .cast("int")).drop("_place", "_wish", "_pull")


def assign_shards(documents: DataFrame, links: list[str], shards: int = 8,
                  rounds: int = 8) -> DataFrame:
    """``documents`` with ``shard`` (from 0) and ``slot``, the position in it.

    The numbers of rows in any two shards differ by one at most, and slots have
    no gaps. Rows that share a value in one of the ``links`` columns are kept
    together as far as that allows; NULL links nothing. Repeated rows are rows
    of their own. An empty table gives an empty result. All columns are
    written and sorted each round, so pass keys rather than texts. Columns
    called ``shard`` or ``slot`` are replaced.
    """
    if shards < 1 or not links:
        raise ValueError("at least one shard and one link column are needed")
    rows = stage(documents.drop("shard", "slot").withColumn(
        "_row", F.monotonically_increasing_id()))
    total = rows.count()
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("_row"), F.lit(shards))
                           .cast("int"))
    best = None
    for _ in range(rounds):
        moved = stage(_placed(_wishes(rows, links), links, shards, total))
        cut = _cut(moved, links)
        if best is not None and cut >= best:
            break
        rows, best = moved, cut
        if not cut:
            break
    ordered = numbered(rows, ["shard", *links, "_row"], "slot")
    first = reduce(lambda sums, n: sums + [sums[-1] + n],
                   _quotas(total, shards), [0])
    return ordered.withColumn(
        "slot", F.col("slot") - F.get(_longs(first), F.col("shard"))
    ).drop("_row")
