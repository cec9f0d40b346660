"""Pages that together reach the most users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from adpulse.session import materialize

PLAN = "step int, page string, users bigint, new_users bigint, " \
       "total_users bigint"


def _best_pages(visits: DataFrame, most: int, candidates: int) -> list[Row]:
    """The next pages by new users, as far as ``candidates`` can tell.

    Only the pages with the most users are followed. A page outside can never
    add more users than it has, so a choice is final while it beats the best
    page outside. The first choice always is.
    """
    ranked = visits.groupBy("page").agg(F.count(F.lit(1)).alias("users")) \
        .orderBy(F.desc("users"), "page").limit(candidates + 1).collect()
    inside, outside = ranked[:candidates], ranked[candidates:]
    if not inside:
        return []
    numbered = visits.sparkSession.createDataFrame(
        [(r.page, i) for i, r in enumerate(inside)], "page string, n int")
    # Users who saw the same candidates count as one row.
    audiences = materialize(
        visits.join(F.broadcast(numbered), "page").groupBy("user_id")
        .agg(F.array_sort(F.collect_list("n")).alias("seen"))
        .groupBy("seen").agg(F.count(F.lit(1)).alias("users")))
    gains, chosen = {i: r.users for i, r in enumerate(inside)}, []
    while gains and len(chosen) < most:
        best = min(gains, key=lambda i: (-gains[i], inside[i].page))
        if outside and ((-gains[best], inside[best].page)
                        > (-outside[0].users, outside[0].page)):
            break
        chosen.append((best, gains[best]))
        if len(chosen) < most:
            reached = F.array(*[F.lit(i) for i, _ in chosen])
            gains = dict(audiences.where(~F.arrays_overlap("seen", reached))
                         .select(F.explode("seen").alias("n"), "users")
                         .groupBy("n").agg(F.sum("users")).collect())
    return [Row(page=inside[i].page, new_users=gain) for i, gain in chosen]


def page_reach_plan(silver: DataFrame, pages: int = 20,
                    candidates: int = 1000) -> DataFrame:
    """Up to ``pages`` pages, each adding the most users to those before it.

    A page is its address up to the first ``?``; ties go to the smallest by
    code point. The plan ends early when no page adds a user. The job's driver
    holds ``candidates`` pages at a time. When these can no longer settle a
    choice, users reached so far are taken out and the pages ranked afresh, so
    the plan does not depend on that number.
    """
    if candidates < 1:
        raise ValueError("at least one candidate is needed")
    visits = materialize(
        silver.where("page_url is not null and user_id is not null")
        .select(F.substring_index("page_url", "?", 1).alias("page"),
                "user_id").distinct())
    left, plan = visits, []
    while len(plan) < pages:
        found = _best_pages(left, pages - len(plan), candidates)
        if not found:
            break
        plan += found
        if len(plan) < pages:
            reached = left.where(F.col("page").isin([r.page for r in found]))
            left = materialize(left.join(
                reached.select("user_id").distinct(), "user_id", "left_anti"))
    users = dict(visits.where(F.col("page").isin([r.page for r in plan]))
                 .groupBy("page").count().collect())
    rows, total = [], 0
    for step, row in enumerate(plan, 1):
        total += row.new_users
        rows.append((step, row.page, users[row.page], row.new_users, total))
    return silver.sparkSession.createDataFrame(rows, PLAN)
