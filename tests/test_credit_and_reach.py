"""Billable clicks, credit by removal and page plans against plain readings of
every record, on the tables and on made-up records."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from adpulse.operators import attribution, billing, reach
from adpulse.sources import tables
from test_journeys import topic  # the same records, read the same way

__all__ = ["topic"]


@pytest.mark.parametrize("gap", [0, 120, 5400])
def test_clicks_are_billed_once_within_the_gap(topic, gap):
    records, events = topic
    want, last = defaultdict(lambda: [0, 0, 0, 0]), {}
    for at, *_, user, event, adv, campaign, _ in events:
        if event != "Click":
            continue
        row = want[adv, campaign, at.date()]
        row[0] += 1
        who = user, adv, campaign
        if user is None:
            row[3] += 1
        elif who in last and at - last[who] < dt.timedelta(seconds=gap):
            row[2] += 1
        else:
            row[1] += 1
            last[who] = at
    got = billing.billable_clicks(records, gap).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in got} == dict(want)
    assert len(got) == len(want)


def test_a_burst_over_many_slices_is_followed_exactly(spark):
    """Made-up clicks of one bot, every 50 to 70 seconds for two days."""
    from records import message, record, records_frame
    seconds = [i * 60 + i * i % 11 for i in range(2880)]
    rows = [record(message("7", "Click", "Acme", "3 1", "Male", "100k+", "/p",
                           "Ohio", "US"), i, seconds=s)
            for i, s in enumerate(seconds)]
    billed, last = 0, None
    for s in seconds:
        if last is None or s - last >= 120:
            billed, last = billed + 1, s
    for width in (60, 3600, 86400):
        got = billing.billable_clicks(records_frame(spark, rows), 120, width)
        assert sum(r.billable for r in got.collect()) == billed


def _converts(steps, campaigns, without=None):
    """Chance to get from the start (None) to a conversion, by elimination."""
    order = [None, *campaigns]
    rows = []
    for state in order:
        out = steps[state]
        total = sum(out.values())
        row = [Fraction(int(state == other)) for other in order] + [
            Fraction(out["converted"], total)]
        for i, other in enumerate(order):
            if other is not None and other != without:
                row[i] -= Fraction(out[other], total)
        rows.append(row)
    for i in range(len(rows)):
        pivot = next(j for j in range(i, len(rows)) if rows[j][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for j in range(len(rows)):
            if j != i and rows[j][i]:
                f = rows[j][i]
                rows[j] = [a - f * b for a, b in zip(rows[j], rows[i])]
    return rows[0][-1]


def test_credit_follows_conversions_lost_without_a_campaign(topic):
    records, events = topic
    paths, done = defaultdict(list), defaultdict(list)
    for at, *_, user, event, adv, campaign, _ in events:
        if user is None or adv is None:
            continue
        if event == "Downstream Conversion":
            done[adv].append((paths.pop((user, adv), []), "converted"))
        elif event in ("Impression", "Click") and campaign is not None:
            paths[user, adv].append(campaign)
    for (_, adv), path in paths.items():
        done[adv].append((path, "lost"))
    want = {}
    for adv, ended in done.items():
        steps, touches = defaultdict(Counter), Counter()
        for path, end in ended:
            touches.update(path)
            for a, b in zip([None, *path], [*path, end]) if path else ():
                steps[a][b] += 1
        won = sum(bool(path) for path, end in ended if end == "converted")
        if not won:
            want |= {(adv, c): (n, None, 0) for c, n in touches.items()}
            continue
        campaigns = sorted(touches)[:]
        p = _converts(steps, campaigns)
        effect = {c: 1 - _converts(steps, campaigns, c) / p
                  for c in campaigns}
        want |= {(adv, c): (touches[c], float(effect[c]), float(
            won * effect[c] / sum(effect.values()))) for c in campaigns}
    for size in (40, 1_000_000):
        got = {(r.advertiser, r.campaign): tuple(r[2:]) for r in
               attribution.campaign_removal_effect(records, size).collect()}
        assert got.keys() == want.keys()
        for key, row in got.items():
            assert row == pytest.approx(want[key], abs=1e-9), key


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_pages_add_the_most_new_users(spark, data_root, folder):
    if not os.path.isdir(os.path.join(data_root, folder)):
        pytest.skip(f"no {folder} tables")
    silver = tables.silver(spark, os.path.join(data_root, folder))
    users = defaultdict(set)
    for url, user in silver.select("page_url", "user_id").collect():
        if url is not None and user is not None:
            users[url.split("?")[0]].add(user)
    want, seen = [], set()
    while len(want) < 12:
        page = min(users, key=lambda p: (-len(users[p] - seen), p))
        new = len(users[page] - seen)
        if not new:
            break
        seen |= users[page]
        want.append((len(want) + 1, page, len(users[page]), new, len(seen)))
    for candidates in (3, 1000):
        plan = reach.page_reach_plan(silver, 12, candidates)
        assert [tuple(r) for r in plan.orderBy("step").collect()] == want


def test_a_plan_ends_when_every_user_is_reached(spark):
    silver = spark.createDataFrame(
        [("/b?x=1", 1), ("/b", 1), ("/b?", 2), ("/a", 2), ("/a", 1), ("", 3),
         (None, 4), ("/c", None)], "page_url string, user_id long")
    rows = reach.page_reach_plan(silver, 5, 1).collect()
    assert [tuple(r) for r in rows] == [(1, "/a", 2, 2, 2), (2, "", 1, 1, 3)]
    assert not reach.page_reach_plan(silver.limit(0)).collect()
