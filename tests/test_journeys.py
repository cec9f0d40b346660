"""Conversions, exposure and visits against a plain reading of every record:
on the tables, and on made-up records with equal times and one very active
user, cut into slices of a few rows."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest

from adpulse.operators import gold, journeys
from adpulse.sources import tables
from pyspark.sql import functions as F
from records import message, record, records_frame
from test_topic_oracle import parse

DAY = dt.timedelta(days=1)


def _made_up(spark):
    """A third of the records belong to one user; times are whole minutes, so
    many are equal; some records are stored twice."""
    pick = random.Random(11)
    rows = []
    for offset in range(1500):
        user = pick.choice(["7", *map(str, range(20)), *["7"] * 10, "n/a"])
        rows.append(record(message(
            user, pick.choice(["Impression"] * 3 + ["Click", "click",
                                                    "Downstream Conversion"]),
            pick.choice(["Acme", "Globex", "acme"]), f"{pick.randrange(4)} 1",
            pick.choice(["Male", "unknown", "Female", ""]), "100k+",
            f"/p{pick.randrange(9)}", "Ohio", "US"),
            offset, partition=pick.randrange(3),
            seconds=60 * pick.randrange(8000)))
    rows += rows[::50] + [record("5\tClick", 9000), record(None, 9001)]
    return records_frame(spark, rows)


@pytest.fixture(scope="module", params=["made up", "sf0.001", "odd"])
def topic(request, spark, data_root):
    if request.param == "made up":
        records = _made_up(spark)
    else:
        folder = os.path.join(data_root, request.param)
        if not os.path.isdir(folder):
            pytest.skip(f"no {request.param} tables")
        records = tables.topic_records(spark, folder)
    events = []
    for r in {(r.topic, r.partition, r.offset): r
              for r in records.collect()}.values():
        user, event, adv, campaign, gender, income, page, region, _ = \
            parse(r.value)[2]
        if "unknown" not in (gender, income) and region != "undefined":
            events.append((r.timestamp, r.topic, r.partition, r.offset, user,
                           event, adv, campaign, page))
    return records.repartition(4), sorted(events)


def _rows(frame):
    return Counter(map(tuple, frame.collect()))


def test_conversions_and_their_clicks(topic):
    records, events = topic
    want, last = [], {}
    clicks = defaultdict(list)
    for at, *key, user, event, adv, campaign, _ in events:
        if event == "Click" and None not in (user, adv):
            clicks[user, adv].append((at, *key, campaign))
    for at, *key, user, event, adv, _, _ in events:
        if event == "Downstream Conversion":
            last = max((c for c in clicks[user, adv]
                        if at - 3 * DAY <= c[0] <= at), default=None)
            want.append((*key, user, adv, at, *(
                (last[2], last[3], last[0], last[4],
                 (at - last[0]).total_seconds()) if last else [None] * 5)))
    for size in (40, 1_000_000):
        got = journeys.attribute_conversions(records, rows_per_slice=size)
        assert _rows(got) == Counter(want)


def test_clicks_by_exposure(topic):
    records, events = topic
    seen, want = Counter(), defaultdict(lambda: [0, 0])
    for *_, user, event, adv, _, _ in events:
        if None not in (user, adv) and event in ("Impression", "Click"):
            seen[user, adv] += event == "Impression"
            want[adv, seen[user, adv]][event == "Click"] += 1
    got = _rows(journeys.click_rate_by_exposure(records, rows_per_slice=40))
    assert got == Counter((*k, i, c, c / i if i else None)
                          for k, (i, c) in want.items())


def test_visits(topic):
    records, events = topic
    visits = defaultdict(list)
    for at, *_, user, event, adv, _, page in events:
        if user is not None:
            if not visits[user] or at - visits[user][-1][-1][0] \
                    > dt.timedelta(minutes=30):
                visits[user].append([])
            visits[user][-1].append((at, event, adv, page))
    want = Counter()
    for user, own in visits.items():
        for v in own:
            names = Counter(e for _, e, _, _ in v)
            want[user, v[0][0], v[-1][0], len(v), names["Impression"],
                 names["Click"], names["Downstream Conversion"],
                 len({a for _, _, a, _ in v} - {None}), v[0][3], v[-1][3]] += 1
    assert _rows(journeys.user_sessions(records, rows_per_slice=40)) == want


def test_last_day_of_the_history_is_the_snapshot(spark, sf0001):
    silver = tables.silver(spark, sf0001)
    history = gold.daily_history(silver)
    last = history.agg(F.max("day")).first()[0]
    snapshot = gold.gold_snapshot(silver, F.lit(None)).drop("agg_time")
    assert _rows(history.where(F.col("day") == last).drop("day")) \
        == _rows(snapshot)
    # Rows of a later day change no earlier day.
    earlier = gold.daily_history(silver.where(F.to_date("cleaning_time")
                                              < F.lit(last)))
    assert _rows(earlier) == _rows(history.where(F.col("day") < last))
    assert gold.daily_history(silver.where("false")).count() == 0
