"""Slice-based running aggregates and block-wise audience overlap, checked
against brute force on small generated data with a hot group and NULLs."""

from __future__ import annotations

import itertools
import random
import tracemalloc

import pandas as pd

from adpulse.operators import audience, ordered, quality
from adpulse.sources.schemas import SILVER
from records import T0, bronze_frame, bronze_row


def _brute_prior(rows):
    """rows: (group, key, value) -> {(group, key): (prior_max, prior_count)}"""
    out = {}
    for g, k, _ in rows:
        earlier = [v for g2, k2, v in rows if g2 == g and k2 < k]
        out[(g, k)] = (max(earlier) if earlier else None, len(earlier))
    return out


def test_prior_aggregates_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for key in range(400):  # one hot group holding most rows
        rows.append(("hot", key * 3 + rng.randint(0, 2), rng.randint(0, 999)))
    for g in ["a", "b", None]:
        for key in rng.sample(range(1000), 15):
            rows.append((g, key, rng.randint(0, 999)))
    df = spark.createDataFrame(rows, "g string, k long, v long")
    got = ordered.prior_aggregates(df, ["g"], "k", max_of={"pm": "v"},
                                   count_as="pc", rows_per_slice=7).collect()
    want = _brute_prior(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.pm, r.pc) == want[(r.g, r.k)]


def test_global_running_max_uses_many_slices(spark):
    rows = [bronze_row(i, seconds=(i * 37) % 101) for i in range(1, 300)]
    got = {r.id: r.lag_seconds for r in quality.out_of_order_bronze_rows(
        bronze_frame(spark, rows), rows_per_slice=10).collect()}
    best, want = None, {}
    for i in range(1, 300):
        t = (i * 37) % 101
        if best is not None and t < best:
            want[i] = float(best - t)
        best = t if best is None else max(best, t)
    assert got == want


def test_replay_copy_numbers_with_a_hot_all_null_payload(spark):
    rows = [bronze_row(i, event_name=None, advertiser=None, campaign=None,
                       gender=None, income=None, region=None, country=None,
                       user_id=None, page_url=None, seconds=i)
            for i in range(1, 60)]
    rows += [bronze_row(100), bronze_row(101, seconds=30)]
    got = {r.id: (r.first_id, r.copy_number, r.delay_seconds)
           for r in quality.replayed_bronze_batches(
               bronze_frame(spark, rows), rows_per_slice=4).collect()}
    assert got[101] == (100, 2, 30.0)
    assert got[59] == (1, 59, 58.0)
    assert 1 not in got and 100 not in got
    assert len(got) == 59


def test_overlap_matches_brute_force(spark):
    rng = random.Random(5)
    advertisers = [f"adv{i}" for i in range(9)] + ["Ädv", "adv 1"]
    members = {a: set(rng.sample(range(300), rng.randint(20, 120)))
               for a in advertisers}
    members["adv0"].add(999)  # a bot-like user reaching every advertiser
    for a in advertisers:
        members[a].add(999)
    rows = [(i, u, "Click", a, 1, "Male", "100k+", "/p", "L", T0, False)
            for i, (a, u) in enumerate((a, u) for a in advertisers
                                       for u in members[a])]
    rows.append((10**6, None, "Click", "adv0", 1, "Male", "x", "/p", "L", T0,
                 False))
    silver = spark.createDataFrame(rows, SILVER)
    got = {(r.advertiser_a, r.advertiser_b): (r.shared, r.users_a, r.users_b,
                                              round(r.jaccard, 12))
           for r in audience.advertiser_audience_overlap(
               silver, min_shared=20, users_per_block=37).collect()}
    want = {}
    for a, b in itertools.combinations(sorted(advertisers), 2):
        shared = len(members[a] & members[b])
        if shared >= 20:
            union = len(members[a] | members[b])
            want[(a, b)] = (shared, len(members[a]), len(members[b]),
                            round(shared / union, 12))
    assert got == want


def test_overlap_memory_is_not_quadratic_in_advertisers():
    names = [f"adv{i:05d}" for i in range(8000)]
    block = pd.DataFrame({"advertiser": names,
                          "user_id": [i // 2 for i in range(8000)]})
    tracemalloc.start()
    found = audience._block_overlaps(block)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(zip(found.advertiser_a, found.advertiser_b, found.shared)) \
        == [(names[i], names[i + 1], 1) for i in range(0, 8000, 2)]
    assert peak < 100e6


def test_overlap_memory_is_not_the_number_of_pairs():
    # One user reaches all 5,000 advertisers, so every pair shares a user.
    block = pd.DataFrame({"advertiser": [f"adv{i:05d}" for i in range(5000)],
                          "user_id": 1})
    tracemalloc.start()
    pairs = shared = 0
    for found in audience._group_overlaps(iter([block[:3000], block[3000:]])):
        assert (found.advertiser_a < found.advertiser_b).all()
        pairs, shared = pairs + len(found), shared + found.shared.sum()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert pairs == shared == 5000 * 4999 // 2
    assert peak < 150e6
