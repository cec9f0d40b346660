"""Ranked search, word runs and even shards against brute force, on texts made
up for the tests: NULLs, empty and long texts, ties, repeated rows and ids."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adpulse.llm import balanced_shards, ball_tree_search, periodic_runs
from adpulse.llm.queries import periodic_run_summary

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = ["Apfel", "birne", "Éclair", "x1", "lemon", "ou", "na", "te"] + [
    f"rare{i}" for i in range(60)]


def _text(seed: int, size: int) -> str:
    pick = random.Random(seed)
    return " ".join(WORDS[min(67, int(pick.expovariate(0.1)))]
                    for _ in range(size))


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, _text(i % 150, 5 + i % 40)) for i in range(400)]
    rows += [(900, None), (901, ""), (902, "..."), (903, _text(3, 5000)),
             (7, _text(7, 12)), (None, "lemon lemon"), (904, "RARE9,rare9")]
    return spark.createDataFrame(
        [(i, t, "clash", 1.0) for i, t in rows],
        "doc_id long, text string, term string, score double").repartition(5)


def _ranked(documents, queries, k):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    terms = [(i, Counter(TERM.findall((t or "").translate(lower))))
             for i, t in documents if i is not None]
    terms = [(i, c, c.total()) for i, c in terms if c]
    total = sum(n for _, _, n in terms)
    holders = Counter(t for _, c, _ in terms for t in c)
    rows = []
    for name, text in queries:
        asked = Counter(TERM.findall((text or "").translate(lower)))
        scores = []
        for i, held, n in terms:
            damping = 25 + 75 * n * len(terms) // total
            score = sum(times * math.floor(1000 * math.log(
                (2 * len(terms) + 2) / (2 * holders[t] + 1)))
                * (10**9 * held[t] // (1000 * held[t] + 8 * damping))
                for t, times in asked.items() if t in held)
            if score > 0:
                scores.append((-score, i))
        rows += [(name, rank, i, -score) for rank, (score, i)
                 in enumerate(sorted(scores)[:k], 1)]
    return Counter(rows)


@pytest.mark.parametrize("tree_rows", [16, 8192])
def test_ranking_equals_brute_force(spark, documents, tree_rows):
    queries = [(1, "lemon x1 x1 ÉCLAIR"), (2, _text(3, 12)), (3, None),
               (4, ""), (5, "nowhere"), (None, "rare9 lemon"),
               (2, "rare20"), (2, "rare20"), (6, "apfel " * 50)]
    asked = spark.createDataFrame(queries, "item_id long, text string")
    got = ball_tree_search.rank_documents(documents, asked, k=7,
                                          tree_rows=tree_rows, slots=3)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    rows = documents.select("doc_id", "text").collect()
    assert Counter(map(tuple, got.collect())) == _ranked(rows, queries, 7)


def test_ranking_of_empty_tables(spark, documents):
    none = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "lemon")], "item_id long, text string")
    assert ball_tree_search.rank_documents(none, asked).count() == 0
    assert ball_tree_search.rank_documents(
        documents, asked.where("false")).count() == 0


def _brute_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            stop = start
            while stop < len(words) - period \
                    and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            if length >= max(6, 4 * period) and not any(
                    all(words[i] == words[i + p]
                        for i in range(start, start + length - p))
                    for p in range(1, period)):
                found.append((start, length, period))
            start = max(stop, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_of_generated_sequences():
    pick = random.Random(5)
    for _ in range(1500):
        words = [pick.randrange(3) for _ in range(pick.randrange(2, 30))]
        unit = [pick.randrange(4) for _ in range(pick.randrange(1, 7))]
        at = pick.randrange(len(words))
        words[at:at] = (unit * 8)[:pick.randrange(7 * len(unit))]
        assert list(map(tuple, periodic_runs.runs_of(words).tolist())) \
            == _brute_runs(words)


def test_runs_and_collapsed_texts(spark):
    texts = [None, "", " \n", "a b c", "a " * 6, "a " * 5, "x a b\ta b a b a b",
             "go on " * 4 + "end end end end end end", _text(1, 700),
             " ".join(["deep"] * 3000), "a b c d " * 900 + "a a a a a a"]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(4, "a " * 6, 1),
                                                       (None, "b " * 7, 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, runs int"
                                  ).coalesce(2)
    got = periodic_run_summary(frame).collect()
    want = []
    for number, text, _ in rows:
        words = (text or "").split()
        runs = _brute_runs(words)
        gone = {i for start, length, period in runs
                for i in range(start + period, start + length)}
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]),
                   default=(None,) * 3)
        lines = "".join("%d,%d,%d\n" % run for run in runs)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        want.append((number, len(runs), *best,
                     1000 * best[1] // best[2] if runs else None,
                     hashlib.sha256(lines.encode()).hexdigest(),
                     hashlib.sha256(kept.encode()).hexdigest()))
    assert Counter(map(tuple, got)) == Counter(want)
    assert periodic_runs.find_runs(frame.where("false")).count() == 0


def _shards(rows):
    by_shard = defaultdict(list)
    for row in rows:
        by_shard[row.shard].append(row.slot)
    for slots in by_shard.values():
        assert sorted(slots) == list(range(len(slots)))
    return {shard: len(slots) for shard, slots in by_shard.items()}


def test_shards_are_even_and_keep_groups_together(spark):
    # A third of the rows in one group, pairs, triples, and rows without links.
    rows = spark.range(1001).select(
        "id", F.when(F.col("id") % 3 == 0, -1).when(
            F.col("id") < 600, F.floor(F.col("id") / 5)).alias("group"),
        F.lit("x").alias("slot"))
    dealt = balanced_shards.assign_shards(rows, ["group"], shards=8).collect()
    assert sorted(r.id for r in dealt) == list(range(1001))
    assert sorted(_shards(dealt).values()) == [125] * 7 + [126]
    groups = defaultdict(set)
    for row in dealt:
        groups[row.group].add(row.shard)
    assert len(groups[-1]) <= 4  # 334 rows need three shards
    cut = [g for g, shards in groups.items()
           if g not in (None, -1) and len(shards) > 1]
    assert len(cut) <= 4


def test_shards_follow_several_links(spark):
    rows = spark.createDataFrame(
        [(i, i // 2, (i + 1) // 2 if i % 8 else None) for i in range(64)],
        "id long, text long, host long")
    dealt = balanced_shards.assign_shards(rows, ["text", "host"], 4, rounds=8)
    found = dealt.collect()
    assert set(_shards(found).values()) == {16}
    pairs = defaultdict(set)
    for row in found:
        pairs[row.text].add(row.shard)
    assert sum(len(s) > 1 for s in pairs.values()) < 16


def test_shards_of_odd_tables(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)],
                                 "id long, link string")
    assert _shards(balanced_shards.assign_shards(rows, ["link"], 8).collect()
                   ) == {0: 1, 1: 1, 2: 1}
    assert balanced_shards.assign_shards(rows.where("false"), ["link"]
                                         ).count() == 0
    with pytest.raises(ValueError):
        balanced_shards.assign_shards(rows, [])
