"""Word sequences that repeat over and over, found with suffix trees.

A run is a stretch of words with a smallest period that neither neighbour
continues, such as the five-fold "buy now and" of a broken page. By the runs
theorem, every run holds a Lyndon root: from some position, the next suffix
that is smaller (or, for the other half of the runs, greater) starts exactly one
period later. So each position gives two candidates, and the longest common
extensions to the right and to the left of a candidate pair tell how far its run
reaches.

Extensions are answered in constant time. A suffix tree, built by Ukkonen's
algorithm, is walked once; the shallowest node passed between two leaves of that
Euler tour is their lowest common ancestor, and its depth the length of the
common words. A second tree over the reversed words answers to the left.

Trees are built only for stretches that can hold a run: inside a run of four or
more periods every three successive words occur three times or more.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import map_arrow

FOUND = ("n_words long, runs array<struct<start:long,length:long,"
         "period:long>>, collapsed string")


class Extensions:
    """Longest common extensions of the suffixes of a word sequence."""

    def __init__(self, words: list[int]):
        """``words`` are numbers from 0."""
        self.size = len(words)
        suffixes, shared = self._tour(words + [-1])
        self.rank = np.empty(self.size + 1, np.int64)
        self.rank[suffixes] = np.arange(self.size + 1)
        # lowest[j][r]: the least of 2**j values from r on
        self.lowest = [np.array(shared, np.int32)]
        while 2 << len(self.lowest) - 1 <= len(shared):
            last, step = self.lowest[-1], 1 << len(self.lowest) - 1
            self.lowest.append(np.minimum(last[:-step], last[step:]))

    @staticmethod
    def _tour(words: list[int]) -> tuple[list[int], list[int]]:
        """Suffixes in rising order, and how many words each shares with the
        one before. The last word must occur nowhere else."""
        size = len(words)
        first, end, link, below = [0], [0], [0], [{}]
        node, edge, along, waiting = 0, 0, 0, 0
        for i, word in enumerate(words):
            unlinked = 0
            waiting += 1
            while waiting:
                if not along:
                    edge = i
                child = below[node].get(words[edge])
                if child is None:
                    below[node][words[edge]] = len(first)
                    first.append(i)
                    end.append(size)
                    link.append(0)
                    below.append(None)
                    if unlinked:
                        link[unlinked] = node
                    unlinked = node
                else:
                    start = first[child]
                    length = min(end[child], i + 1) - start
                    if along >= length:
                        edge += length
                        along -= length
                        node = child
                        continue
                    if words[start + along] == word:
                        along += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    split = len(first)
                    below[node][words[edge]] = split
                    first += [start, i]
                    end += [start + along, size]
                    link += [0, 0]
                    first[child] = start + along
                    below += [{word: split + 1, words[start + along]: child},
                              None]
                    if unlinked:
                        link[unlinked] = split
                    unlinked = split
                waiting -= 1
                if node:
                    node = link[node]
                elif along:
                    along -= 1
                    edge = i - waiting + 1
        suffixes, shared, shallowest = [], [], 0
        path = [(0, 0, 0)]
        while path:
            node, depth, above = path.pop()
            shallowest = min(shallowest, above)
            children = below[node]
            if children is None:
                suffixes.append(size - depth)
                shared.append(shallowest)
                shallowest = size
                continue
            for word in sorted(children, reverse=True):
                child = children[word]
                path.append((child, depth + end[child] - first[child], depth))
        return suffixes, shared

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many words the suffixes from ``one`` and ``other`` share;
        they must differ."""
        a, b = self.rank[one], self.rank[other]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        shared = np.empty(len(low), np.int64)
        for j in np.unique(level):
            at = level == j
            shared[at] = np.minimum(self.lowest[j][low[at]],
                                    self.lowest[j][high[at] - (1 << j)])
        return shared

    def next_beyond(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of positions: each suffix, and the next one that is smaller;
        then each suffix and the next one that is greater."""
        ranks = self.rank[:-1].tolist()
        pairs: list[int] = []
        for order in (ranks, [-r for r in ranks]):
            open_: list[int] = []
            for i, rank in enumerate(order):
                while open_ and order[open_[-1]] > rank:
                    pairs += (open_.pop(), i)
                open_.append(i)
        both = np.array(pairs, np.int64).reshape(-1, 2)
        return both[:, 0], both[:, 1]


def runs_of(words: list[int], least_length: int = 6, least_periods: int = 4
            ) -> np.ndarray:
    """``(start, length, period)`` of the runs of a word sequence, sorted
    by start and then period."""
    right, left = Extensions(words), Extensions(words[::-1])
    one, other = right.next_beyond()
    period = other - one
    ahead = right.common(one, other)
    behind = left.common(len(words) - one, len(words) - other)
    found = np.stack([one - behind, period, period + ahead + behind], 1)
    return np.unique(found[found[:, 2] >= np.maximum(
        least_length, least_periods * period)], axis=0)[:, [0, 2, 1]]


def _stretches(words: np.ndarray, text: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of words, each within one text, outside which no run lies.

    Groups of three words are counted by a hash; a clash can only add words.
    """
    if len(words) < 6:
        return []
    factors = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F,
                        0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
    number = words.astype(np.uint64) + np.uint64(1)
    key = (number[:-2] * factors[0] + number[1:-1] * factors[1]
           + number[2:] * factors[2]
           + text[:-2].astype(np.uint64) * factors[3])
    key = (key ^ key >> np.uint64(29)) * factors[0]
    key = (key >> np.uint64(64 - 2 - len(words).bit_length())).astype(np.int64)
    often = (np.bincount(key)[key] >= 3) & (text[:-2] == text[2:])
    # A stretch also ends where a text does.
    edge = np.flatnonzero(np.diff(often, prepend=False, append=False)).tolist()
    found = []
    for start, stop in zip(edge[::2], edge[1::2]):
        if stop - start >= 4:
            found.append((start, stop + 2))
    return found


def _runs_by_text(words: list[list[bytes]]) -> dict[int, np.ndarray]:
    numbers = defaultdict(count().__next__)
    sizes = np.array([len(w) for w in words])
    every = np.fromiter((numbers[w] for text in words for w in text),
                        np.int64, sizes.sum())
    text = np.repeat(np.arange(len(words)), sizes)
    first = np.cumsum(sizes) - sizes
    found = defaultdict(list)
    for start, stop in _stretches(every, text):
        runs = runs_of(every[start:stop].tolist())
        if len(runs):
            runs[:, 0] += start - first[text[start]]
            found[int(text[start])].append(runs)
    return {i: np.concatenate(runs) for i, runs in found.items()}


def find_runs(documents: DataFrame, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """Runs of at least six words and four periods in every text.

    Returns ``id_col``; ``n_words``; ``runs``, sorted by start and then period,
    as word number from 0, length and period in words; and ``collapsed``, the
    words joined by one space without those that a run only repeats, which are
    all but its first period. Words are what spaces, tabs and line breaks
    separate. NULL and empty texts have no words and an empty ``collapsed``.
    Every row gives one row, repeated rows and NULL ids included; other columns
    are ignored. An empty table gives an empty result.
    """
    rows = documents.select(F.col(id_col).alias("id"),
                            F.col(text_col).alias("text"))

    def find(id: list, text: list) -> dict[str, list]:
        words = [(t or "").encode("utf-8", "replace").split() for t in text]
        found = _runs_by_text(words)
        out = {"id": id, "n_words": list(map(len, words)), "runs": [],
               "collapsed": []}
        for i, own in enumerate(words):
            runs = found.get(i)
            if runs is None:
                out["runs"].append([])
            else:
                change = np.zeros(len(own) + 1, np.int64)
                np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                np.add.at(change, runs[:, 0] + runs[:, 1], -1)
                kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
                own = [own[k] for k in kept.tolist()]
                out["runs"].append([dict(zip(("start", "length", "period"), r))
                                    for r in runs.tolist()])
            out["collapsed"].append(b" ".join(own).decode("utf-8"))
        return out

    kind = rows.schema["id"].dataType.simpleString()
    return map_arrow(rows, find, f"id {kind}, {FOUND}").withColumnRenamed(
        "id", id_col)
