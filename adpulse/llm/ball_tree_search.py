"""Exact ranked text search with ball trees over sparse document vectors.

A document is a vector of whole numbers, one for each of its terms, and a
query one of term weights, so a score is their inner product
(:class:`Ranking` gives the formulas). The steps are

1. pack documents, and likewise queries, into shards: a dictionary of terms and
   the term counts of each text, written once to the shared folder;
2. count, for the terms of the queries, the documents that hold them;
3. let every task build ball trees over its shards and search them.

A tree only needs the terms of the queries it answers, since other terms add
nothing to a score. Every node keeps the centroid and the radius of its
documents. No document of the node can score more than ``query . centroid +
|query| * radius``; subtrees are visited by falling bound and the rest is left
out once the bound is below the k-th best score. Bounds are floating-point
numbers and are rounded up; the scores at the leaves are computed in whole
numbers.

Query and document shards meet by a join on a slot number: queries are copied
to every slot, documents never, and Spark broadcasts the queries only while
they are small.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.common import arrow_schema, slices, stage

#: Letters A-Z become a-z; digits, letters and bytes above 0x7F stay; all else
#: separates terms.
FOLDED = bytes(
    b + 32 if 0x41 <= b <= 0x5A
    else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A
    else 0x20 for b in range(256))

#: ``terms``: the dictionary, space-joined; ``holders``: texts with each term;
#: ``ends``, ``term``, ``times``: each text's distinct terms and their counts.
SHARD = ("ids binary, words binary, terms binary, holders binary, "
         "ends binary, term binary, times binary, texts long, length long")
FOUND = "query long, id long, score long"


class Ranking:
    """Whole-number term weights and term values of documents."""

    def __init__(self, documents: int, words: int):
        self.documents, self.words = documents, max(1, words)

    def weight(self, holders: int) -> int:
        """Rare terms weigh more; ``holders`` documents hold the term."""
        return math.floor(1000 * math.log((2 * self.documents + 2)
                                          / (2 * holders + 1)))

    def damping(self, length: np.ndarray) -> np.ndarray:
        """Higher for texts of more terms; 100 for one of average length."""
        return np.array([25 + 75 * n * self.documents // self.words
                         for n in length.tolist()], np.int64)

    @staticmethod
    def values(times: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """Value of a term that occurs ``times`` in a text."""
        return 1_000_000_000 * times // (1000 * times + 8 * damping)


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(FOLDED).split()


def pack(rows: DataFrame, most_texts: int = 1024, most_terms: int = 1 << 17
         ) -> DataFrame:
    """``(id long, text)`` rows as shards; texts without terms are left out.

    A shard ends at ``most_texts`` texts or once it holds ``most_terms``
    counts, so only a single longer text makes a larger one.
    """
    target = arrow_schema(rows.sparkSession, SHARD)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Packing()
        for batch in batches:
            for part in slices(batch):
                for number, text in zip(part.column(0).to_pylist(),
                                        part.column(1).to_pylist()):
                    shard.add(number, terms_of(text))
                    if (len(shard.ids) >= most_texts
                            or len(shard.term) >= most_terms):
                        yield shard.row(target)
                        shard = _Packing()
        if shard.ids:
            yield shard.row(target)

    return rows.select("id", "text").mapInArrow(run, SHARD)


class _Packing:
    def __init__(self):
        self.numbers = defaultdict(count().__next__)
        self.ids, self.words, self.ends = [], [], []
        self.term, self.times = [], []

    def add(self, number: int, terms: list[bytes]) -> None:
        if not terms:
            return
        counts = Counter(terms)
        self.ids.append(number)
        self.words.append(len(terms))
        self.term.extend(map(self.numbers.__getitem__, counts))
        self.times.extend(counts.values())
        self.ends.append(len(self.term))

    def row(self, target: pa.Schema) -> pa.RecordBatch:
        term = np.array(self.term, np.int32)
        values = [np.array(self.ids, np.int64).tobytes(),
                  np.array(self.words, np.int64).tobytes(),
                  b" ".join(self.numbers),
                  np.bincount(term).astype(np.int64).tobytes(),
                  np.array(self.ends, np.int64).tobytes(), term.tobytes(),
                  np.array(self.times, np.int32).tobytes(),
                  len(self.ids), sum(self.words)]
        return pa.RecordBatch.from_arrays(
            [pa.array([v], f.type) for v, f in zip(values, target)],
            schema=target)


class _Shard:
    """A packed shard, read by the names that ``prefix`` starts."""

    def __init__(self, row: dict, prefix: str = ""):
        def read(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(row[prefix + name], kind)
        self.ids, self.words = read("ids", np.int64), read("words", np.int64)
        self.terms = row[prefix + "terms"].split(b" ")
        ends = read("ends", np.int64)
        self.counts = np.diff(ends, prepend=0)
        self.term, self.times = read("term", np.int32), read("times", np.int32)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(c)[i].as_py()
                   for c, name in enumerate(batch.schema.names)}


class BallTree:
    """A ball tree over the rows of a sparse matrix of whole numbers.

    ``values[j]`` is the value of ``column[j]`` in row ``row[j]``; rows are
    numbered from 0 to ``len(ids) - 1`` and every row has a value. ``scale``
    stretches the columns where distances are taken, which changes no inner
    product as long as queries are divided by it. Leaves hold more rows if the
    centroids would otherwise take more than ``most_numbers``.
    """

    def __init__(self, ids: np.ndarray, row: np.ndarray, column: np.ndarray,
                 values: np.ndarray, scale: np.ndarray, leaf_rows: int = 32,
                 most_numbers: int = 1 << 22):
        self.scale = scale
        leaf_rows = max(leaf_rows, 4 * len(ids) * len(scale) // most_numbers)
        stretched = values * scale[column]
        length = np.bincount(row, stretched * stretched, len(ids))
        order = np.argsort(row, kind="stable")
        starts = np.searchsorted(row[order], np.arange(len(ids) + 1))
        self.nodes: list[int] = []  # the first of two children, -1: a leaf
        self.centre, self.radius, members = [], [], [np.arange(len(ids))]
        self.leaf: dict[int, tuple] = {}
        while len(self.nodes) < len(members):
            rows = members[len(self.nodes)]
            sizes = starts[rows + 1] - starts[rows]
            at = order[np.repeat(starts[rows] - np.cumsum(sizes) + sizes,
                                 sizes) + np.arange(sizes.sum())]
            owner = np.repeat(np.arange(len(rows)), sizes)
            centre = np.bincount(column[at], stretched[at],
                                 len(scale)) / len(rows)
            far = (length[rows] + centre @ centre - 2 * np.bincount(
                owner, stretched[at] * centre[column[at]], len(rows)))
            # Differences of large squares lose digits: round up.
            slack = 1e-9 * (length[rows].max() + centre @ centre)
            self.centre.append(centre)
            self.radius.append(math.sqrt(max(0.0, far.max()) + slack))
            if len(rows) <= leaf_rows or far.max() <= slack:
                self.leaf[len(self.nodes)] = (
                    ids[rows], np.cumsum(sizes) - sizes, column[at],
                    values[at])
                self.nodes.append(-1)
                continue
            # Halve along the line between two rows far from each other.
            pole = self._dense(at, owner, int(far.argmax()), column, stretched)
            near = np.bincount(owner, stretched[at] * pole[column[at]],
                               len(rows))
            other = self._dense(at, owner, int(
                (length[rows] - 2 * near).argmax()), column, stretched)
            side = near - np.bincount(
                owner, stretched[at] * other[column[at]], len(rows))
            halves = np.argsort(side, kind="stable")
            self.nodes.append(len(members))
            members += [rows[halves[:len(rows) // 2]],
                        rows[halves[len(rows) // 2:]]]
        self.centre, self.radius = np.array(self.centre), np.array(self.radius)

    def _dense(self, at: np.ndarray, owner: np.ndarray, which: int,
               column: np.ndarray, stretched: np.ndarray) -> np.ndarray:
        mine = at[owner == which]
        return np.bincount(column[mine], stretched[mine], len(self.scale))

    def bounds(self, query: np.ndarray) -> np.ndarray:
        """For each node, a number that no score in it exceeds."""
        shrunk = query / self.scale
        return ((self.centre @ shrunk + math.sqrt(shrunk @ shrunk)
                 * self.radius) * (1 + 1e-9) + 1)

    def search(self, query: np.ndarray, k: int, best: list[tuple[int, int]]
               ) -> None:
        """Put the rows with the highest positive scores into the heap
        ``best`` of ``(score, -id)``, which keeps ``k`` at most."""
        bounds = self.bounds(query)
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            if len(best) == k and -bound < best[0][0]:
                return
            if node not in self.leaf:
                for child in (self.nodes[node], self.nodes[node] + 1):
                    heapq.heappush(waiting, (-bounds[child], child))
                continue
            ids, starts, column, values = self.leaf[node]
            scores = np.add.reduceat(query[column] * values, starts)
            floor = best[0][0] if len(best) == k else 1
            for i in np.flatnonzero(scores >= max(1, floor)):
                found = (int(scores[i]), -int(ids[i]))
                if len(best) < k:
                    heapq.heappush(best, found)
                else:
                    heapq.heappushpop(best, found)


class _Block:
    """One shard of queries, its best finds, and documents yet to search."""

    def __init__(self, shard: _Shard, weights: np.ndarray, k: int):
        self.numbers = {t: i for i, t in enumerate(shard.terms)}
        self.weights, self.k = weights, k
        self.queries = shard
        self.best: list[list] = [[] for _ in shard.ids]
        self.waiting: list[tuple] = []
        self.rows = 0

    def add(self, shard: _Shard, ranking: Ranking) -> None:
        """Take over the part of a shard that the queries have terms of."""
        known = np.array([self.numbers.get(t, -1) for t in shard.terms],
                         np.int64)
        column = known[shard.term]
        kept = np.flatnonzero((column >= 0))
        kept = kept[self.weights[column[kept]] > 0]
        owner = np.repeat(np.arange(len(shard.ids)), shard.counts)[kept]
        rows, owner = np.unique(owner, return_inverse=True)
        if not len(rows):
            return
        values = ranking.values(shard.times[kept].astype(np.int64),
                                ranking.damping(shard.words[rows])[owner])
        self.waiting.append((shard.ids[rows], owner + self.rows, column[kept],
                             values))
        self.rows += len(rows)

    def search(self) -> None:
        if not self.rows:
            return
        ids, row, column, values = map(np.concatenate, zip(*self.waiting))
        self.waiting, self.rows = [], 0
        present, column = np.unique(column, return_inverse=True)
        weights = self.weights[present]
        tree = BallTree(ids, row, column, values,
                        np.sqrt(weights.astype(np.float64)))
        place = np.full(len(self.weights), -1)
        place[present] = np.arange(len(present))
        end = np.cumsum(self.queries.counts)
        for i, best in enumerate(self.best):
            span = slice(end[i] - self.queries.counts[i], end[i])
            at = place[self.queries.term[span]]
            query = np.zeros(len(present), np.int64)
            query[at[at >= 0]] = (weights[at[at >= 0]]
                                  * self.queries.times[span][at >= 0])
            if query.any():
                tree.search(query, self.k, best)

    def found(self, target: pa.Schema) -> pa.RecordBatch:
        self.search()
        rows = [(int(q), -i, s) for q, best in zip(self.queries.ids, self.best)
                for s, i in best]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[c] for r in rows], pa.int64()) for c in range(3)],
            schema=target)


def _spread(documents: DataFrame, queries: DataFrame, slots: int) -> DataFrame:
    """Every document shard beside every query shard: queries are copied to
    all slots, each document shard is dealt to one."""
    copies = queries.select("*", F.explode(F.sequence(
        F.lit(0), F.lit(slots - 1))).alias("slot"))
    return documents.withColumn("slot", F.pmod(
        F.monotonically_increasing_id(), F.lit(slots)).cast("int")).join(
            copies, "slot").drop("slot")


def _holders(documents: DataFrame, queries: DataFrame, slots: int
             ) -> DataFrame:
    """``(block, term, holders)``: documents that hold a query shard's
    terms; ``term`` is the number in the shard's dictionary."""
    schema = "block long, term int, holders long"
    target = arrow_schema(documents.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[int, dict] = {}
        totals: dict[int, np.ndarray] = {}
        for row in _rows(batches):
            block = row["block"]
            if block not in numbers:
                if len(numbers) == 64:
                    old = next(iter(numbers))
                    del numbers[old]
                    yield counts(old, totals.pop(old))
                terms = row["q_terms"].split(b" ")
                numbers[block] = {t: i for i, t in enumerate(terms)}
                totals[block] = np.zeros(len(terms), np.int64)
            known = np.array([numbers[block].get(t, -1) for t in
                              row["terms"].split(b" ")], np.int64)
            held = np.frombuffer(row["holders"], np.int64)
            totals[block][known[known >= 0]] += held[known >= 0]
        for block, total in totals.items():
            yield counts(block, total)

    def counts(block: int, total: np.ndarray) -> pa.RecordBatch:
        found = np.flatnonzero(total)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(found), block)),
             pa.array(found.astype(np.int32)), pa.array(total[found])],
            schema=target)

    pairs = _spread(documents.select("terms", "holders"),
                    queries.select("block", "q_terms"), slots)
    return pairs.mapInArrow(run, schema).groupBy("block", "term").agg(
        F.sum("holders").alias("holders"))


def _weighted(queries: DataFrame, holders: DataFrame, ranking: Ranking
              ) -> DataFrame:
    """Query shards with the weight of every term in their dictionary."""
    listed = holders.groupBy("block").agg(
        F.collect_list(F.struct("term", "holders")).alias("held"))
    schema = queries.schema.add("weights", "binary")
    from pyspark.sql.pandas.types import to_arrow_schema
    target = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            weights = np.zeros(row["q_terms"].count(b" ") + 1, np.int64)
            for held in row.pop("held") or []:
                weights[held["term"]] = ranking.weight(held["holders"])
            row["weights"] = weights.tobytes()
            yield pa.RecordBatch.from_pylist([row], schema=target)

    return queries.join(listed, "block", "left").mapInArrow(run, schema)


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = 10,
                   id_col: str = "doc_id", query_col: str = "item_id",
                   text_col: str = "text", tree_rows: int = 8192,
                   slots: int = 32) -> DataFrame:
    """The ``k`` documents with the highest positive score for each query.

    Returns ``query_col, rank, id_col, score``; equal scores go to the smaller
    id. Every row of ``queries`` is a query of its own, so a repeated row gets
    repeated answers, also if its id is NULL; repeated documents are found as
    often as they occur. Documents with a NULL id take no part. NULL and empty
    texts have no terms: such documents are never found and such queries find
    nothing. Other columns are ignored. Empty tables give an empty result.
    """
    asked = stage(queries.select(
        F.monotonically_increasing_id().alias("id"),
        F.col(query_col).alias("name"), F.col(text_col).alias("text")))
    shards = stage(pack(documents.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"),
        F.col(text_col).alias("text"))))
    blocks = pack(asked.select("id", "text"), most_texts=256)
    blocks = stage(blocks.select(F.monotonically_increasing_id()
                                 .alias("block"),
                                 *[F.col(c).alias(f"q_{c}") for c in
                                   ("ids", "words", "terms", "ends", "term",
                                    "times")]))
    texts, length = shards.agg(F.sum("texts"), F.sum("length")).first()
    ranking = Ranking(texts or 0, length or 0)
    weighted = stage(_weighted(blocks, _holders(shards, blocks, slots),
                               ranking))
    target = arrow_schema(documents.sparkSession, FOUND)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, _Block] = {}
        for row in _rows(batches):
            if row["block"] not in held:
                if len(held) == 16:
                    yield held.pop(next(iter(held))).found(target)
                held[row["block"]] = _Block(
                    _Shard(row, "q_"), np.frombuffer(row["weights"], np.int64),
                    k)
            block = held[row["block"]]
            block.add(_Shard(row), ranking)
            if block.rows >= tree_rows:
                block.search()
        for block in held.values():
            yield block.found(target)

    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    best = (_spread(shards.drop("holders"), weighted, slots)
            .mapInArrow(search, FOUND)
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k))
    return best.join(asked.select(F.col("id").alias("query"), "name"),
                     "query").select(
        F.col("name").alias(query_col), "rank", F.col("id").alias(id_col),
        "score")
