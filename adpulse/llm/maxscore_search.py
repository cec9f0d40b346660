"""Exact top-k inner-product search by MaxScore.

A vector's components are the terms of a query; a shard keeps, per term, the
values of all its vectors (the term's postings) and their range. From the
ranges follows how much each query term can add to a score. Terms are
non-essential if all of them together cannot lift a vector from the lowest
possible score to the query's k-th best so far. The others are essential: their
postings are traversed for all vectors. Non-essential terms are only probed for
vectors that could still reach the k-th best score, in portions, dropping
vectors as their bound falls behind. The best of each shard are then merged.

Queries and vectors meet as packed blocks, so the number of rows joined is the
number of block pairs. Spark broadcasts the query blocks only while they are
small and deals them out by block otherwise.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.common import arrow_schema, stage

PACKED = "ids binary, items binary, width int"
FOUND = "query_id long, vec_id long, score long"


def quantised(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of each component as a double; NULL for vectors
    that are NULL or hold a NULL or non-finite component."""
    values = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(
        values, lambda x: F.floor(x * scale).cast("long")))


def _packed(rows: DataFrame, most_rows: int) -> DataFrame:
    """``(vec_id, items)`` rows as blocks of at most ``most_rows``."""
    target = arrow_schema(rows.sparkSession, PACKED)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, batch.num_rows, most_rows):
                held.append(batch.slice(start, most_rows))
                if sum(b.num_rows for b in held) >= most_rows:
                    yield from blocks(held)
                    held = []
        yield from blocks(held)

    def blocks(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not held or not (table := pa.Table.from_batches(held)).num_rows:
            return
        ids = table["vec_id"].to_numpy()
        vectors = table["items"].combine_chunks()
        lengths = vectors.value_lengths().to_numpy()
        width = max(1, int(lengths.max()))
        matrix = np.zeros((len(ids), width), np.int64)
        matrix[np.arange(width) < lengths[:, None]] = \
            vectors.flatten().to_numpy()
        yield pa.RecordBatch.from_arrays([
            pa.array([ids.astype(np.int64).tobytes()], pa.binary()),
            pa.array([matrix.tobytes()], pa.binary()),
            pa.array([width], pa.int32())], schema=target)

    return rows.mapInArrow(pack, PACKED)


class Best:
    """The best ``k`` vectors found so far for each query of a block."""

    def __init__(self, ids: bytes, items: bytes, width: int, k: int):
        self.ids = np.frombuffer(ids, np.int64)
        self.items = np.frombuffer(items, np.int64).reshape(
            len(self.ids), width).astype(np.float64)
        self.found = [(np.zeros(0, np.int64), np.zeros(0))
                      for _ in self.ids]
        self.k = k

    def search(self, ids: np.ndarray, postings: np.ndarray) -> None:
        """Look through one slice of a shard; ``postings`` has a row of values
        for each term. Scores are whole numbers below 2**53, so exact."""
        low, high = postings.min(1), postings.max(1)
        terms = min(len(postings), self.items.shape[1])
        for i, query in enumerate(self.items[:, :terms]):
            most = np.maximum(query * low[:terms], query * high[:terms])
            least = np.minimum(query * low[:terms], query * high[:terms])
            order = np.argsort(least - most, kind="stable")
            rest = np.append(np.cumsum(most[order][::-1])[::-1], 0)
            best_ids, best = self.found[i]
            floor = best[-1] if len(best) == self.k else -np.inf
            if rest[0] < floor:
                continue  # no vector of this slice can compete
            # What the terms from each one on could add to the lowest score.
            lift = np.cumsum((most - least)[order][::-1])[::-1]
            cut = int(np.count_nonzero(lift >= floor - least.sum()))
            chosen = order[:cut]
            score = query[chosen] @ postings[chosen]
            alive = np.flatnonzero((score + rest[cut] >= floor)
                                   & (ids != self.ids[i]))
            score = score[alive]
            while cut < terms and len(alive):
                chosen = order[cut:cut + 8]
                cut = min(cut + 8, terms)
                score = score + query[chosen] @ postings[
                    np.ix_(chosen, alive)]
                stays = score + rest[cut] >= floor
                alive, score = alive[stays], score[stays]
            if len(alive):
                all_ids = np.concatenate([best_ids, ids[alive]])
                scores = np.concatenate([best, score])
                top = np.lexsort((all_ids, -scores))[:self.k]
                self.found[i] = all_ids[top], scores[top]

    def rows(self, target: pa.Schema) -> pa.RecordBatch:
        counts = [len(ids) for ids, _ in self.found]
        return pa.RecordBatch.from_arrays([
            pa.array(np.repeat(self.ids, counts)),
            pa.array(np.concatenate([i for i, _ in self.found])),
            pa.array(np.concatenate([s for _, s in self.found])
                     .astype(np.int64))], schema=target)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10,
          id_col: str = "vec_id", vector_col: str = "embedding",
          scale: int = 1024, query_rows: int = 1024, shard_rows: int = 16384,
          slice_rows: int = 2048) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Returns ``query_id, rank, vec_id, score``; ties go to the smaller id, and
    a query never finds its own id. Components are made whole numbers by
    :func:`quantised`; rows it gives NULL take no part, nor do rows with a
    NULL id. Shorter vectors, empty ones too, count as zero in the missing
    components. A repeated query is answered once; repeated vectors are found as often as
    they occur. Fewer than ``k`` candidates are all returned.
    """
    def rows(table: DataFrame) -> DataFrame:
        return (table.select(F.col(id_col).cast("long").alias("vec_id"),
                             quantised(F.col(vector_col), scale)
                             .alias("items"))
                .where("vec_id is not null and items is not null"))

    asked = stage(_packed(rows(queries).dropDuplicates(["vec_id"]),
                          query_rows)
                  .withColumn("block", F.monotonically_increasing_id()))
    blocks = asked.select("block")
    shards = stage(_packed(rows(vectors), shard_rows).select(
        F.col("ids").alias("shard_ids"), F.col("items").alias("shard_items"),
        F.col("width").alias("shard_width")))
    numbers = [r.block for r in blocks.toLocalIterator()]
    pairs = shards.withColumn("block", F.explode(
        F.array(*map(F.lit, numbers)).cast("array<long>"))).join(
            asked, "block")
    target = arrow_schema(vectors.sparkSession, FOUND)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: OrderedDict[int, Best] = OrderedDict()
        for batch in batches:
            for row in range(batch.num_rows):
                pair = {name: batch.column(i)[row].as_py()
                        for i, name in enumerate(batch.schema.names)}
                if pair["block"] not in held:
                    if len(held) == 64:
                        yield held.popitem(last=False)[1].rows(target)
                    held[pair["block"]] = Best(pair["ids"], pair["items"],
                                               pair["width"], k)
                ids = np.frombuffer(pair["shard_ids"], np.int64)
                matrix = np.frombuffer(pair["shard_items"], np.int64).reshape(
                    len(ids), pair["shard_width"])
                for start in range(0, len(ids), slice_rows):
                    held[pair["block"]].search(
                        ids[start:start + slice_rows], np.ascontiguousarray(
                            matrix[start:start + slice_rows].T, np.float64))
        for best in held.values():
            yield best.rows(target)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(search, FOUND)
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
