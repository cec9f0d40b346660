"""SimHash near-duplicate groups by a self-join of a binary trie.

Every text gets a 64-bit fingerprint of its word shingles. Distinct
fingerprints within a few bits of each other are linked by walking a binary
trie over them against itself: pairs of nodes descend together, add up the
bits in which their paths differ, and are dropped once that exceeds the error
budget.

To spread the trie over tasks, the fingerprint is cut into one more block than
there are allowed differences. Two fingerprints in reach of each other agree
in a whole block, so each block in turn is moved to the top of the trie, where
no difference is allowed, and the subtrees below it are independent. A subtree
with very many fingerprints is dealt out as pairs of parts. A task returns a
spanning forest of the links it found, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import arrow_schema, map_arrow, stage
from adpulse.llm.components import connected_components

SEED = 42
BITS = 64


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The fingerprint as a signed 64-bit integer.

    ASCII letters are lower-cased, words are separated by ASCII white space,
    and shingles count as often as they occur. Fewer words than a shingle
    holds are one shingle; no words (or NULL) give zero. A bit is set if it is
    set in more than half of the shingles' XXH64 hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        grams = [b" ".join(words)]
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)),
                         np.uint64)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 15):
        block = hashes[start:start + (1 << 15)]
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1,
                                bitorder="little").sum(0, np.int32)
    majority = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(majority.view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text_key, bits)`` for every row of ``docs``; the key is a
    hash of the whole text."""

    def batch(doc_id, text_key, text):
        return {"doc_id": doc_id, "text_key": text_key,
                "bits": [simhash(t, shingle_words) for t in text]}

    return map_arrow(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                                 F.xxhash64(text_col).alias("text_key"),
                                 F.col(text_col).alias("text")),
                     batch, "doc_id long, text_key long, bits long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3,
                          max_distance: int = 3, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``(doc_id, bits, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links between
    fingerprints that differ in at most ``max_distance`` bits. Equal texts are
    linked, as are all texts without words (fingerprint zero). Repeated rows
    stay repeated; a NULL id keeps its row and never names a component unless
    all its members' ids are NULL. An empty table gives an empty result.
    """
    return _grouped(docs, shingle_words, max_distance, id_col, text_col
                    ).select("doc_id", "bits", "component_id")


def _grouped(docs: DataFrame, shingle_words: int, max_distance: int,
             id_col: str, text_col: str) -> DataFrame:
    """The groups with each row's ``text_key`` and the group's ``root``, which
    tells groups apart that have the same smallest id."""
    marked = stage(fingerprints(docs, shingle_words, id_col, text_col))
    distinct = stage(marked.groupBy("bits")
                     .agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_links(distinct, max_distance))
    # Fingerprints without a link are their own group.
    named = distinct.join(roots.withColumnRenamed("node", "bits"), "bits",
                          "left").withColumn(
                              "root", F.coalesce("root", "bits"))
    lowest = stage(named.groupBy("root").agg(F.min("first_id").alias("low")))
    groups = stage(named.join(lowest, "root", "left")
                   .select("bits", "root", F.col("low").alias("component_id")))
    return marked.join(groups, "bits")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3,
                     max_distance: int = 3, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``docs`` with only the smallest id of each near-duplicate group, once.

    An id that different texts share is kept with each text that has no near
    copy of a smaller id. All columns stay. Rows with a NULL id cannot be told
    apart and all stay.
    """
    groups = _grouped(docs, shingle_words, max_distance, id_col, text_col)
    kept = stage(groups.where("doc_id = component_id").groupBy("root")
                 .agg(F.min("doc_id").alias(id_col),
                      F.min("text_key").alias("_text_key")).drop("root"))
    keyed = docs.withColumn("_text_key", F.xxhash64(text_col))
    return (keyed.join(kept, [id_col, "_text_key"], "left_semi")
            .dropDuplicates([id_col, "_text_key"]).select(docs.columns)
            .unionByName(docs.where(F.col(id_col).isNull())))


def near_links(distinct: DataFrame, max_distance: int = 3,
               part_rows: int = 1 << 16) -> DataFrame:
    """Links ``(a, b)`` that connect distinct fingerprints ``bits`` exactly as
    all pairs within ``max_distance`` bits would.

    ``part_rows`` bounds the fingerprints of one subtree that a task joins at
    a time; larger subtrees are cut into parts and every pair of parts is
    joined on its own.
    """
    widths = [BITS // (max_distance + 1) + (i < BITS % (max_distance + 1))
              for i in range(max_distance + 1)]
    shifts = [sum(widths[:i]) for i in range(len(widths))]
    turned = distinct.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("block"),
                 _rotated(F.col("bits"), shift).alias("key"),
                 F.shiftrightunsigned(_rotated(F.col("bits"), shift),
                                      BITS - width).alias("top"))
        for i, (shift, width) in enumerate(zip(shifts, widths))])
    ).alias("x")).select("x.*")
    large = (turned.groupBy("block", "top").count()
             .where(F.col("count") > part_rows)
             .select("block", "top",
                     F.ceil(F.col("count") / part_rows).alias("parts")))
    own = F.pmod(F.xxhash64("key"), F.col("parts"))
    dealt = (turned.join(stage(large), ["block", "top"], "left")
             .withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(
                 F.lit(0).cast("long"), F.col("parts") - 1)))
             .select("block", "top", "key",
                     F.least("own", "other").alias("i"),
                     F.greatest("own", "other").alias("j"))
             .repartition("block", "top", "i", "j"))
    schema = "a long, b long"
    target = arrow_schema(distinct.sparkSession, schema)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (
            batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        cols = {n: table[n].to_numpy() for n in table.column_names}
        keys = cols["key"].view(np.uint64)
        order = np.lexsort((keys, cols["j"], cols["i"], cols["top"],
                            cols["block"]))
        cols = {n: c[order] for n, c in cols.items()}
        keys = keys[order]
        change = np.zeros(len(keys), bool)
        change[0] = True
        for name in ("block", "top", "i", "j"):
            change[1:] |= cols[name][1:] != cols[name][:-1]
        starts = np.flatnonzero(change)
        ends = np.append(starts[1:], len(keys))
        at = 0
        while at < len(starts):
            to = max(at + 1, np.searchsorted(ends, starts[at] + 2 * part_rows,
                                             "right"))
            low, high = starts[at], ends[to - 1]
            depth = np.array(widths)[cols["block"][starts[at:to]]]
            root = trie_forest(keys[low:high], starts[at:to] - low,
                               ends[at:to] - low, int(depth.min()),
                               max_distance)
            linked = np.flatnonzero(root != np.arange(len(root)))
            turn = np.array(shifts)[cols["block"][low + linked]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(_back(keys[low + x], turn).view(np.int64))
                 for x in (linked, root[linked])], schema=target)
            at = to

    return dealt.mapInArrow(join, schema)


def _rotated(bits: F.Column, by: int) -> F.Column:
    return bits if not by else F.shiftleft(bits, by).bitwiseOR(
        F.shiftrightunsigned(bits, BITS - by))


def _back(keys: np.ndarray, by: np.ndarray) -> np.ndarray:
    by = by.astype(np.uint64)
    rest = (np.uint64(BITS) - by) % np.uint64(BITS)
    return np.where(by == 0, keys, (keys >> by) | (keys << rest))


def trie_forest(keys: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                depth: int, budget: int, most_pairs: int = 1 << 20
                ) -> np.ndarray:
    """Join tries with themselves; returns each key's root in a spanning
    forest of the pairs that differ in at most ``budget`` bits.

    ``keys`` are sorted within each trie ``[starts, ends)``, whose keys agree
    in their first ``depth`` bits. A node is a range of keys. At most about
    ``most_pairs`` node pairs are expanded at a time, deepest first.
    """
    root = np.arange(len(keys))
    ones: dict[int, np.ndarray] = {}
    tries = np.stack([starts, ends, starts, ends,
                      np.zeros_like(starts)]).astype(np.int64)
    stack = [(depth, tries[:, ends - starts > 1])]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > most_pairs:
            half = pairs.shape[1] // 2
            stack += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        a, a_end, b, b_end, _ = pairs
        leaf = (a_end - a == 1) & (b_end - b == 1)
        if depth == BITS:
            leaf[:] = True
        x, y = a[leaf], b[leaf]
        close = np.bitwise_count(keys[x] ^ keys[y]) <= budget
        _unite(root, x[close], y[close])
        a, a_end, b, b_end, errors = pairs[:, ~leaf]
        if not len(a):
            continue
        if depth not in ones:
            bit = (keys >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
            ones[depth] = np.concatenate([[0], np.cumsum(bit.astype(np.int64))])
        count = ones[depth]
        a_mid = a_end - (count[a_end] - count[a])
        b_mid = b_end - (count[b_end] - count[b])
        same = a == b
        children = np.concatenate([
            [a, a_mid, b, b_mid, errors],
            [a_mid, a_end, b_mid, b_end, errors],
            [a, a_mid, b_mid, b_end, errors + 1],
            np.array([a_mid, a_end, b, b_mid, errors + 1])[:, ~same],
        ], axis=1)
        a, a_end, b, b_end, errors = children
        alive = (a < a_end) & (b < b_end) & (errors <= budget) & ~(
            (a == b) & (a_end - a == 1))
        if alive.any():
            stack.append((depth + 1, children[:, alive]))
    return root


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the trees of each pair; every node then points at its root."""
    while len(a):
        left, right = root[a], root[b]
        open_ = left != right
        if not open_.any():
            return
        a, b, left, right = a[open_], b[open_], left[open_], right[open_]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while True:
            above = root[root]
            if np.array_equal(above, root):
                break
            root[:] = above
