"""Exact removal of repeated passages by sorting a cover of the suffixes.

Two equal passages of ``length`` bytes must be found wherever they start. As in
difference-cover suffix sorting, only a sample of positions is sorted over the
whole corpus, chosen so that any two equal passages have a sampled position at
the same distance from their start; every other suffix is then placed by the
sampled one it leads to.

* The cover: in each passage, the position whose 64 bytes have the smallest
  hash. Equal passages choose alike, and a position serves a run of
  neighbouring starts, so less than one byte in a hundred is sampled.
* Sampled positions are named by their 64 bytes. Names that occur once cannot
  lie in a repeated passage; the names that repeat are kept in a bit map of
  bounded size, which may only let too many through.
* The starts behind the remaining samples are sorted by name and passage, and
  neighbours are compared.
* A name that very many samples share would fill one task. Its passages are
  compared where they are read first; then each task passes on one of each
  kind, and those meet by the hash of the whole passage instead of the name.

Passages never cross texts, overlaps count, and all passages are judged on the
texts as they came.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import arrow_schema, map_arrow, slices, stage

GRAM = 64
PIECE = 1 << 18  # starts looked at together; long texts are cut into pieces
POSITION = np.uint64((1 << 20) - 1)
_RANDOM = np.random.Generator(np.random.PCG64(20))
BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
MULTIPLIERS = _RANDOM.integers(1, 1 << 62, 64, dtype=np.uint64) * 2 + 1


def passage_hashes(data: np.ndarray, length: int) -> dict[int, np.ndarray]:
    """64-bit hashes of the ``GRAM`` and the ``length`` bytes that follow each
    position, built by joining hashes of half the length."""
    out, size = {}, 1
    value = BYTE_VALUES[data]
    while 2 * size <= length:
        value = value[:-size] * MULTIPLIERS[size.bit_length()] + value[size:]
        size *= 2
        if size == GRAM:
            out[GRAM] = value
    if size < length:
        gap = length - size
        value = value[:-gap] * MULTIPLIERS[40] + (
            value[gap:] ^ (value[gap:] >> np.uint64(31)))
    out[length] = value
    return out


def cover(data: np.ndarray, ends: np.ndarray, length: int
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of starts that share a sampled position: first start, number of
    starts, and the name of the sampled position.

    ``data`` holds texts one after the other, which end at ``ends``.
    """
    if len(data) < length:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty
    names = BYTE_VALUES[data]
    size = 1
    while size < GRAM:
        names = names[:-size] * MULTIPLIERS[size.bit_length()] + names[size:]
        size *= 2
    mixed = names ^ (names >> np.uint64(32))
    mixed *= MULTIPLIERS[50]
    low = (mixed & ~POSITION) | np.arange(len(names), dtype=np.uint64)
    window, size = length - GRAM + 1, 1
    while 2 * size <= window:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    if size < window:
        low = np.minimum(low[:size - window], low[window - size:])
    owner = (low & POSITION).astype(np.int64)
    starts = np.arange(len(owner))
    text = np.searchsorted(ends, starts, "right")
    valid = starts + length <= ends[np.minimum(text, len(ends) - 1)]
    new = valid.copy()
    new[1:] &= (owner[1:] != owner[:-1]) | ~valid[:-1]
    first = np.flatnonzero(new)
    over = np.flatnonzero(valid & ~np.append(valid[1:] & ~new[1:], False))
    return first, over - first + 1, names[owner[first]].view(np.int64)


def _portions(texts: list[bytes], length: int
              ) -> Iterator[tuple[np.ndarray, list[tuple[int, int, int]]]]:
    """Texts put together to arrays of bounded size: the bytes, and for each
    piece its text, offset in the text and end in the array."""
    held: list[bytes] = []
    pieces: list[tuple[int, int, int]] = []
    total = 0
    for number, text in enumerate(texts):
        for offset in range(0, len(text) - length + 1, PIECE):
            piece = text[offset:offset + PIECE + length - 1]
            if total and total + len(piece) > 2 * PIECE:
                yield np.frombuffer(b"".join(held), np.uint8), pieces
                held, pieces, total = [], [], 0
            held.append(piece)
            total += len(piece)
            pieces.append((number, offset, total))
    if held:
        yield np.frombuffer(b"".join(held), np.uint8), pieces


def _repeated(passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the passages occur more than once, and which are the first of
    their kind."""
    order = np.argsort(passages, kind="stable")
    same = np.zeros(len(passages) + 1, bool)
    same[1:-1] = passages[order][1:] == passages[order][:-1]
    again, leader = np.zeros((2, len(passages)), bool)
    again[order] = same[1:] | same[:-1]
    leader[order] = ~same[:-1]
    return again, leader


def _runs(chosen: np.ndarray, new: np.ndarray
          ) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of chosen items; ``new`` marks items
    that do not continue the one before."""
    before = np.append(False, chosen[:-1]) & ~new
    after = np.append(chosen[1:] & ~new[1:], False)
    return np.flatnonzero(chosen & ~before), np.flatnonzero(chosen & ~after)


def _bit_map(names: DataFrame, bits: int) -> np.ndarray:
    """``bits`` bits as 64-bit words, set where a name falls."""
    words = (names.select(F.expr(f"name & {bits - 1}").alias("slot"))
             .groupBy(F.expr("slot div 64").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))"))
                  .alias("set")).toPandas())
    mask = np.zeros(bits // 64, np.int64)
    mask[words["word"].to_numpy(np.int64)] = words["set"].to_numpy(np.int64)
    return mask


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def repeated_passages(docs: DataFrame, length: int = 400,
                      text_col: str = "text", most_bits: int = 1 << 28,
                      crowd: int = 1000) -> DataFrame:
    """``(key, start, end)``: ranges of byte positions in the texts at which a
    passage of ``length`` bytes starts that also starts elsewhere.

    ``key`` is a column of ``docs`` that tells its texts apart. Names of more
    than ``crowd`` samples are compared by whole passages; the result does not
    depend on it.
    """
    own = docs.select("key", F.col(text_col).alias("text"))

    def sample(key, text):
        found = [cover(data, np.array([p[2] for p in pieces]), length)[2]
                 for data, pieces in _portions(list(map(_bytes, text)),
                                               length)]
        return {"name": np.concatenate(found or [np.zeros(0, np.int64)])}

    repeated = stage(map_arrow(own, sample, "name long").groupBy("name")
                     .count().where("count > 1"))
    bits = 1 << 16
    while bits < min(most_bits, 16 * repeated.count()):
        bits *= 2
    shared = docs.sparkSession.sparkContext.broadcast((
        _bit_map(repeated, bits),
        _bit_map(repeated.where(F.col("count") > crowd), bits)))

    def context(key, text):
        out: dict[str, list] = {n: [] for n in
                                ("name", "key", "start", "starts", "context")}
        crowded: list[tuple[np.ndarray, ...]] = []
        for data, pieces in _portions(list(map(_bytes, text)), length):
            ends = np.array([p[2] for p in pieces])
            first, count, name = cover(data, ends, length)
            slot = name & (bits - 1)
            keep, many = [(words[slot // 64] >> (slot % 64)) & 1 == 1
                          for words in shared.value]
            piece = np.searchsorted(ends, first, "right")
            begin = np.concatenate([[0], ends])[piece]
            alone = keep & ~many
            for p, at, n, g, b in zip(
                    piece[alone].tolist(), first[alone].tolist(),
                    count[alone].tolist(), name[alone].tolist(),
                    begin[alone].tolist()):
                out["name"].append(g)
                out["key"].append(key[pieces[p][0]])
                out["start"].append(pieces[p][1] + at - b)
                out["starts"].append(n)
                out["context"].append(data[at:at + n + length - 1].tobytes())
            if many.any():
                n = count[many]
                at = np.repeat(first[many] - np.cumsum(n) + n, n) + np.arange(
                    n.sum())
                number, offset = np.array([p[:2] for p in pieces])[
                    piece[many]].T
                crowded.append((
                    passage_hashes(data, length)[length][at].view(np.int64),
                    np.repeat(number, n),
                    at + np.repeat(offset - begin[many], n)))
                if sum(len(c[0]) for c in crowded) > 1 << 20:
                    settle(crowded, key, out)
                    crowded = []
        if crowded:
            settle(crowded, key, out)
        return out

    def settle(crowded, key, out):
        """Compare passages of crowded names within the task. Ranges found
        have a negative number of starts; the first passage of each kind goes
        on, named by its hash, with zero."""
        passage, text, start = map(np.concatenate, zip(*crowded))
        again, leader = _repeated(passage)
        new = np.append(True, (text[1:] != text[:-1])
                        | (start[1:] != start[:-1] + 1))
        first, last = _runs(again, new)
        lead = np.flatnonzero(leader)
        # Found ranges are only passed through: any even spread will do.
        spread = passage[first] ^ (first * 0x9E3779B97F4A7)
        out["name"] += np.append(passage[lead], spread).tolist()
        out["key"] += [key[i] for i in text[np.append(lead, first)].tolist()]
        out["start"] += start[np.append(lead, first)].tolist()
        out["starts"] += [0] * len(lead) + (first - last - 1).tolist()
        out["context"] += [None] * (len(lead) + len(first))

    key_type = own.schema["key"].dataType.simpleString()
    found = map_arrow(own, context, f"name long, key {key_type}, start long, "
                      "starts int, context binary")
    schema = f"key {key_type}, start long, end long"
    target = arrow_schema(docs.sparkSession, schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            for part in slices(batch, 4 << 20):
                # Rows come sorted by name; a name is never cut in two.
                name = part.column(0).to_numpy()
                cut = int(np.searchsorted(name, name[-1]))
                if size > 8 << 20 and (cut or name[0] != held[-1].column(0)[
                        -1].as_py()):
                    yield matches(held + [part.slice(0, cut)])
                    held, size, part = [], 0, part.slice(cut)
                held.append(part)
                size += part.nbytes
        if held:
            yield matches(held)

    def matches(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        counts = table["starts"].to_numpy().astype(np.int64)
        start = table["start"].to_numpy()
        found = np.flatnonzero(counts < 0)
        single = np.flatnonzero(counts == 0)
        single = single[_repeated(table["name"].to_numpy()[single])[0]]
        rows, first, last = compared(table["context"], counts)
        at = np.concatenate([found, single, rows])
        begin = start[at] + np.append(
            np.zeros(len(found) + len(single), np.int64), first)
        size = np.concatenate([-counts[found], np.ones(len(single), np.int64),
                               last - first + 1])
        return pa.RecordBatch.from_arrays(
            [table["key"].take(pa.array(at)).combine_chunks()
             .cast(target[0].type), pa.array(begin), pa.array(begin + size)],
            schema=target)

    def compared(contexts: pa.ChunkedArray, counts: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, first and last start of the ranges whose passages repeat."""
        rows = np.flatnonzero(counts > 0)
        if not len(rows):
            return rows, rows, rows
        counts = counts[rows]
        data = np.frombuffer(b"".join(
            c for c in contexts.to_pylist() if c is not None), np.uint8)
        sizes = counts + length - 1
        begins = np.cumsum(sizes) - sizes
        run = np.repeat(np.arange(len(counts)), counts)
        inner = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts,
                                                counts)
        passage = np.concatenate([
            passage_hashes(data[at:at + PIECE + length - 1], length)[length]
            for at in range(0, len(data) - length + 1, PIECE)])[
                begins[run] + inner]
        first, last = _runs(_repeated(passage)[0], inner == 0)
        return rows[run[first]], inner[first], inner[last]

    return (found.repartition("name").sortWithinPartitions("name")
            .mapInArrow(compare, schema))


def remove_repeats(docs: DataFrame, length: int = 400,
                   id_col: str = "doc_id", text_col: str = "text",
                   crowd: int = 1000) -> DataFrame:
    """Remove every byte covered by a repeated passage.

    Returns ``doc_id, n_bytes, n_removed, spans`` (flat start and end of the
    removed byte runs) and ``kept`` (the remaining bytes) for every row. NULL
    and short texts stay whole. A repeated row repeats its own text, so both
    lose it.
    """
    own = docs.select(F.col(id_col).alias("doc_id"),
                      F.col(text_col).alias("text")).withColumn(
        "key", F.struct(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
                        .alias("id"), F.xxhash64("text").alias("text")))
    spans = (repeated_passages(own, length, crowd=crowd).groupBy("key").agg(
        F.flatten(F.array_sort(F.collect_list(F.array("start", "end"))))
        .alias("starts")))

    def cut(doc_id, text, starts):
        out: dict[str, list] = {n: [] for n in
                                ("doc_id", "n_bytes", "spans", "kept")}
        for number, t, flat in zip(doc_id, text, starts):
            data, runs = _bytes(t), []
            for start, end in zip((flat or [])[::2], (flat or [])[1::2]):
                if runs and start <= runs[-1]:
                    runs[-1] = max(runs[-1], end + length - 1)
                else:
                    runs += [start, end + length - 1]
            inner = [0, *runs, len(data)]
            out["doc_id"].append(number)
            out["n_bytes"].append(len(data))
            out["spans"].append(runs)
            out["kept"].append(b"".join(
                data[a:b] for a, b in zip(inner[::2], inner[1::2])))
        return out

    id_type = own.schema["doc_id"].dataType.simpleString()
    return map_arrow(own.join(spans, "key", "left")
                     .select("doc_id", "text", "starts"), cut,
                     f"doc_id {id_type}, n_bytes long, spans array<long>, "
                     "kept binary").select(
        "doc_id", "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        "spans", "kept")

