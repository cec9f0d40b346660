"""Benchmark decontamination with suffix arrays of the training texts.

Each task turns its share of the documents into numbers of benchmark words,
sorts the word suffixes that could begin a benchmark passage into a suffix
array, and binary-searches every window of every benchmark item in it. A word
outside the benchmark's vocabulary ends a suffix at once, so nearly all
suffixes leave before the sort and none that could match does.

Texts are compared as words: ASCII letters in lower case, split at every ASCII
character that is neither letter nor digit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else
    b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))
HITS = "n_words long, spans array<int>, items array<string>"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(
        WORD_BYTES).split()


class Passages:
    """Windows of benchmark items, by length, with the items they come from."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]],
                 window: int):
        self.ids: dict[bytes, int] = {}
        found: dict[int, dict[tuple[int, ...], set]] = {}
        for item, item_words in items:
            numbers = [self.ids.setdefault(w, len(self.ids) + 1)
                       for w in item_words]
            size = min(window, len(numbers))
            for start in range(len(numbers) - size + 1 if size else 0):
                found.setdefault(size, {}).setdefault(
                    tuple(numbers[start:start + size]), set()).add(item)
        #: length -> (one row of word numbers per window, items of each row)
        self.windows = {size: (np.array(list(rows), np.int64),
                               list(rows.values()))
                        for size, rows in found.items()}
        self.first = {}
        for size, (rows, _) in self.windows.items():
            self.first[size] = np.zeros(len(self.ids) + 1, bool)
            self.first[size][rows[:, 0]] = True

    def search(self, texts: list[list[bytes]]) -> tuple[list, list]:
        """For each text the flat ``[start, end, ...]`` of its word runs
        covered by benchmark windows, and the items those come from."""
        get = self.ids.get
        lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        numbers = np.fromiter(chain.from_iterable(
            chain(map(get, text, repeat(0)), (0,)) for text in texts),
            np.int64, int(lengths.sum()))
        begins = np.concatenate([[0], np.cumsum(lengths)])
        cover = np.zeros(len(numbers) + 1, np.int64)
        items: dict[int, set] = {}
        outside = np.concatenate([[0], np.cumsum(numbers == 0)])
        for size, (rows, sources) in self.windows.items():
            last = len(numbers) - size + 1
            if last <= 0:
                continue
            starts = np.flatnonzero(
                self.first[size][numbers[:last]]
                & (outside[size:size + last] == outside[:last]))
            at, row = search_suffixes(numbers, starts, rows)
            np.add.at(cover, at, 1)
            np.add.at(cover, at + size, -1)
            doc = np.searchsorted(begins, at, "right") - 1
            for d, r in np.unique(np.stack([doc, row]), axis=1).T.tolist():
                items.setdefault(d, set()).update(sources[r])
        hit = np.cumsum(cover[:-1]) > 0
        edge = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
        spans: list[list[int]] = [[] for _ in texts]
        doc = np.searchsorted(begins, edge[::2], "right") - 1
        for d, start, end in zip(doc.tolist(), edge[::2].tolist(),
                                 edge[1::2].tolist()):
            spans[d] += [start - int(begins[d]), end - int(begins[d])]
        return spans, [sorted(x for x in items.get(d, ()) if x is not None)
                       for d in range(len(texts))]


def search_suffixes(numbers: np.ndarray, starts: np.ndarray,
                    rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every ``(position, row)`` where a row occurs in ``numbers``.

    The suffixes at ``starts`` are sorted by as many words as a row has; rows
    are then binary-searched word by word, each word narrowing the range of
    suffixes that share the row's beginning.
    """
    size = rows.shape[1]
    order = np.lexsort([numbers[starts + k] for k in reversed(range(size))])
    suffixes = starts[order]
    low = np.zeros(len(suffixes), np.int64)  # first suffix with this beginning
    live = np.arange(len(rows))
    at = np.zeros(len(rows), np.int64)
    span = int(max(numbers.max(initial=0), rows.max(initial=0))) + 1
    for k in range(size):
        if not len(live) or not len(suffixes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        keys = low * span + numbers[suffixes + k]
        wanted = low[at] * span + rows[live, k]
        at = np.searchsorted(keys, wanted)
        there = keys[np.minimum(at, len(keys) - 1)] == wanted
        live, at = live[there], at[there]
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        low = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    ends = np.searchsorted(low, low[at], "right") if len(live) else at
    counts = ends - at
    offsets = np.arange(counts.sum()) - np.repeat(
        np.cumsum(counts) - counts, counts)
    return suffixes[np.repeat(at, counts) + offsets], np.repeat(live, counts)


def passage_blocks(benchmark: DataFrame, window: int, block_words: int,
                   id_col: str, text_col: str) -> Iterator[Passages]:
    """The benchmark in blocks of at most about ``block_words`` words."""
    held, total = [], 0
    rows = benchmark.select(F.col(id_col).cast("string"), F.col(text_col))
    for item, text in rows.toLocalIterator():
        held.append((item, words(text)))
        total += len(held[-1][1])
        if total >= block_words:
            yield Passages(held, window)
            held, total = [], 0
    if held:
        yield Passages(held, window)


def _searcher(passages: Passages):
    @F.pandas_udf(HITS)
    def search(texts: pd.Series) -> pd.DataFrame:
        counts, spans, items = [], [], []
        for start in range(0, len(texts), 512):
            split = [words(t) for t in texts.iloc[start:start + 512]]
            found, sources = passages.search(split)
            counts += map(len, split)
            spans += found
            items += sources
        return pd.DataFrame({"n_words": counts, "spans": spans,
                             "items": items})

    return search


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                  block_words: int = 2_000_000, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text") -> DataFrame:
    """Verbatim benchmark passages in every row of ``docs``.

    Returns ``doc_id, n_words, n_hit`` (words inside a passage), ``spans``
    (flat start and end of each covered run, in words, end exclusive),
    ``items`` (sorted ids as text) and ``contaminated``. A window is ``window``
    successive words of an item; a shorter item is one window. NULL and empty
    texts have no words; items with a NULL id count for hits and are not
    listed. Repeated rows stay repeated. A benchmark above ``block_words``
    words is searched block by block and the findings are merged per row.
    """
    own = docs.select(F.col(id_col).alias("doc_id"),
                      F.col(text_col).alias("text"))
    blocks = list(passage_blocks(benchmark, window, block_words, item_col,
                                 item_text_col)) or [Passages([], window)]
    found = own
    for i, passages in enumerate(blocks):
        found = found.withColumn(f"hits_{i}", _searcher(passages)("text"))
    hits = [F.col(f"hits_{i}") for i in range(len(blocks))]
    spans = (hits[0]["spans"] if len(hits) == 1 else
             F.pandas_udf(_merge_spans, "array<int>")(F.concat(
                 *[h["spans"] for h in hits])))
    items = F.array_sort(F.array_distinct(F.concat(
        *[h["items"] for h in hits])))
    found = found.select("doc_id", hits[0]["n_words"].alias("n_words"),
                         spans.alias("spans"), items.alias("items"))
    n_hit = F.aggregate(
        F.transform("spans", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)),
        F.lit(0).cast("long"), lambda total, x: total + x)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), "spans",
                        "items", (F.size("spans") > 0).alias("contaminated"))


def _merge_spans(spans: pd.Series) -> pd.Series:
    def merge(flat) -> list[int]:
        out: list[int] = []
        for start, end in sorted(zip(flat[::2], flat[1::2])):
            if out and start <= out[-1]:
                out[-1] = max(out[-1], end)
            else:
                out += [start, end]
        return out
    return spans.map(merge)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame,
                        window: int = 10, block_words: int = 2_000_000,
                        text_col: str = "text", item_col: str = "item_id",
                        item_text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage; all columns
    stay as they are."""
    for passages in passage_blocks(benchmark, window, block_words, item_col,
                                   item_text_col):
        docs = docs.where(
            F.size(_searcher(passages)(F.col(text_col))["spans"]) == 0)
    return docs


def items_digest(items: F.Column) -> F.Column:
    """SHA-256 of the comma-joined item ids."""
    return F.sha2(F.concat_ws(",", items).cast("binary"), 256)

