"""Class-based n-gram language model with exchange clustering.

Brown et al., "Class-Based n-gram Models of Natural Language" (1992): a text's
probability is the product of transitions between word classes and of words
within their class. Classes come from the exchange algorithm: each word in
turn moves to the class that raises the likelihood of the training text most.

Every word is clustered. The ``class_words`` most frequent move one by one; of
the others, those with the same ending (the last three bytes) move together, as
most of them are too rare to be placed alone. Words that were never seen get the
class of their ending too.

The training texts are counted by Spark in every pass (how often each word or
ending follows and precedes each class); the moves need only those counts, whose
size is set by the model's parameters and not by the corpus. Frequent words are
looked up in the tasks; all others are joined with the vocabulary, so no task
ever holds it whole.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import arrow_schema, slices, stage

END = b"\n"  # no word holds white space
LAST = 0  # the class of the end of a text


class Numbers(dict):
    """Numbers of frequent words; other words have one for their ending."""

    def __init__(self, words: list[bytes], first: int, endings: int):
        super().__init__(zip(words, range(len(words))))
        self.first, self.endings = first, endings

    def __missing__(self, word: bytes) -> int:
        return self.first + crc32(word[-3:]) % self.endings

    def __reduce__(self):
        return Numbers, (list(self), self.first, self.endings)

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def ending(word: F.Column, endings: int) -> F.Column:
    """The number of a word's ending, from 0, as :class:`Numbers` has it."""
    return F.crc32(F.substring(word, F.greatest(F.octet_length(word) - 2,
                                                F.lit(1)), F.lit(3))) % endings


def tokens(text: str | None) -> list[bytes]:
    """Words in ASCII lower case, then the end of the text."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    found.append(END)
    return found


def vocabulary(docs: DataFrame, text_col: str = "text",
               held_words: int = 400_000) -> DataFrame:
    """``(word, count)`` over all texts, the end of a text included."""
    schema = "word binary, count long"
    target = arrow_schema(docs.sparkSession, schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for part in slices(batch):
                for text in part.column(0).to_pylist():
                    seen.update(tokens(text))
                if len(seen) > held_words:
                    yield rows(seen)
                    seen.clear()
        yield rows(seen)

    def rows(seen: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.binary()),
             pa.array(list(seen.values()), pa.int64())], schema=target)

    return (docs.select(text_col).mapInArrow(count, schema)
            .groupBy("word").agg(F.sum("count").alias("count")))


@dataclass
class ClassModel:
    """Frequent words with their count; then, for them and for each ending, the
    class and its log10 emission total; and class transitions."""

    index: Numbers
    counts: np.ndarray
    classes: np.ndarray
    class_total: np.ndarray
    transition: np.ndarray
    tokens: int
    words: int

    @property
    def base_total(self) -> float:
        return math.log10(self.tokens + self.words + 1)


def train(docs: DataFrame, words: DataFrame, n_classes: int = 48,
          class_words: int = 8192, endings: int = 2048,
          known_words: int = 200_000, passes: int = 5, smoothing: float = 5.0,
          text_col: str = "text") -> ClassModel:
    """Fit the model to ``docs``, whose vocabulary is ``words``.

    ``known_words`` bounds the words sent to every task. An empty table gives
    a model in which every word is unseen.
    """
    total = words.agg(F.sum("count"), F.count("*")).first()
    n_tokens, n_words = int(total[0] or 0), total[1]
    top = words.orderBy(F.desc("count"), "word").limit(known_words).collect()
    by_word = {END: 0} | {bytes(r["word"]): r["count"] for r in top}
    names = list(by_word)  # the end of a text comes first
    counts = np.array(list(by_word.values()), np.int64)
    alone = min(class_words, len(names))
    index = Numbers(names[:alone], alone, endings)

    encoded = stage(_encoded(docs, index, text_col))
    # The first classes are dealt by frequency.
    classes = 1 + np.arange(alone + endings) % (n_classes - 1)
    classes[0] = LAST
    best = -math.inf
    chosen, pairs = classes, np.zeros((n_classes, n_classes))
    for turn in range(passes + 1):
        before, after = _contexts(encoded, classes, n_classes)
        now = np.zeros((n_classes, n_classes))
        np.add.at(now.T, classes, before)
        value = _likelihood(now)
        if value <= best:  # the moves no longer help
            break
        best, chosen, pairs = value, classes, now
        if turn < passes:
            classes = exchange(classes, before, after, now)

    size = pairs.sum(0)
    share = (size + 1) / (size.sum() + n_classes)
    transition = np.log10((pairs + smoothing * share)
                          / (pairs.sum(1, keepdims=True) + smoothing))
    # Words and their tokens by class, with one more word for all unseen ones.
    members = np.bincount(chosen[:alone], counts[:alone] + 1.0, n_classes) + 1
    by_ending = (words.join(F.broadcast(words.sparkSession.createDataFrame(
        [(name,) for name in names[:alone]], "word binary")), "word",
        "left_anti").groupBy(ending(F.col("word"), endings).alias("ending"))
        .agg(F.sum(F.col("count") + 1).alias("n")).collect())
    for row in by_ending:
        members[chosen[alone + row["ending"]]] += row["n"]
    # Words known beyond those that move alone have the class of their ending.
    listed = np.concatenate([chosen[:alone],
                             chosen[index.of(names[alone:])], chosen[alone:]])
    return ClassModel(Numbers(names, len(names), endings), counts, listed,
                      np.log10(members), transition, n_tokens, n_words)


def _encoded(docs: DataFrame, index: Numbers, text_col: str) -> DataFrame:
    """The texts as word numbers, one after the other, in packed rows."""
    schema = "ids binary"
    target = arrow_schema(docs.sparkSession, schema)
    kind = _kind(index.first + index.endings)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                ids = np.fromiter(map(index.__getitem__, chain.from_iterable(
                    map(tokens, part.column(0).to_pylist()))), kind)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids.tobytes()], pa.binary())], schema=target)

    return docs.select(text_col).mapInArrow(encode, schema)


def _kind(words: int) -> type:
    return np.uint16 if words <= 1 << 16 else np.uint32


def _contexts(encoded: DataFrame, classes: np.ndarray, n_classes: int,
              chunk: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """How often each word stands after, and before, each class.

    Every row starts after the end of a text and ends with one.
    """
    words = len(classes)
    kind = _kind(words)
    schema = "chunk int, counts binary"
    target = arrow_schema(encoded.sparkSession, schema)
    cells = chunk * 2 * n_classes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((words, 2, n_classes), np.int64)
        for batch in batches:
            for row in batch.column(0):
                ids = np.frombuffer(row.as_py(), kind).astype(np.int64)
                own = classes[ids]
                for side, near in ((0, np.concatenate([[LAST], own[:-1]])),
                                   (1, np.concatenate([own[1:], [LAST]]))):
                    seen[:, side] += np.bincount(
                        ids * n_classes + near, minlength=words * n_classes
                    ).reshape(words, n_classes)
        flat = np.zeros(-(-words // chunk) * cells, np.int64)
        flat[:seen.size] = seen.ravel()
        yield from packed(enumerate(flat.reshape(-1, cells)))

    def packed(rows) -> Iterator[pa.RecordBatch]:
        for number, counts in rows:
            if counts.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int32()),
                     pa.array([counts.tobytes()], pa.binary())],
                    schema=target)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counts in zip(batch.column(0).to_pylist(),
                                      batch.column(1)):
                held = sums.setdefault(number, np.zeros(cells, np.int64))
                held += np.frombuffer(counts.as_py(), np.int64)
        yield from packed(sums.items())

    out = np.zeros((-(-words // chunk), cells), np.int64)
    for row in (encoded.mapInArrow(count, schema).repartition("chunk")
                .mapInArrow(add, schema).collect()):
        out[row["chunk"]] += np.frombuffer(row["counts"], np.int64)
    both = out.ravel()[:words * 2 * n_classes].reshape(words, 2, n_classes)
    return both[:, 0].astype(float), both[:, 1].astype(float)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1.0))


def _likelihood(pairs: np.ndarray) -> float:
    """The part of the log likelihood that the classes decide."""
    return float(_xlogx(pairs).sum() - _xlogx(pairs.sum(0)).sum()
                 - _xlogx(pairs.sum(1)).sum())


def exchange(classes: np.ndarray, before: np.ndarray, after: np.ndarray,
             pairs: np.ndarray) -> np.ndarray:
    """Move each word to its best class, most frequent word first.

    ``pairs[a, b]`` counts class ``b`` after class ``a`` and follows every
    move. The end of a text keeps its class.
    """
    classes, pairs = classes.copy(), pairs.copy()
    for word in np.flatnonzero(classes != LAST):
        left, right, old = before[word], after[word], classes[word]
        pairs[:, old] -= left
        pairs[old] -= right
        np.maximum(pairs, 0, out=pairs)
        size = pairs.sum(0)
        gain = (_xlogx(pairs + left[:, None]) - _xlogx(pairs)).sum(0) \
            + (_xlogx(pairs + right) - _xlogx(pairs)).sum(1) \
            - 2 * (_xlogx(size + left.sum()) - _xlogx(size))
        gain[LAST] = -np.inf
        new = int(np.argmax(gain))
        classes[word] = new
        pairs[:, new] += left
        pairs[new] += right
    return classes


def score(docs: DataFrame, words: DataFrame, model: ClassModel,
          text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with ``n_tokens``, ``n_known`` (tokens of
    the vocabulary), ``base_score`` (add-one unigram) and ``score`` (class
    model), both log10 probabilities of the whole text.

    NULL and empty texts consist of their end. Repeated rows stay repeated.
    Columns that have the name of a result are replaced.
    """
    keep = [c for c in docs.columns if c not in (
        text_col, "n_tokens", "n_known", "base_score", "score")]
    rows = docs.select(F.struct(*keep).alias("kept"),
                       F.monotonically_increasing_id().alias("row"),
                       F.col(text_col).alias("text"))
    kept_type = rows.schema["kept"].dataType.simpleString()
    schema = (f"kept {kept_type}, row long, n_tokens long, n_known long, "
              "base_score double, score double, "
              "others array<struct<word: binary, n: int>>")
    target = arrow_schema(docs.sparkSession, schema)
    known = len(model.counts)
    # The counts of other words are joined below.
    amount = np.append(np.log10(model.counts + 1.0),
                       np.zeros(model.index.endings))

    def one(text: str | None) -> tuple:
        words = tokens(text)
        ids = model.index.of(words)
        own = model.classes[ids]
        seen = amount[ids].sum()
        value = seen - model.class_total[own].sum() + model.transition[
            np.concatenate([[LAST], own[:-1]]), own].sum()
        other = Counter(words[i] for i in np.flatnonzero(ids >= known))
        unseen = other.total() + words.count(END) * (not model.counts[0])
        return (len(ids), len(ids) - unseen,
                float(seen - len(ids) * model.base_total), float(value),
                [{"word": w, "n": n} for w, n in other.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = list(zip(*map(one, part.column(2).to_pylist())))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(target[0].type), part.column(1),
                     *[pa.array(c, f.type) for c, f in zip(
                         found, list(target)[2:])]], schema=target)

    scored = stage(rows.mapInArrow(run, schema))
    others = (scored.select("row", F.explode("others").alias("o"))
              .select("row", "o.*").join(words, "word")
              .groupBy("row").agg(
                  F.sum(F.col("n") * F.log10(F.col("count") + 1.0))
                  .alias("more"), F.sum("n").alias("n_more")))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(others, "row", "left").select(
        "kept.*", "n_tokens",
        (F.col("n_known") + F.coalesce("n_more", F.lit(0))).alias("n_known"),
        (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"))
