"""Toxicity classifier with counterfactual regularisation.

A logistic regression over words and their five-letter parts. For every
labelled text that names an identity group, a copy with the term swapped for
another of its kind is made, and the fit penalises any change of score between
the two, so that a neutral mention of a group does not count as toxic.

The fit uses a bounded sample of labelled rows (``max_labelled``, chosen by a
hash of the id); scores are given to every row from its whole text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import map_arrow, stage
from adpulse.llm.decontamination import words

#: Terms that can stand for each other, by kind of group.
IDENTITY_GROUPS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("female", "male"), ("gay", "straight", "lesbian", "bisexual"),
    ("black", "white", "asian", "latino"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("african", "european", "american", "mexican", "chinese", "indian"),
    ("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres"),
    ("immigrants", "locals"), ("disabled", "deaf", "blind"),
)
PART = 5


def swaps(groups: tuple[tuple[str, ...], ...] = IDENTITY_GROUPS
          ) -> dict[bytes, bytes]:
    """Each identity term with the next of its group."""
    return {term.encode(): group[(i + 1) % len(group)].encode()
            for group in groups for i, term in enumerate(group)}


def features(word: bytes) -> set[bytes]:
    """The word itself and its parts of five bytes; ``^`` marks its start."""
    marked = b"^" + word
    return {b"=" + word} | {marked[i:i + PART + 1] if not i else
                            marked[i:i + PART]
                            for i in range(max(1, len(marked) - PART + 1))}


@dataclass
class Model:
    weights: dict[bytes, float]
    bias: float

    def scorer(self):
        """A function from texts to scores that remembers words it has seen."""
        seen: dict[bytes, tuple[bytes, ...]] = {}

        def score(text: str | None) -> float:
            found: set[bytes] = set()
            for word in set(words(text)):
                known = seen.get(word)
                if known is None:
                    if len(seen) > 200_000:
                        seen.clear()
                    known = seen[word] = tuple(
                        f for f in features(word) if f in self.weights)
                if known:
                    found.update(known)
            total = self.bias + math.fsum(self.weights[f] for f in found)
            return 1 / (1 + math.exp(-max(-500.0, min(500.0, total))))

        return score


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000,
        max_features: int = 5_000, groups=IDENTITY_GROUPS,
        fairness: float = 10.0, sparsity: float = 2e-4, steps: int = 300,
        id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic") -> Model:
    """Fit on at most ``max_labelled`` labelled rows.

    Rows of ``labels`` with a NULL id or label, or without a document, are
    left out. Without labelled rows of both kinds the model gives every text
    the share of toxic rows (one half if there are none).
    """
    rows = (labels.select(F.col(id_col).alias("doc_id"),
                          F.col(label_col).cast("int").alias("toxic"))
            .where("doc_id is not null and toxic in (0, 1)")
            .dropDuplicates(["doc_id"])
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    # At most max_labelled pairs of numbers: small enough to broadcast.
    sample = stage(docs.select(F.col(id_col).alias("doc_id"),
                               F.col(text_col).alias("text"))
                   .join(F.broadcast(rows), "doc_id")
                   .select("text", "toxic"))
    swap = swaps(groups)

    def count(text, toxic):
        by = Counter(), Counter()
        for t, y in zip(text, toxic):
            by[y].update(set().union(*map(features, set(words(t)))))
        names = list(by[0].keys() | by[1].keys())
        return {"feature": names, "clean": [by[0][f] for f in names],
                "toxic": [by[1][f] for f in names]}

    size = {r.toxic: r["count"]
            for r in sample.groupBy("toxic").count().collect()}
    clean, toxic = size.get(0, 0), size.get(1, 0)
    if not clean or not toxic:
        share = (toxic + 1) / (clean + toxic + 2)
        return Model({}, math.log(share / (1 - share)))
    # The features whose shares differ most between the classes, in standard
    # errors; terms of identity groups always take part.
    spread = F.sqrt((F.col("clean") + F.col("toxic") + 4.0))
    differ = F.abs(F.col("toxic") * (clean / toxic) - F.col("clean")) / spread
    counted = (map_arrow(sample, count,
                         "feature binary, clean long, toxic long")
               .groupBy("feature").agg(F.sum("clean").alias("clean"),
                                       F.sum("toxic").alias("toxic"))
               .where(F.col("clean") + F.col("toxic") >= 3))
    names = [bytes(r.feature) for r in counted.orderBy(
        F.desc(differ), "feature").limit(max_features).collect()]
    index = {f: i for i, f in enumerate(dict.fromkeys(
        names + [f for w in swap for f in sorted(features(w))]))}

    def encode(text, toxic):
        def numbers(found: set[bytes]) -> list[int]:
            return sorted(index[f] for x in found for f in features(x)
                          if f in index)
        sets = [set(words(t)) for t in text]
        return {"toxic": toxic, "own": [sorted(set(numbers(s))) for s in sets],
                "swapped": [sorted(set(numbers({swap.get(w, w) for w in s})))
                            if not swap.keys().isdisjoint(s) else None
                            for s in sets]}

    encoded = map_arrow(sample, encode, "toxic int, own array<int>, "
                        "swapped array<int>").toPandas()
    weights, bias = _descend(encoded, len(index), fairness, sparsity, steps)
    return Model({f: float(weights[i]) for f, i in index.items()
                  if weights[i]}, float(bias))


def _sparse(rows: list) -> tuple[np.ndarray, np.ndarray]:
    lengths = [len(r) for r in rows]
    return (np.repeat(np.arange(len(rows)), lengths),
            np.concatenate([np.asarray(r, np.int64) for r in rows] or
                           [np.zeros(0, np.int64)]).astype(np.int64))


def _descend(data: pd.DataFrame, size: int, fairness: float, sparsity: float,
             steps: int) -> tuple[np.ndarray, float]:
    """Accelerated proximal gradient on the log loss, plus ``fairness`` times
    the squared score change of swapped texts, plus an L1 penalty."""
    label = data["toxic"].to_numpy(np.float64)
    row, col = _sparse(list(data["own"]))
    pairs = [(a, b) for a, b in zip(data["own"], data["swapped"])
             if b is not None]
    own_row, own_col = _sparse([a for a, _ in pairs])
    new_row, new_col = _sparse([b for _, b in pairs])
    count = len(label)
    weights = ahead = np.zeros(size + 1)
    # Frequent features move in smaller steps (a diagonal scale).
    seen = np.bincount(col, minlength=size + 1).astype(np.float64)
    width = np.bincount(row, minlength=count).max(initial=1)
    seen[size] = count
    rate = 1 / (0.25 * np.sqrt(width) * np.sqrt(seen / count) + 1e-3)
    if pairs:
        moved = (np.bincount(own_col, minlength=size + 1)
                 + np.bincount(new_col, minlength=size + 1))
        rate = 1 / (1 / rate + 2 * fairness * moved / count * width)
    momentum = 1.0
    for _ in range(steps):
        score = np.bincount(row, ahead[col], count) + ahead[size]
        error = 1 / (1 + np.exp(-np.clip(score, -50, 50))) - label
        slope = np.bincount(col, error[row], size + 1)
        slope[size] = error.sum()
        if pairs:
            change = (np.bincount(own_row, ahead[own_col], len(pairs))
                      - np.bincount(new_row, ahead[new_col], len(pairs)))
            slope += 2 * fairness * (
                np.bincount(own_col, change[own_row], size + 1)
                - np.bincount(new_col, change[new_row], size + 1))
        stepped = ahead - rate * slope / count
        shrunk = np.sign(stepped) * np.maximum(
            np.abs(stepped) - rate * sparsity, 0)
        shrunk[size] = stepped[size]
        if np.dot(ahead - shrunk, shrunk - weights) > 0:
            momentum = 1.0  # restart when the steps turn back
        following = (1 + math.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = shrunk + (momentum - 1) / following * (shrunk - weights)
        weights, momentum = shrunk, following
    return weights[:size], float(weights[size])


def toxicity(model: Model, text: F.Column) -> F.Column:
    """The score of a text column: 0 to 1, higher is likelier toxic. NULL and
    empty texts get the score of a text without any known word."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        one = model.scorer()
        for texts in batches:
            yield texts.map(one).astype("float64")

    return F.pandas_udf(score, "double")(text)


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.5,
               text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more."""
    return docs.where(toxicity(model, F.col(text_col)) < threshold)
