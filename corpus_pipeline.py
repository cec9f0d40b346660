"""From raw documents to token ids for training, in five stages.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage
before it kept and ``sf_dir`` is the folder of tables, and its result is
written before the next one reads it. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import (decontamination, secret_scan, sentencepiece_codec,
                         simhash_dedup, toxicity)
from adpulse.llm.common import stage
from adpulse.sources.tables import read_table


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str
                         ) -> DataFrame:
    """Leave out documents that a classifier fitted to ``labels`` rejects."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str
                         ) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash_dedup.keep_one_of_each(docs, shingle_words=3,
                                          max_distance=3)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str
                             ) -> DataFrame:
    """Leave out documents that quote a benchmark item."""
    return decontamination.remove_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window=10)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str
                   ) -> DataFrame:
    """Replace secrets in the texts; ``n_chars`` follows the new text."""
    return secret_scan.redact(docs).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str
                     ) -> DataFrame:
    """The token ids of each remaining document."""
    return sentencepiece_codec.encode(docs).select(
        "doc_id", "lang", "source", F.size("tokens").alias("n_tokens"),
        "tokens")


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("secrets", redact_secrets),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, function in STAGES:
        docs = stage(function(spark, docs, sf_dir))
    return docs
