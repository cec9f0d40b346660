"""The training-data operators applied to whole tables of a folder.

Every function takes ``(spark, base_dir)`` and returns one row per input row
(or per query and rank) with compact, comparable columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import (balanced_shards, ball_tree_search,
                         class_language_model, decontamination,
                         maxscore_search, periodic_runs, repeated_passages,
                         secret_scan, sentencepiece_codec,
                         simhash_dedup, toxicity, warc_archive,
                         wrapper_extraction)
from adpulse.llm.common import new_folder, remainder_of_id, stage
from adpulse.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are within three bits."""
    groups = simhash_dedup.near_duplicate_groups(
        read_table(spark, base_dir, "documents"), shingle_words=3,
        max_distance=3)
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find the benchmark passages of ten or more words in each document."""
    found = decontamination.contamination(
        read_table(spark, base_dir, "documents"),
        read_table(spark, base_dir, "benchmark"), window=10)
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        decontamination.items_digest(F.col("items")).alias("items_sha256"),
        "contaminated", "spans")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find credentials and random-looking strings in each document."""
    found = secret_scan.scan_secrets(read_table(spark, base_dir, "documents"))
    column = F.col("found")
    known = secret_scan.joined(column, secret_scan.KINDS[:3])
    return found.select(
        "doc_id",
        *[secret_scan.count_kind(column, k).alias(f"n_{k}")
          for k in secret_scan.KINDS[:3]],
        F.sha2(known.cast("binary"), 256).alias("base_sha256"),
        secret_scan.joined(column).alias("spans"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score each document for toxicity; a fifth of the ids (by hash) is held
    out of the fit."""
    docs = read_table(spark, base_dir, "documents")
    held_out = remainder_of_id("doc_id", 5) == 0
    model = toxicity.fit(docs, read_table(spark, base_dir, "labels")
                         .where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         toxicity.toxicity(model, docs["text"]).alias("score"))
    return scored.withColumn("predicted",
                             (F.col("score") >= 0.5).cast("int"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of each document, whether they decode to its text, and
    whether the SentencePiece library gives the same ids."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    encoded = sentencepiece_codec.encode(docs, round_trip="round_trip",
                                         parity="parity")
    return encoded.select("doc_id", F.size("tokens").alias("n_tokens"),
                          "tokens", "round_trip", "parity")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten highest inner products for every hundredth embedding."""
    vectors = read_table(spark, base_dir, "embeddings")
    return maxscore_search.top_k(vectors, vectors.where("vec_id % 100 = 0"),
                                 k=10)


def document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of each document under a class-based language model
    and under an add-one unigram model; a seventh of the ids is held out."""
    held_out = remainder_of_id("doc_id", 7) == 2
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), "text")
    training = docs.where(~F.col("held_out"))
    words = stage(class_language_model.vocabulary(training))
    model = class_language_model.train(training, words)
    return (class_language_model.score(docs, words, model)
            .withColumn("train_tokens", F.lit(model.tokens).cast("long"))
            .select("doc_id", "held_out", "n_tokens", "n_known",
                    "train_tokens", "base_score", "score"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder, and read every
    record back."""
    path = new_folder(spark)
    warc_archive.write_archives(read_table(spark, base_dir, "pages"), path)
    records = warc_archive.read_archives(spark, path, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest",
                          "record_type", "refers_to", "url")


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = wrapper_extraction.extract(read_table(spark, base_dir, "pages"))
    return texts.withColumn("n_chars",
                            F.char_length("text").cast("long"))


def repeated_passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove all bytes of 400-byte passages that occur more than once."""
    cut = repeated_passages.remove_repeats(
        read_table(spark, base_dir, "documents"), length=400)
    return cut.select("doc_id", "n_bytes", "n_removed",
                      (F.size("spans") / 2).cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ball_tree_search.rank_documents(
        read_table(spark, base_dir, "documents"),
        read_table(spark, base_dir, "benchmark"), k=10)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal all documents to eight shards with equal numbers of rows, equal
    texts to the same shard where there is room."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    keys = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_key"))
    dealt = balanced_shards.assign_shards(keys, ["text_key"], shards=8)
    return dealt.select("doc_id", "size", "text_crc32",
                        F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def periodic_run_summary(documents: DataFrame) -> DataFrame:
    """For each document the number of word runs, the one that repeats most
    often, and digests of all runs and of the text without repetitions."""
    found = periodic_runs.find_runs(documents)
    # The greatest length / period; equal ones by start, then period.
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(
        b["length"] * a["period"] > a["length"] * b["period"], b)
        .otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(
        ",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period"))
        .alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256)
        .alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256)
        .alias("collapsed_sha256")))
