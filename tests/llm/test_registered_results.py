"""The columns that the training-data queries report, against plain Python over
every document of the smallest tables, and the pipeline from end to end."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pytest
import xxhash

import corpus_pipeline
from adpulse.llm import queries
from adpulse.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in
            read_table(spark, folder, "documents").collect()}


def _words(text):
    return WORD.findall(text.translate(UPPER))


def test_fingerprints(spark, folder, texts):
    for row in queries.near_duplicate_documents(spark, folder).collect():
        words = _words(texts[row.doc_id])
        shingles = [" ".join(words[i:i + 3])
                    for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b
                   for b in range(64))
        assert row.fingerprint == f"{bits:016x}"
        assert row.component_id <= row.doc_id


def test_secret_counts_and_digest(spark, folder, texts):
    kinds = [("assign", 2, 6, re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)", re.I | re.A)),
        ("access", 0, 20, re.compile("AKIA[A-Z0-9]+")),
        ("hex", 0, 24, re.compile("[0-9a-f]+"))]
    for row in queries.document_secrets(spark, folder).collect():
        found = sorted((m.start(), k, name, m.end())
                       for k, (name, group, least, pattern) in enumerate(kinds)
                       for m in pattern.finditer(texts[row.doc_id])
                       if len(m[group]) >= least)
        count = Counter(f[2] for f in found)
        assert [row.n_assign, row.n_access, row.n_hex] == [
            count[name] for name, *_ in kinds]
        assert row.base_sha256 == hashlib.sha256(",".join(
            f"{name}:{start}:{end}" for start, _, name, end in found)
            .encode()).hexdigest()


def test_likelihood_counts_and_gain(spark, folder, texts):
    held = {d: zlib.crc32(str(d).encode()) % 7 == 2 for d in texts}
    tokens = {d: [*_words(t), None] for d, t in texts.items()}
    seen = Counter(w for d, t in tokens.items() if not held[d] for w in t)
    total, size = sum(seen.values()), len(seen) + 1
    rows = queries.document_likelihood(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held[r.doc_id], len(own), sum(w in seen for w in own), total)
        assert r.base_score == pytest.approx(sum(
            math.log10((seen[w] + 1) / (total + size)) for w in own))
        assert r.score < 0


def test_toxicity_columns(spark, folder, texts):
    rows = queries.document_toxicity(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)


def test_pipeline_keeps_clean_documents_once(spark, folder, texts):
    documents = read_table(spark, folder, "documents")
    kept = documents
    for name, function in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id for r in kept.select("doc_id").collect()}
        kept = corpus_pipeline.stage(function(spark, kept, folder))
        assert kept.columns == documents.columns, name
        ids = [r.doc_id for r in kept.select("doc_id").collect()]
        assert len(ids) == len(set(ids)) and before.issuperset(ids), name
        assert len(ids) > len(before) / 2, name
    final = corpus_pipeline.run(spark, folder)
    assert sorted(r.doc_id for r in final.collect()) == sorted(ids)
    assert final.where("n_tokens != size(tokens)").count() == 0
