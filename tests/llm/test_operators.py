"""Training-data operators against brute force, round trips and held-out
accuracy, on rows made up for the tests (NULLs, empty and long texts, repeated
rows, columns with clashing names)."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adpulse.llm import (class_language_model, decontamination,
                         maxscore_search, repeated_passages, secret_scan,
                         sentencepiece_codec, simhash_dedup, toxicity,
                         warc_archive, wrapper_extraction)
from adpulse.llm.components import connected_components

WORDS = [f"{a}{b}" for a in "bcdfghklmnprst" for b in
         ("ana", "elo", "iru", "ost", "üm")]


def _text(seed: int, size: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=size))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with copies, near copies and shared passages, and odd rows."""
    shared = _text(1, 120)
    rows = [(i, _text(100 + i % 25, 60 + i % 7)) for i in range(60)]
    rows += [(100 + i, f"{_text(i, 30)} {shared[i:]} {_text(50 + i, 20)}")
             for i in range(6)]
    rows += [(200, None), (201, ""), (202, "one"), (203, " \n\t "),
             (204, _text(7, 9000)), (205, "x" * 1000), (0, _text(100, 60)),
             (None, "no id"), (None, None)]
    return spark.createDataFrame(
        [(i, t, "word", 1) for i, t in rows],
        "doc_id long, text string, word string, count int").repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def _groups(fingerprints: dict, distance: int) -> dict:
    root = {b: b for b in fingerprints}

    def find(b):
        while root[b] != b:
            b = root[b]
        return b

    for a in fingerprints:
        for b in fingerprints:
            if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= distance:
                root[find(a)] = find(b)
    low: dict = {}
    for b, ids in fingerprints.items():
        low.setdefault(find(b), []).extend(i for i in ids if i is not None)
    return {b: min(low[find(b)], default=None) for b in fingerprints}


def test_simhash_groups_equal_all_pairs(docs, empty):
    got = simhash_dedup.near_duplicate_groups(docs, 3, 3).collect()
    assert len(got) == docs.count()
    ids: dict = {}
    for r in got:
        ids.setdefault(r.bits, []).append(r.doc_id)
    want = _groups(ids, 3)
    assert all(r.component_id == want[r.bits] for r in got)
    assert simhash_dedup.near_duplicate_groups(empty).count() == 0
    kept = simhash_dedup.keep_one_of_each(docs).select("doc_id").collect()
    assert Counter(r.doc_id for r in kept) == Counter(
        set(want.values()) - {None}) + Counter([None, None])


@pytest.mark.parametrize("part_rows", [16, 1 << 16])
def test_trie_join_finds_every_link(spark, part_rows):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(150)}
    for v in list(values):
        for _ in range(3):
            for _ in range(rng.randint(1, 4)):
                v ^= 1 << rng.randrange(64)
            values.add(v)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash_dedup.near_links(spark.createDataFrame(
        [(v,) for v in signed], "bits long"), 3, part_rows)
    got = {r.node: r.root for r in connected_components(links).collect()}
    want = _groups({v: [v] for v in signed}, 3)
    assert {v: got.get(v, v) for v in signed} == want


def test_contamination_equals_window_lookup(spark, docs, empty):
    items = [(1, _text(100, 60)[50:250]), (2, "one"), (3, None), (4, "!"),
             (5, _text(1, 14)), (5, _text(1, 14)), (None, _text(7, 12))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    windows: dict = {}
    for item, text in items:
        w = split((text or "").lower())
        for i in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item)
    want = []
    for r in docs.collect():
        w, hit, found = split((r.text or "").lower()), set(), set()
        for window, names in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= names - {None}
        want.append((r.doc_id, len(w), len(hit), sorted(map(str, found))))
    for block_words in (2_000_000, 20):
        got = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in
               decontamination.contamination(
                   docs, benchmark, block_words=block_words).collect()]
        assert sorted(got, key=repr) == sorted(want, key=repr)
        clean = decontamination.remove_contaminated(docs, benchmark,
                                                    block_words=block_words)
        assert clean.columns == docs.columns
        assert clean.count() == sum(not w[2] for w in want)
    assert decontamination.contamination(docs, empty, item_col="doc_id"
                                         ).where("contaminated").count() == 0


def test_secrets_are_found_and_redacted(spark):
    # Credentials invented for this test.
    rows = [(1, 'é password = "hunter22x" AKIA' + "B" * 16), (2, None),
            (3, "token=token = abcdefgh"), (4, "f" * 24 + " " + "f" * 23),
            (5, "key Zx8Qm2Lp9Vt4Rn7Kc1Wd5 end"), (6, "plain words only"),
            (7, "see 123e4567-e89b-12d3-a456-426614174000")]
    frame = spark.createDataFrame(rows, "doc_id int, text string")
    got = {r.doc_id: r.spans for r in secret_scan.scan_secrets(frame).select(
        "doc_id", secret_scan.joined(F.col("found")).alias("spans"))
        .collect()}
    assert got == {1: "assign:2:23,access:25:45", 2: "", 3: "", 6: "", 7: "",
                   4: "hex:0:24", 5: "entropy:4:25"}
    clean = {r.doc_id: r.text for r in secret_scan.redact(frame).collect()}
    assert clean[1] == "é [secret]\" [secret]" and clean[2] is None
    assert clean[5] == "key [secret] end" and clean[6] == rows[5][1]


def test_long_random_keys_are_found_and_paths_are_not(spark):
    # Keys generated for this test.
    rng = random.Random(11)
    letters = string.ascii_letters + string.digits
    keys = ["7a" + "".join(rng.choices(letters + more, k=size - 2))
            for size in (20, 40, 64, 128, 256) for more in ("", "+/", "-_")
            for _ in range(40)]
    keys += ["/" + k for k in keys[-40:]] + ["v1/a/b/" + keys[0]]
    keys.append("7a" + "".join(rng.choices(letters, k=20_000)))
    names = ["/usr/lib/python3/dist-packages/numpy",
             "com/2024/05/how-to-bake-bread-in-10-steps",
             "MAX_RETRY_COUNT_10_SECONDS", "getUserAccountDetailsFromCache2",
             "items/123E4567-e89b-12d3-a456-426614174000/edit",
             "a1/" * 20_000 + "end"]
    frame = spark.createDataFrame(
        list(enumerate(keys + names)), "doc_id int, text string")
    found = {r.doc_id for r in secret_scan.scan_secrets(frame)
             .where("size(found) > 0").collect()}
    assert len(found & set(range(len(keys)))) >= 0.99 * len(keys)
    assert not [n for i, n in enumerate(names, len(keys)) if i in found]


def test_window_entropy_equals_direct_count(spark):
    values = ["aab", "abcabcabc" * 3, "Zx8Qm2Lp9Vt4Rn7Kc1Wd5aaaaaaaaaaaaaaaa"]

    def bits(text):
        return -sum(c / len(text) * math.log2(c / len(text))
                    for c in Counter(text).values())

    frame = spark.createDataFrame([(v,) for v in values], "v string")
    for r in frame.select("v", secret_scan.window_entropy(F.col("v"), 20)
                          .alias("bits")).collect():
        want = max(bits(r.v[i:i + 20]) for i in
                   range(max(1, len(r.v) - 19)))
        assert abs(r.bits - want) < 1e-9


def test_toxicity_ignores_identity_terms(spark, empty):
    # Made-up labelled texts: insults are toxic; toxic ones name a group more
    # often, which must not make the group's name toxic.
    rng = random.Random(5)
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        words = rng.choices(WORDS, k=20)
        if toxic:
            words[3] = rng.choice(["zorkface", "blorghead"])
        if rng.random() < (0.6 if toxic else 0.1):
            words[5] = "muslim"
        rows.append((i, " ".join(words), int(toxic)))
    frame = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = toxicity.fit(frame.drop("toxic").where("doc_id >= 200"),
                         frame.drop("text"))
    scored = frame.withColumn("score", toxicity.toxicity(model,
                                                         F.col("text")))
    held = scored.where("doc_id < 200").collect()
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in held) >= 195
    score = model.scorer()
    assert abs(score("bana muslim") - score("bana christian")) < 0.05
    assert 0 <= score(None) == score("") < 0.5
    nothing = toxicity.fit(empty, frame.drop("text"))
    assert nothing.scorer()("any") == 0.5


def test_tokens_equal_the_reference_library_and_decode(docs):
    path = sentencepiece_codec.default_model_path()
    model = open(path, "rb").read()
    texts = [r.text or "" for r in docs.collect()] + [
        "  a  b ", "a----------b", "<s> </s> é😀\x00 ﷽", "\n\n\t z", "=" * 40]
    assert sentencepiece_codec.mismatches(texts, model) == []
    checked = sentencepiece_codec.Encoder(model, verify=True)
    assert all(checked.agrees(texts, checked(texts)))
    checked.differing.add(sentencepiece_codec.SPACE + "b")
    assert checked.agrees(["a b", "ab"], checked(["a b", "ab"])) == [
        False, True]
    encoded = sentencepiece_codec.encode(docs, path, round_trip="same",
                                         parity="equal")
    assert encoded.where("not same or not equal").count() == 0
    decoded = sentencepiece_codec.decode(encoded, path, into="back")
    assert decoded.where("back != coalesce(text, '')").count() == 0
    assert "word" in encoded.columns


def test_maxscore_equals_brute_force(spark):
    rng = random.Random(9)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(12)]) for i in range(400)]
    rows += [(500 + i, rows[i % 3][1]) for i in range(30)]
    rows += [(600, None), (601, [None] * 12), (602, [float("nan")] * 12),
             (None, rows[0][1]), (450, [])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>"
                                  ).repartition(4)
    got: dict = {}
    for r in maxscore_search.top_k(frame, frame.where("vec_id % 100 = 0"), 10,
                                   shard_rows=64, slice_rows=16,
                                   query_rows=2).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    exact = {r.vec_id: [math.floor(x * 1024) for x in r.embedding]
             for r in frame.where("vec_id < 600").collect()}
    assert set(got) == {i for i in exact if i % 100 == 0}
    for query, found in got.items():
        scores = sorted((-sum(a * b for a, b in zip(exact[query], v)), i)
                        for i, v in exact.items() if i != query)[:10]
        assert sorted(found) == [(n + 1, i, -s)
                                 for n, (s, i) in enumerate(scores)]
    assert maxscore_search.top_k(frame, frame.limit(0)).count() == 0
    empty = frame.where("vec_id = 450")
    assert [tuple(r)[2:] for r in maxscore_search.top_k(
        frame.where("vec_id in (1, 450)"), empty).collect()] == [(1, 0)]


def test_language_model_is_a_distribution_and_counts_exactly(docs, empty):
    training = docs.where("doc_id < 50")
    words = class_language_model.vocabulary(training)
    model = class_language_model.train(training, words, n_classes=8,
                                       class_words=30, known_words=40,
                                       endings=16)
    assert abs((10 ** model.transition).sum(1) - 1).max() < 1e-9
    counts = Counter(w for r in training.collect()
                     for w in class_language_model.tokens(r.text))
    total = sum(counts.values()) + len(counts) + 1
    got = class_language_model.score(docs, words, model).collect()
    want = [(r.doc_id, len(t := class_language_model.tokens(r.text)),
             sum(w in counts for w in t),
             round(sum(math.log10((counts[w] + 1) / total) for w in t), 5))
            for r in docs.collect()]
    assert sorted([(r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 5))
                   for r in got], key=repr) == sorted(want, key=repr)
    nothing = class_language_model.vocabulary(empty)
    unseen = class_language_model.train(empty, nothing)
    assert class_language_model.score(docs, nothing, unseen).where(
        "n_known > 0 or isnan(score)").count() == 0


@pytest.mark.parametrize("crowd", [1000, 3, 0])
def test_repeats_equal_brute_force(docs, crowd):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(b[i:i + 400] for _, b in rows for i in range(len(b) - 399))
    want = []
    for number, b in rows:
        cut = bytearray(len(b))
        for i in range(len(b) - 399):
            if seen[b[i:i + 400]] > 1:
                cut[i:i + 400] = b"\1" * 400
        want.append((number, sum(cut), hashlib.sha256(bytes(
            x for x, y in zip(b, cut) if not y)).hexdigest()))
    got = [(r.doc_id, r.n_removed, hashlib.sha256(r.kept).hexdigest())
           for r in repeated_passages.remove_repeats(
               docs, crowd=crowd).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert any(w[1] for w in want)


def test_archives_keep_pages_that_hold_record_heads(spark):
    fake = warc_archive.record(99, "x", b"fake").decode()
    rows = [(i, f"http://a/{i}", "same" if i % 3 == 0 else
             fake * (i % 5) + "WARC/1.1\r\nContent-Length: 5\r\n\r\n" + "y" * i)
            for i in range(60)] + [(500, None, None), (501, None, "")]
    frame = spark.createDataFrame(
        rows, "page_id long, url string, html string").repartition(2)
    path = tempfile.mkdtemp() + "/archives"
    warc_archive.write_archives(frame, path)
    first: dict = {}
    for i, _, html in rows:
        first.setdefault(html or "", i)
    want = sorted((i, url, len(html or ""), warc_archive.payload_digest(
        (html or "").encode()), None if first[html or ""] == i
        else first[html or ""]) for i, url, html in rows)
    for size in (1500, 1 << 24):
        got = warc_archive.read_archives(spark, path, size).collect()
        assert sorted((r.page_id, r.url, r.payload_bytes, r.payload_digest,
                       r.refers_to) for r in got) == want
        assert all(r.record_type == ("revisit" if r.refers_to is not None
                                     else "response") for r in got)


def test_main_text_leaves_template_out(spark):
    def page(i):
        return (f"<html><head><title>t</title></head><body><nav><a>Home</a>"
                f"</nav><div><p>Sign up today!</p></div><div><h1>Title {i}"
                f"</h1><p>Body &amp; more\n {i}<br>line<p>Second {i}</div>"
                "<div class='comments'>Nice</div><script>x<p></script>"
                "<footer>(c)")
    rows = [(i, f"https://A.example/{i}", page(i)) for i in range(12)]
    rows += [(20, "https://a.example/x", None), (21, None, "<p>Alone"),
             (22, "https://b.example", "")]
    frame = spark.createDataFrame(rows,
                                  "page_id int, url string, html string")
    got = {r.page_id: r.text for r in
           wrapper_extraction.extract(frame).collect()}
    assert got == {i: f"Title {i} Body & more {i} line Second {i}"
                   for i in range(12)} | {20: "", 21: "Alone", 22: ""}


def test_main_text_drops_only_text_equal_to_the_template(spark):
    def page(*paragraphs):
        return "<body><article>" + "".join(f"<p>{p}" for p in paragraphs)

    long = [f"Long {i}" for i in range(6)]
    want = {i: f"Body {i}" for i in range(18)}
    rows = [(i, "http://a/", page("We moved!", want[i])) for i in want]
    for i in (18, 19):
        want[i] = f"Opening {i} Body {i}"
        rows.append((i, "http://a/", page(f"Opening {i}", f"Body {i}")))
    for i in range(20, 40):  # six copies, the first of them the reference
        own = long if i < 26 else [f"First {i}", f"Second {i}"]
        want[i] = " ".join(own)
        rows.append((i, "http://b/", page(*own)))
    frame = spark.createDataFrame(rows, "page_id int, url string, html string")
    assert {r.page_id: r.text for r in
            wrapper_extraction.extract(frame).collect()} == want


def test_main_text_learns_every_layout_of_a_host(spark):
    def first(i):
        return f"<div><p>Sign up today!</p></div><div><p>Body {i}</p></div>"

    rows = [(0, ""), (1, "<h1>Not found</h1>")]
    rows += [(i, first(i)) for i in range(2, 16)]
    rows += [(i, f"<section><p>Call us!</p></section><table><tr><td>Body {i}")
             for i in range(16, 26)]
    rows += [(26, first(26) + "<section><p>More</p></section>")]
    frame = spark.createDataFrame(
        [(i, "http://a/", html) for i, html in rows],
        "page_id int, url string, html string")
    got = {r.page_id: r.text for r in
           wrapper_extraction.extract(frame).collect()}
    assert got == {0: "", 1: "Not found", 26: "Body 26 More"} | {
        i: f"Body {i}" for i in range(2, 26)}


def test_different_texts_with_one_id_are_all_kept(spark):
    rows = [(1, _text(1, 80)), (1, _text(2, 80)), (1, _text(2, 80)),
            (2, _text(3, 80)), (3, _text(3, 80)), (3, _text(4, 80))]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn(
        "text_key", F.lit("clash"))
    got = simhash_dedup.keep_one_of_each(frame).collect()
    assert sorted(map(tuple, got)) == sorted(
        (*rows[i], "clash") for i in (0, 1, 3, 5))
