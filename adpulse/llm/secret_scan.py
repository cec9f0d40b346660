r"""Secret scan with column functions only.

Three patterns find credentials with a known shape. On top, strings that look
random are found by the Shannon entropy of a window sliding over them, kept
per character class (hexadecimal digits; the base-64 alphabet) by adding the
character that enters and removing the one that leaves. Placeholders, UUIDs,
and paths and names made of words and numbers only are not reported by entropy.

Spans are ``kind:start:end`` in code points, end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]"""
          r"""\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]+"
# A maximal run of 24 or more; shorter runs would be dropped anyway.
HEX = r"[0-9a-f]{24,}"
# A long run of the base-64 alphabet that mixes letters and digits.
CANDIDATE = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])"
             r"(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}")
HEX_ONLY = r"^[0-9a-fA-F]+$"
PLACEHOLDER = (r"(?i:example|placeholder|changeme|your[_-]|0123456789"
               r"|abcdef0)")
# A UUID, a number, a word in one case, or words joined by capitals.
FAMILIAR = (r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})|[0-9]{1,19}"
            r"|[A-Za-z]?[a-z]{0,14}[0-9]{0,4}|[A-Z]{1,15}[0-9]{0,4}"
            r"|[A-Za-z][a-z]{2,14}(?:[A-Z][a-z]{2,14}){1,9}[0-9]{0,4}")
# Paths and names hold familiar parts only. One part alone is too short to be
# a candidate unless capitals join it, so random keys practically never match.
ALLOWED = rf"{PLACEHOLDER}|^(?:(?:{FAMILIAR})(?:[+/_-]++|$))++$"
WINDOW = 20
MIN_BITS = {"hex": 3.0, "base64": 3.7}
REDACTED = "[secret]"


def _found(text: Column, pattern: str, kind: str) -> Column:
    """All matches as ``(start, kind, end, match)``, in order.

    The text between matches is what splitting leaves, so positions are sums
    of lengths. Texts without a match, which are most, are searched only once.
    """
    none = F.array().cast(
        "array<struct<start:int,kind:int,end:int,match:string>>")
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    rows = F.zip_with(gaps, matches, lambda gap, match: F.struct(
        F.char_length(gap).alias("gap"), match.alias("match")))
    start = F.struct(F.lit(0).alias("at"), none.alias("out"))

    def step(state: Column, row: Column) -> Column:
        begin = state["at"] + row["gap"]
        end = begin + F.char_length(row["match"])
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(
            F.struct(begin.alias("start"),
                     F.lit(KINDS.index(kind)).alias("kind"),
                     end.alias("end"), row["match"].alias("match"))
        )).alias("out"))

    return F.when(text.rlike(pattern), F.aggregate(
        F.filter(rows, lambda r: r["match"].isNotNull()), start, step,
        lambda state: state["out"])).otherwise(none)


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often it is
    used, also within further lambdas."""
    return F.get(F.transform(F.array(value), body), 0)


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` successive
    characters of ``value``.

    The state holds the count of each distinct character and the sum of
    ``c * log2(c)`` over them; a step changes two counts, so the time grows
    with the length of ``value`` only.
    """

    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))

    def numbered(letters: Column) -> Column:
        return _bound(F.array_distinct(letters), lambda alphabet: F.transform(
            letters, lambda c: F.array_position(alphabet, c).cast("int") - 1))

    def highest(codes: Column) -> Column:
        first = F.slice(codes, 1, window)
        counts = F.transform(
            F.sequence(F.lit(0), F.array_max(codes)),
            lambda a: F.size(F.filter(first, lambda c: c == a)))
        start = _bound(counts, lambda held: _bound(
            F.aggregate(held, F.lit(0.0), lambda s, c: s + weight(c)),
            lambda total: F.struct(held.alias("counts"), total.alias("sum"),
                                   total.alias("low"))))

        def slide(state: Column, i: Column) -> Column:
            leaves, enters = F.get(codes, i - 1), F.get(codes, i - 1 + window)
            old, new = F.get(state["counts"], leaves), F.get(
                state["counts"], enters)
            moved = F.when(leaves == enters, state["sum"]).otherwise(
                state["sum"] - weight(old) + weight(old - 1)
                - weight(new) + weight(new + 1))
            changed = F.transform(state["counts"], lambda c, k: c
                                  - (k == leaves).cast("int")
                                  + (k == enters).cast("int"))
            return F.struct(changed.alias("counts"), moved.alias("sum"),
                            F.least(state["low"], moved).alias("low"))

        steps = F.when(F.size(codes) > window, F.sequence(
            F.lit(1), F.size(codes) - window)).otherwise(
                F.array().cast("array<int>"))
        size = F.least(F.lit(window), F.size(codes))
        return F.aggregate(steps, start, slide,
                           lambda s: F.log2(size) - s["low"] / size)

    return _bound(_bound(F.split(value, ""), numbered), highest)


def _random_looking(match: Column, window: int) -> Column:
    bits = F.when(match.rlike(HEX_ONLY), F.lit(MIN_BITS["hex"])).otherwise(
        F.lit(MIN_BITS["base64"]))
    return ~match.rlike(ALLOWED) & (window_entropy(match, window) >= bits)


def secret_spans(text: Column, window: int = WINDOW) -> Column:
    """All findings in ``text`` as an array of ``(start, kind, end)`` structs,
    ordered by start, then kind. NULL has none."""
    text = F.coalesce(text, F.lit(""))
    value = F.regexp_extract
    assigned = F.filter(
        _found(text, ASSIGN, "assign"),
        lambda m: F.char_length(value(m["match"], ASSIGN, 2)) >= 6)
    access = F.filter(_found(text, ACCESS, "access"),
                      lambda m: F.char_length(m["match"]) >= 20)
    random = F.filter(_found(text, CANDIDATE, "entropy"),
                      lambda m: _random_looking(m["match"], window))
    spans = F.concat(assigned, access, _found(text, HEX, "hex"), random)
    return F.array_sort(F.transform(spans, lambda m: F.struct(
        m["start"], m["kind"], m["end"])))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``(doc_id, found)`` for every row: the spans of :func:`secret_spans`.

    NULL and empty texts give an empty array; repeated rows stay repeated.
    """
    return docs.select(F.col(id_col).alias("doc_id"),
                       secret_spans(F.col(text_col), window).alias("found"))


def joined(found: Column, kinds: tuple[str, ...] = KINDS) -> Column:
    """Spans of the given kinds as comma-joined ``kind:start:end``."""
    names = F.array(*map(F.lit, KINDS))
    chosen = F.filter(found, lambda s: F.get(names, s["kind"]).isin(*kinds))
    return F.concat_ws(",", F.transform(chosen, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"),
        s["end"].cast("string"))))


def count_kind(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == KINDS.index(kind))
                  ).cast("long")


def redact(docs: DataFrame, text_col: str = "text", window: int = WINDOW
           ) -> DataFrame:
    """``docs`` with every found span of the text replaced by ``[secret]``;
    overlapping spans are replaced once. Other text and columns stay."""
    text = F.col(text_col)
    found = secret_spans(text, window)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(state["out"], kept, F.lit(REDACTED)))
            .otherwise(state["out"]).alias("out"))

    clean = F.aggregate(found, start, step, lambda s: F.concat(
        s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))
    return docs.withColumn(text_col, clean)
