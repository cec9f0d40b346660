r"""WARC archives: writing pages, and reading with boundary-chain verification.

Reading splits archives into byte ranges. The bytes that begin a record may
also stand inside a payload, so a range alone cannot tell which records are
real. Each task therefore emits candidates: the offset of every possible
record and of its successor, as the candidate's own length says. Following
these links from the start of the file by pointer jumping keeps exactly the
records that belong to the file's chain. Within a range links are shortened by
the task, so the number of jumps grows with the logarithm of a file's ranges.

Records are written by Spark's text writer: every record ends with a line
feed, which is the writer's separator, and files appear only when committed.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.common import arrow_schema, map_arrow, stage

START = re.compile(rb"WARC/1\.[01]\r\n")
HEAD_END = b"\r\n\r\n"
RECORD = ("path string, offset long, record_type string, page_id long, "
          "url string, payload_bytes long, payload_digest string, "
          "refers_to long, payload binary")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes,
           refers_to: int | None = None) -> bytes:
    """One record; with ``refers_to`` a revisit, which leaves the payload
    out."""
    def name(number: int | None) -> str:
        return f"<urn:page:{'' if number is None else number}>"

    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    block = http + payload if refers_to is None else http
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": name(page_id),
              "WARC-Date": "1970-01-01T00:00:00Z",
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
              "Content-Type": "application/http; msgtype=response",
              "Content-Length": str(len(block))}
    if url:
        fields["WARC-Target-URI"] = re.sub(r"[\r\n]", "", url)
    if refers_to is not None:
        fields["WARC-Refers-To"] = name(refers_to)
        fields["WARC-Profile"] = ("http://netpreserve.org/warc/1.1/revisit/"
                                  "identical-payload-digest")
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return (b"WARC/1.1\r\n" + head.encode("utf-8", "surrogatepass") + b"\r\n"
            + block + HEAD_END)


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0,
                   id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> None:
    """Write one record per row of ``pages`` to a new folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the
    one with the smallest id is stored and the others refer to it. NULL pages
    have an empty payload. Rows with a NULL id, and repeated rows of the
    stored page, are stored in full.
    """
    own = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(html_col).cast("string"), F.lit(""))
        .cast("binary").alias("payload"))
    keyed = own.withColumn("digest", F.sha1("payload"))
    large = (keyed.where(F.octet_length("payload") >= min_revisit_bytes)
             .select("page_id", "digest"))
    first = stage(large.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
        .where("n > 1").drop("n"))
    revisits = stage(large.join(first, "digest")
                     .where("page_id > refers_to").distinct())

    def build(page_id, url, payload, refers_to):
        return {"value": list(map(record, page_id, url, payload, refers_to))}

    # The separator of the text writer is each record's last byte.
    (map_arrow(keyed.join(revisits, ["page_id", "digest"], "left")
               .select("page_id", "url", "payload", "refers_to"),
               build, "value binary")
     .select(F.expr("substring(value, 1, octet_length(value) - 1)")
             .cast("string").alias("value"))
     .write.option("lineSep", "\n").text(path))


class Archive:
    """Reads ranges of one file in any store that Arrow reaches."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(
            re.sub(r"^file:/+", "file:///", path))
        self.file = store.open_input_file(name)
        self.size = self.file.size()

    def read(self, start: int, size: int) -> bytes:
        return self.file.read_at(max(0, min(size, self.size - start)), start)

    def head(self, data: bytes, at: int, offset: int) -> tuple[dict, int]:
        """Fields and length of the head at ``at`` in ``data``, which begins
        at ``offset`` of the file; no fields if there is no valid head."""
        end = data.find(HEAD_END, at)
        size = 1 << 16
        while end < 0 and offset + len(data) < self.size:
            data, at, offset = self.read(offset + at, size), 0, offset + at
            end, size = data.find(HEAD_END), size * 4
            if end < 0 and len(data) < size // 4:
                break
        if end < 0:
            return {}, 0
        fields = dict(re.findall(rb"(?m)^([\w-]+):[ \t]*([^\r\n]*)",
                                 data[at:end]))
        fields = {k.lower(): v for k, v in fields.items()}
        if not fields.get(b"content-length", b"").isdigit():
            return {}, 0
        return fields, end + len(HEAD_END) - at


def _candidates(path: str, start: int, end: int) -> list[tuple[int, int]]:
    """Possible records that begin in the range, each with the offset at which
    its chain leaves the range."""
    archive = Archive(path)
    data = archive.read(start, end - start + 16)
    following: dict[int, int] = {}
    for match in START.finditer(data):
        at = match.start()
        if start + at < end:
            fields, length = archive.head(data, at, start)
            if fields:
                following[start + at] = (start + at + length + int(
                    fields[b"content-length"]) + len(HEAD_END))
    for at in sorted(following, reverse=True):
        following[at] = following.get(following[at], following[at])
    return sorted(following.items())


def _records(path: str, start: int, end: int, payloads: bool
             ) -> Iterator[tuple]:
    """The records of the chain that begin in ``[start, end)``."""
    archive = Archive(path)
    data, offset = archive.read(start, end - start), start
    while start < end:
        fields, length = archive.head(data, start - offset, offset)
        if not fields:
            return
        size = int(fields[b"content-length"])
        at = start - offset + length
        block = data[at:at + size]
        if len(block) < size:
            block = archive.read(start + length, size)
        http, _, payload = block.partition(HEAD_END)
        kind = fields.get(b"warc-type", b"").decode()
        digest = payload_digest(payload)
        total = len(payload)
        if kind == "revisit":
            digest = fields[b"warc-payload-digest"].decode()[5:]
            total = int(re.search(rb"Content-Length: (\d+)", http)[1])

        def page(name: bytes) -> int | None:
            found = re.fullmatch(rb"<urn:page:(-?\d+)>", fields.get(name, b""))
            return int(found[1]) if found else None

        url = fields.get(b"warc-target-uri")
        yield (path, start, kind, page(b"warc-record-id"),
               url and url.decode("utf-8", "replace"), total, digest,
               page(b"warc-refers-to"), payload if payloads else None)
        start += length + size + len(HEAD_END)


def read_archives(spark: SparkSession, path: str,
                  range_bytes: int = 16 << 20, payloads: bool = True
                  ) -> DataFrame:
    """The records of all archives below ``path``.

    Digest and size are those of the full payload; a revisit's come from its
    head, as does the page it refers to. After damage a file's chain ends, and
    nothing behind it is taken for a record.
    """
    files = (spark.read.format("binaryFile").load(path)
             .select("path", "length").where("length > 0"))
    ranges = stage(files.select("path", "length", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1,
        F.lit(range_bytes).cast("long"))).alias("start")).select(
            "path", "start",
            F.least("length", F.col("start") + range_bytes).alias("end")))
    count, longest = ranges.agg(F.count("*"), F.max("start")).first()
    tasks = max(1, min(count, 20_000))

    def scan(path, start, end):
        found = [(p, at, to) for p, s, e in zip(path, start, end)
                 for at, to in _candidates(p, s, e)]
        return {"path": [f[0] for f in found], "at": [f[1] for f in found],
                "next": [f[2] for f in found]}

    links = stage(map_arrow(ranges.repartition(tasks), scan,
                            "path string, at long, next long"))
    reached = files.select("path", F.lit(0).cast("long").alias("at"))
    hops = (longest or 0) // range_bytes
    for _ in range(hops.bit_length()):
        reached = stage(reached.unionAll(
            reached.join(links, ["path", "at"])
            .select("path", F.col("next").alias("at"))).distinct())
        links = stage(links.join(links.select(
            "path", F.col("at").alias("next"), F.col("next").alias("far")),
            ["path", "next"]).select("path", "at", F.col("far").alias("next")))
    entries = reached.withColumn(
        "start", F.expr(f"at - at % {range_bytes}")).join(
            ranges, ["path", "start"]).where("at < end").select(
                "path", "at", "end")
    target = arrow_schema(spark, RECORD)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                rows, held = [], 0
                for row in _records(entry["path"], entry["at"], entry["end"],
                                    payloads):
                    rows.append(row)
                    held += len(row[-1] or b"")
                    if held > 8 << 20 or len(rows) == 10_000:
                        yield table(rows)
                        rows, held = [], 0
                if rows:
                    yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows), target)],
            schema=target)

    return entries.repartition(tasks).mapInArrow(read, RECORD)
