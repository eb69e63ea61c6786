"""WARC archives: writing pages as records, and reading them as chunk rows.

A record ends with an empty line, so Spark's text writer makes archives when
that is its separator: every task writes a gzip file of its own. Payloads over
`SEGMENT_BYTES` are continued in further records, as the format provides.

The reader never holds a whole record. Spark streams the lines of each file;
the payload leaves as rows of (record, chunk number), each with the digest of
the payload up to there, so the last chunk carries the digest of all of it.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ..session import new_work_dir
from .common import text_bytes

SEGMENT_BYTES = 1 << 20
CHUNK_BYTES = 1 << 18
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = ("record_id string, chunk int, record_type string, target_uri string, refers_to string, data binary, "
          "payload_bytes long, payload_digest string, last boolean")


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of a binary column in base 32: five hex digits make four letters."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(*fields: tuple[str, Column | str]) -> Column:
    """Header lines; a null value leaves its line out."""
    return F.concat_ws("", *[F.concat(F.lit(f"{name}: "), v if isinstance(v, Column) else F.lit(v), F.lit("\r\n"))
                             for name, v in fields])


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", min_revisit_bytes: int = 0,
                  date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of `pages` to the new folder `path`.

    Of rows with equal payloads of at least `min_revisit_bytes` bytes, the one
    with the smallest id is a response; the others are revisit records that
    refer to it and hold no payload. A null payload is empty. Rows without an
    id are responses, as are repeated rows of the smallest id.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.regexp_replace(url_col, r"[\r\n]+", " ").alias("url"),
                        text_bytes(payload_col).alias("body")).withColumn("digest", base32_sha1(F.col("body")))
    seen = rows.where(F.length("body") >= min_revisit_bytes).select("id", "digest")
    firsts = seen.groupBy("digest").agg(F.min("id").alias("first"))
    later = seen.join(firsts, "digest").where(F.col("id") > F.col("first")).distinct()
    rows = rows.join(later, ["id", "digest"], "left")

    name = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">"))
    size, revisit = F.length("body"), F.col("first").isNotNull()
    last = F.when(revisit, 0).otherwise(F.greatest(F.ceil(size / SEGMENT_BYTES) - 1, F.lit(0))).cast("int")
    cut = rows.select("*", name.alias("name"), size.alias("size"), last.alias("last"),
                      F.explode(F.sequence(F.lit(0), last)).alias("segment"))
    data = F.when(revisit, F.lit(b"")).otherwise(
        F.substring("body", F.col("segment") * SEGMENT_BYTES + 1, F.lit(SEGMENT_BYTES)))
    http = F.when(F.col("segment") == 0, F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("size").cast("string"), F.lit(RECORD_END))).otherwise("").cast("binary")
    block = F.concat(http, data)
    again, split = F.col("segment") > 0, F.col("last") > 0
    own_name = F.when(again, F.concat(F.lit("<urn:page-segment:"), F.col("id").cast("string"), F.lit(":"),
                                      F.col("segment").cast("string"), F.lit(">"))).otherwise(F.col("name"))
    header = F.concat(F.lit("WARC/1.1\r\n"), _header(
        ("WARC-Type", F.when(again, "continuation").when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", own_name),
        ("WARC-Date", date),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Segment-Number", F.when(split, (F.col("segment") + 1).cast("string"))),
        ("WARC-Segment-Origin-ID", F.when(again, F.col("name"))),
        ("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">"))),
        ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", F.length(block).cast("string"))), F.lit("\r\n"))
    record = F.concat(header.cast("binary"), block)
    cut.select(record.cast("string")).write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


class _Records:
    """Turns the lines of an archive into chunk rows."""

    def __init__(self, chunk_bytes: int, with_data: bool) -> None:
        self.chunk_bytes, self.with_data = chunk_bytes, with_data
        self.fields: dict[str, str] | None = None  # of the header being read
        self.left = 0  # bytes of the block to come
        self.http = False  # inside the HTTP header of a block
        self.record: dict | None = None

    def _row(self, last: bool) -> tuple:
        r = self.record
        if r["type"] == "revisit":
            size, digest = r["length"], r["digest"]
        else:
            size, digest = r["size"], base64.b32encode(r["sha1"].digest()).decode()
        data = bytes(r["data"]) if self.with_data else None
        row = (r["id"], r["chunk"], r["type"], r["uri"], r["refers"], data, size, digest, last)
        r["data"], r["pending"], r["chunk"] = bytearray(), 0, r["chunk"] + 1
        return row

    def finish(self) -> Iterator[tuple]:
        """The last chunk of the record at hand."""
        if self.record:
            yield self._row(True)
            self.record = None

    def _begin(self) -> Iterator[tuple]:
        f = self.fields
        self.fields, self.left = None, int(f.get("content-length", 0))
        kind = f.get("warc-type", "")
        if kind == "continuation":
            return
        yield from self.finish()
        self.http = "application/http" in f.get("content-type", "") and self.left > 0
        self.record = {"id": f.get("warc-record-id"), "type": kind, "uri": f.get("warc-target-uri"),
                       "refers": f.get("warc-refers-to"), "digest": f.get("warc-payload-digest", "").split(":")[-1],
                       "length": None, "chunk": 0, "size": 0, "pending": 0, "data": bytearray(), "sha1": hashlib.sha1()}

    def feed(self, line: bytes) -> Iterator[tuple]:
        while line:
            if self.left:
                part, line = line[:self.left], line[self.left:]
                self.left -= len(part)
                if self.http:
                    name, _, value = part.partition(b":")
                    if name.lower() == b"content-length":
                        self.record["length"] = int(value)
                    self.http = part.strip() != b"" and self.left > 0
                    continue
                r = self.record
                for at in range(0, len(part), self.chunk_bytes):
                    piece = part[at:at + self.chunk_bytes]
                    if r["pending"] and r["pending"] + len(piece) > self.chunk_bytes:
                        yield self._row(False)
                    r["sha1"].update(piece)
                    r["size"] += len(piece)
                    r["pending"] += len(piece)
                    if self.with_data:
                        r["data"] += piece
            elif self.fields is None:
                if line.startswith(b"WARC/"):
                    self.fields = {}
                return
            elif line.strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                self.fields[name.strip().lower()] = value.strip()
                return
            else:
                yield from self._begin()
                return


def read_archive(spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES,
                 with_data: bool = True) -> DataFrame:
    """The records of a folder of gzip archives as rows of CHUNKS.

    `payload_bytes` and `payload_digest` cover the payload up to the chunk; the
    row with `last` has the whole record's. A record without payload is one
    row; a revisit tells the size and digest of the payload it stands for.
    `with_data=False` leaves the bytes out. An empty archive has no rows.
    """
    arrow = to_arrow_schema(StructType.fromDDL(CHUNKS))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        records = _Records(chunk_bytes, with_data)
        for batch in batches:
            for line in batch.column(0):
                yield from records.feed(line.as_buffer().to_pybytes() + b"\n")
        yield from records.finish()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for row in rows(batches):
            found.append(row)
            held += len(row[5] or b"") + 200
            if held > 16 * chunk_bytes:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), arrow)], schema=arrow)
                found, held = [], 0
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), arrow)], schema=arrow)

    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary"))
    return lines.mapInArrow(run, CHUNKS)


def page_archive_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages as WARC records and report every record as read back."""
    path = new_work_dir(spark, "warc")
    write_archive(spark.read.parquet(f"{tables}/pages.parquet"), path)
    number = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return (read_archive(spark, path, with_data=False).where("last")
            .select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    number("refers_to").alias("refers_to")))
