"""Web archives (WARC): a writer that stores equal pages once, and a reader that survives damage."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from biblink.llm.common import stored

#: Bytes that can begin a record: a gzip member, or the version line of an uncompressed record.
_START = re.compile(rb"\x1f\x8b\x08|WARC/\d\.\d+\r\n")
_VERSION = re.compile(rb"WARC/\d\.\d+\r\n")
#: Compressed bytes that are unzipped at a time.
_CHUNK = 1 << 16

RECORD = ("archive string, offset bigint, length bigint, member_offset bigint, member_length bigint, problem string, record_id string, record_type string, "
          "refers_to string, url string, payload_bytes bigint, payload_digest string, payload binary")


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32."""
    digits = F.sha1(payload)
    # 5 hexadecimal digits are 20 bits, and so are 4 digits to the base 32.
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


@F.pandas_udf(BinaryType())
def _gzip_member(record: pd.Series) -> pd.Series:
    return record.map(lambda r: gzip.compress(r, 6, mtime=0))


def write_archives(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z", revisit_bytes: int = 0,
                   records_per_file: int = 5000) -> None:
    """Write one record for each row of ``pages`` (``page_id``, ``url``, ``html``) as ``.warc.gz`` files.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the smallest id is stored as a response; the others are revisit
    records that refer to it and hold no payload.  A null ``html`` is an empty
    payload; a null ``url`` leaves its header out; other columns are ignored.

    Each record is a gzip member of its own.  Spark's text writer joins and
    commits the files, so a repeated task leaves no half-written archive; its
    line separator is an empty gzip member.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", payload.alias("payload"),
                         payload_digest(payload).alias("digest"))
    shared = (pages.where(F.octet_length("payload") >= revisit_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    # Written first, so its true size decides whether the pages have to be shuffled to meet it.
    records = pages.join(stored(shared, "equal-pages"), "digest", "left")
    revisit = F.col("first_id") < F.col("page_id")

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    header("Content-Length", F.octet_length("payload")), F.lit("\r\n")).cast("binary")
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    head = F.concat(
        F.lit("WARC/1.1\r\n"), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.format_string("<urn:page:%d>", "page_id")), header("WARC-Date", F.lit(date)),
        header("WARC-Target-URI", F.col("url")), header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(
            header("WARC-Refers-To", F.format_string("<urn:page:%d>", "first_id")),
            header("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block)), F.lit("\r\n")).cast("binary")
    record = F.concat(head, block, F.lit("\r\n\r\n").cast("binary"))
    (records.select(_gzip_member(record).cast("string").alias("value")).write
     .option("encoding", "ISO-8859-1").option("lineSep", gzip.compress(b"", mtime=0).decode("latin-1"))
     .option("maxRecordsPerFile", records_per_file).text(path))


def parse_record(record: bytes) -> dict | str:
    """The fields of one uncompressed record, or what is wrong with it."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, colon, v in (line.partition(":") for line in lines) if colon}
    length = fields.get("content-length", "")
    if not gap or not version.startswith("WARC/") or not length.isascii() or not length.isdigit():
        return "header"
    size = int(length)
    if rest[size:size + 4] != b"\r\n\r\n":
        return "length"
    block, kind = rest[:size], fields.get("content-type", "").partition(";")[0].strip().lower()
    # Only a record that doesn't state its type is judged by how it begins.
    is_http = kind == "application/http" or not kind and block.startswith(b"HTTP/")
    http, _, payload = block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    revisit = fields.get("warc-type") == "revisit"
    if digest and not revisit and _contradicts(digest, payload):
        return "digest"
    stated = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    return {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
            "refers_to": fields.get("warc-refers-to"), "url": fields.get("warc-target-uri"),
            "payload_bytes": int(stated[1]) if revisit and stated else len(payload),
            "payload_digest": digest or None, "payload": None if revisit else payload,
            "size": len(head) + 4 + size + 4}


def _contradicts(digest: str, payload: bytes) -> bool:
    """Whether a digest (``algorithm:value``, or a bare SHA-1) is one of another payload.

    Known are MD5 and SHA digests in hexadecimal or base32; any other can't be checked.
    """
    algorithm, _, value = digest.rpartition(":")
    algorithm = algorithm.strip().lower().replace("-", "") or "sha1"
    if algorithm not in ("md5", "sha1", "sha256", "sha384", "sha512"):
        return False
    found = hashlib.new(algorithm, payload).digest()
    value = value.strip().rstrip("=").upper()
    known = {len(text): text for text in (found.hex().upper(), base64.b32encode(found).decode().rstrip("="))}
    return known.get(len(value), value) != value


def salvage(data: bytes, starts: re.Pattern[bytes] = _START) -> Iterator[dict]:
    """All readable records of an archive, and the byte ranges between them that can't be read.

    A record that fails a check (gzip checksum, header, length or payload
    digest) is passed over: reading goes on at the next place after its start
    where a gzip member or a version line (``starts``) begins a sound record.
    The bytes in between are reported as one gap with the first problem met.

    A gzip member may hold any number of records.  ``offset`` and ``length`` are
    then those of the member; ``member_offset`` and ``member_length`` say where
    in its unzipped bytes a record or gap lies.  Of a member that is cut short,
    the whole records before the cut are read, and the member is a gap too.
    """
    at, gap, problem = 0, None, None
    while at < len(data):
        rows, used, found = [], 0, "start"
        if starts.match(data, at):
            if data.startswith(b"\x1f\x8b\x08", at):
                plain, used, found = _unzip(data, at)
                rows = [row | {"offset": at, "length": used, "member_offset": row["offset"], "member_length": row["length"]}
                        for row in salvage(plain, _VERSION)]
                sound = [row for row in rows if "problem" not in row]
                if found or not sound:
                    found = found or (rows[0]["problem"] if rows else None)
                    rows = sound
            else:
                record = parse_record(data[at:_record_end(data, at)])
                found = record if isinstance(record, str) else None
                if not found:
                    used = record["size"]
                    rows = [{"offset": at, "length": used, **record}]
        if gap is not None and (rows or not found):
            yield {"offset": gap, "length": at - gap, "problem": problem}
            gap = None
        yield from rows
        if found:
            if gap is None:
                gap, problem = at, found
            following = starts.search(data, at + 1)
            at = following.start() if following else len(data)
        else:
            at += used
    if gap is not None:
        yield {"offset": gap, "length": len(data) - gap, "problem": problem}


def _unzip(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """The unzipped bytes of the gzip member at ``at``, its length, and what is wrong with it."""
    unzip, parts, end = zlib.decompressobj(31), [], at
    try:
        while not unzip.eof and end < len(data):
            parts.append(unzip.decompress(data[end:end + _CHUNK]))
            end = min(end + _CHUNK, len(data))
    except zlib.error:
        return b"", 0, "gzip"
    return b"".join(parts), end - len(unzip.unused_data) - at, None if unzip.eof else "truncated"


def _record_end(data: bytes, at: int) -> int:
    """Where the uncompressed record that starts at ``at`` says it ends."""
    head = data.find(b"\r\n\r\n", at)
    length = re.search(rb"(?im)^content-length:\s*(\d{1,18})\s*$", data[at:head]) if head > 0 else None
    return head + 8 + int(length[1]) if length else at


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``, and the gaps where none could be read.

    A gap has a ``problem`` and no record fields, so filter on
    ``problem is null`` for records and on the opposite for the quarantine log.
    A revisit has the payload length and digest of the page it refers to, but
    no payload.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, data in zip(batch.column(0), batch.column(1), strict=True):
                rows, size = [], 0
                for row in salvage(data.as_py()):
                    rows.append({name: row.get(name) for name in schema.names} | {"archive": archive.as_py()})
                    size += len(row.get("payload") or b"")
                    if size > 1 << 23:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in RECORD.split(", "))])
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, RECORD)
