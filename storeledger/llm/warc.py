"""Web archives in the WARC format that store equal payloads once.

Only headers are shuffled by payload digest to find the first capture of each
payload. Later captures become revisit records that point to it. Archives are
written and read by Spark's own file sources, so any store that Spark reaches
will do.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from io import BytesIO
from itertools import batched
from typing import IO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Records handed to Spark at once.
BATCH_RECORDS = 100
CRLF = "\r\n"
RECORD_URN = "urn:x-capture:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "record_id string, record_type string, url string, refers_to string, payload_bytes bigint, payload_digest string, payload string"
)


def _header(name: str, value: Column | str) -> Column:
    """A header line, or null if the value is null."""
    return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit(CRLF))


def _urn(record_id: Column) -> Column:
    return F.concat(F.lit(f"<{RECORD_URN}"), F.coalesce(record_id.cast("string"), F.lit("")), F.lit(">"))


def _uri(url: Column) -> Column:
    """The address without white space and control characters, which would break the header."""
    return F.regexp_replace(url, r"[\x00-\x20\x7F]+", "%20")


def resolve_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``first_id`` and ``first_url`` where an earlier capture has the same payload.

    ``captures`` has ``id, url, payload, digest, size``. The first capture of a
    payload is the one with the smallest id; payloads under ``min_bytes`` are
    never resolved.
    """
    headers = captures.where((F.col("size") >= min_bytes) & F.col("id").isNotNull()).select("digest", "id", "url")
    first = headers.groupBy("digest").agg(F.min("id").alias("first_id"), F.min_by("url", "id").alias("first_url"), F.count(F.lit(1)).alias("captures"))
    found = captures.join(first.where("captures > 1").drop("captures"), "digest", "left")
    revisits = ~F.col("id").eqNullSafe(F.col("first_id"))
    return found.withColumns({c: F.when(revisits, F.col(c)) for c in ("first_id", "first_url")})


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_bytes: int = 100,
    records_per_file: int = 10_000,
) -> None:
    """Write one WARC record per row to gzip files in the new folder ``path``.

    The payload is the text in UTF-8, empty for a null. Of equal payloads of at
    least ``min_bytes`` bytes, the row with the smallest id is written as a
    response and the others as revisits of it. Smaller payloads are always
    responses. Rows that share the smallest id are all responses; a row without
    an id never is the first, but can revisit one.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    captures = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
        F.octet_length(payload).alias("size"),
    )
    resolved = resolve_revisits(captures, min_bytes)
    revisit = F.col("first_id").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"),
        _header("Content-Length", F.col("size").cast("string")),
        F.lit(CRLF),
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    record = F.concat_ws(
        "",
        F.lit(f"WARC/1.1{CRLF}"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _urn(F.col("id"))),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", _uri(F.col("url"))),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, _header("WARC-Profile", REVISIT_PROFILE)),
        F.when(revisit, _header("WARC-Refers-To", _urn(F.col("first_id")))),
        F.when(revisit, _header("WARC-Refers-To-Target-URI", _uri(F.col("first_url")))),
        _header("Content-Type", "application/http; msgtype=response"),
        _header("Content-Length", F.octet_length(block).cast("string")),
        F.lit(CRLF),
        block,
    )
    writer = resolved.select(record.alias("value")).write.option("lineSep", CRLF * 2).option("compression", "gzip")
    writer.option("maxRecordsPerFile", records_per_file).text(path)


def _fields(lines: bytes) -> dict[str, str]:
    """Header fields by lower-case name, without the first line."""
    pairs = (line.split(":", 1) for line in lines.decode().split(CRLF)[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def _name(urn: str | None) -> str | None:
    return urn[len(RECORD_URN) + 1 : -1] or None if urn else None


def _headers(archive: IO[bytes]) -> bytes:
    """Bytes up to and with the next empty line, or the archive's end."""
    lines = []
    for line in archive:
        lines.append(line)
        if line == b"\r\n":
            break
    return b"".join(lines)


def _records(archive: IO[bytes], with_payload: bool) -> Iterator[tuple]:
    """The records of an archive, unpacked one after another."""
    while archive.peek(1):
        warc = _fields(_headers(archive))
        headers = _headers(archive)
        http, content = _fields(headers), archive.read(int(warc["content-length"]) - len(headers))
        archive.read(4)
        if warc["warc-type"] == "revisit":
            size, digest, payload = int(http["content-length"]), warc["warc-payload-digest"].split(":")[1], None
        else:
            size, digest, payload = len(content), hashlib.sha256(content).hexdigest(), content.decode() if with_payload else None
        yield (
            _name(warc["warc-record-id"]), warc["warc-type"], warc.get("warc-target-uri"), _name(warc.get("warc-refers-to")), size, digest, payload
        )


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Records of the archives in ``path``, one row each.

    ``record_id``, ``record_type`` (response or revisit), ``url``, ``refers_to``
    (record id of the response that a revisit repeats), ``payload_bytes``,
    ``payload_digest`` (SHA-256 in lower-case hex) and ``payload``. Size and
    digest of a response are taken from its payload as read, those of a revisit
    from its headers. A revisit's payload is null, as are all without
    ``with_payload``. Archives without records, as an empty table leaves them,
    give no rows.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                with gzip.open(BytesIO(content.as_py())) as archive:
                    for rows in batched(_records(archive, with_payload), BATCH_RECORDS):
                        columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                        yield pa.record_batch(columns, names=names)

    names = [c.split()[0] for c in RECORDS.split(", ")]
    types = [pa.int64() if c.endswith("bigint") else pa.string() for c in RECORDS.split(", ")]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.where("length > 0").select("content").mapInArrow(parse, RECORDS)
