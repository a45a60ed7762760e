"""WARC records (ISO 28500) and a content-addressed archive for them.

A record consists of `head`, the raw bytes of its WARC and HTTP headers, and `payload`. The archive
has two Parquet tables: deduplicated payloads keyed by SHA-256 digest (`address`), and every
record's headers with its payload address. Joining them restores the original records byte for byte.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.llm.rows import bloom_left_join, split_by_bloom_filter
from dewline.storage import materialize, write_and_read

PAGE_ID_FIELD = "Dewline-Page-ID"

_BLANK_LINE = b"\r\n\r\n"
_GZIP = b"\x1f\x8b"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_BATCH_BYTES = 8 * 2**20


def page_records(
    pages: DataFrame,
    *,
    min_revisit_bytes: int = 1000,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Convert `pages` (`page_id`, `url`, `html`) to one WARC record per row, dated `captured_at`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id becomes the `response`, and the others become `revisit` records that refer to it and have no
    payload.

    Null HTML becomes an empty payload and a null URL becomes `about:blank`; line breaks in a URL
    are percent-encoded. Null ids sort lowest, and all rows tied for the largest id are responses.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload"), _address(payload))
    canonical_ids = (
        hashed.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("address")
        .agg(F.max("page_id").alias("owner"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    is_revisit = F.expr("owner is not null and not page_id <=> owner")
    stored_payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    http_headers = F.concat(F.lit(_HTTP_HEAD), F.length("payload"), F.lit("\r\n\r\n"))
    target_uri = F.coalesce("url", F.lit("about:blank"))
    for character in "\r\n":
        target_uri = F.replace(
            target_uri, F.lit(character), F.lit(f"%{ord(character):02X}")
        )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("payload")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("owner")),
        PAGE_ID_FIELD: F.col("page_id").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_headers) + F.length(stored_payload),
    }
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_headers).cast(
        "binary"
    )
    return bloom_left_join(hashed, materialize(canonical_ids), "address").select(
        head.alias("head"), stored_payload.alias("payload")
    )


def write_archive(records: DataFrame, path: str) -> None:
    """Write records to a new archive, keeping duplicate records and storing nulls as empty bytes.

    Only payloads with a duplicate address are shuffled. They are compared byte for byte during
    deduplication, and the job fails on a hash collision.
    """
    head, payload = (F.coalesce(column, F.lit(b"")) for column in ("head", "payload"))
    hashed = records.select(
        head.alias("head"), payload.alias("payload"), _address(payload)
    )
    heads = write_and_read(hashed.select("address", "head"), f"{path}/heads")
    duplicate_keys = materialize(heads.groupBy("address").count().filter("count > 1"))
    candidates, unique = split_by_bloom_filter(
        hashed.select("address", "payload"), duplicate_keys, "address"
    )
    payload_sets = candidates.groupBy("address").agg(
        F.collect_set("payload").alias("versions")
    )
    verified_payload = "if(size(versions) = 1, versions[0], raise_error('Two payloads share a digest'))"
    payloads = unique.union(payload_sets.selectExpr("address", verified_payload))
    payloads.write.parquet(f"{path}/payloads", compression="zstd")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived records. The job fails on a missing payload or a checksum mismatch."""
    heads = spark.read.schema("address binary, head binary").parquet(f"{path}/heads")
    payloads = spark.read.schema("address binary, payload binary").parquet(
        f"{path}/payloads"
    )
    integrity_error = F.raise_error(
        F.concat(F.lit("Missing or damaged payload "), F.hex("address"))
    )
    checksum_matches = _address(F.col("payload")) == F.col("address")
    payload = F.when(checksum_matches, F.col("payload")).otherwise(integrity_error)
    return heads.join(payloads, "address", "left").select(
        "head", payload.alias("payload")
    )


def list_pages(records: DataFrame) -> DataFrame:
    """List the full payload size, SHA-1 and revisit target of each record from `page_records`.

    Size and digest are computed from the stored payload, which for a revisit is that of the
    referenced response. The job fails if the digest differs from the one the record declares.
    """
    metadata = materialize(
        records.select(
            header(PAGE_ID_FIELD).cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            header("WARC-Payload-Digest").alias("declared"),
            header("WARC-Type").alias("record_type"),
            F.coalesce(header("WARC-Refers-To"), header("WARC-Record-ID")).alias(
                "response"
            ),
        )
    )
    responses = metadata.filter("record_type = 'response'")
    targets = responses.drop("record_type", "declared").withColumnRenamed(
        "page_id", "refers_to"
    )
    revisits = metadata.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved = revisits.join(materialize(targets.distinct()), "response", "left")
    verified_digest = F.expr(
        "if(declared = 'sha1:' || payload_digest, payload_digest,"
        " raise_error('Missing or damaged payload ' || declared))"
    )
    pages = responses.unionByName(resolved, allowMissingColumns=True)
    return pages.withColumn("payload_digest", verified_digest).drop(
        "response", "declared"
    )


def header(name: str) -> Column:
    """Extract a WARC header value from the `head` column, or null if the field is absent."""
    fields = F.substring_index(F.col("head").cast("string"), _BLANK_LINE.decode(), 1)
    values = F.regexp_extract_all(
        fields, F.lit(rf"\r\n(?i:\Q{name}\E):[ \t]*([^\r\n]*)"), 1
    )
    return F.get(values, 0)


def write_warc_files(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write records as WARC files, one per task, to a new directory."""
    serialized = records.select(F.concat("head", "payload").cast("string"))
    serialized.write.text(path, compression=compression, lineSep=_BLANK_LINE.decode())


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files. Each file must fit in a task's memory."""

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (file.as_py() for batch in batches for file in batch["content"]):
            stream = io.BytesIO(content)
            buffer, buffered_bytes = [], 0
            for head, payload in _records(
                gzip.open(stream) if content[:2] == _GZIP else stream
            ):
                buffer.append({"head": head, "payload": payload})
                buffered_bytes += len(head) + len(payload)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, buffered_bytes = [], 0
            if buffer:
                yield pa.RecordBatch.from_pylist(buffer)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse_files, "head binary, payload binary")


def _records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    while head := stream.readline():
        while not head.endswith(_BLANK_LINE) and (line := stream.readline()):
            head += line
        length = re.search(rb"(?i)\r\ncontent-length:[ \t]*(\d+)", head)
        block = (
            stream.read(int(length[1]))
            if length and head.startswith(b"WARC/")
            else None
        )
        if block is None or stream.read(4) != _BLANK_LINE:
            raise ValueError(f"Broken WARC record: {head[:200]!r}")
        payload_offset = 0
        is_http = re.search(rb"(?i)\r\ncontent-type:[ \t]*application/http", head)
        if is_http and _BLANK_LINE in block:
            payload_offset = block.index(_BLANK_LINE) + len(_BLANK_LINE)
        yield head + block[:payload_offset], block[payload_offset:]


def _address(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256)).alias("address")


def _record_id(id_column: str) -> Column:
    """Build a deterministic record id from the page id and payload digest.

    This keeps ids stable across reruns and lets a revisit derive the id of its response.
    """
    parts = F.concat_ws(":", F.lower(F.hex(F.substring("address", 1, 16))), id_column)
    return F.concat(F.lit("<urn:x-dewline:"), parts, F.lit(">"))
