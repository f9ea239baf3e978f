"""Write web pages as gzipped WARC archives and read archives with recovery from corrupt records."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    length,
    lit,
    regexp_extract,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quadmill.filesystem import FileSystem
from quadmill.llm.warc_records import (
    BLANK_LINE,
    Span,
    format_record,
    gzip_member,
    parse_header_fields,
    recover_records,
    sha1_base32,
)
from quadmill.plans.concurrency import run_concurrently
from quadmill.plans.joins import null_safe_join
from quadmill.plans.staging import insert_if_absent, stage, stage_measured

log = logging.getLogger(__name__)

# WARC profile URI for a revisit record whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Approximate size of the Arrow batches emitted by Python tasks.
_BATCH_BYTES = 4 << 20

_SPAN_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "problem": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def parse_page_id(record_id: str) -> Column:
    """Extract the page id from a record id written by `write_archives`. Return null for any other format."""
    return regexp_extract(record_id, r"^<urn:page:(-?[0-9]+):", 1).try_cast("bigint")


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    records_per_file: int = 10_000,
    level: int = 3,
    fetched_at: datetime | None = None,
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to ``*.warc.gz`` files in a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response record
    and the others become revisit records that refer to it. Each record is a separate gzip member, compressed at ``level``.

    A null ``html`` becomes an empty payload and a null URL becomes ``about:blank``; characters not allowed in a header are
    percent-encoded. Duplicate rows produce duplicate records, a row without an id is always a response, and other columns
    are ignored. Files go through Spark's output committer, so failed or retried tasks leave no partial output.
    """
    pages = pages.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )
    pages = pages.withColumn("content", unhex(sha2("payload", 256)))
    eligible = pages.where(
        col("page_id").isNotNull() & (length("payload") >= min_revisit_bytes)
    )
    digests = stage(eligible.select("page_id", "content"))
    originals = digests.groupBy("content").agg(F.min("page_id").alias("original"))
    revisits = stage(
        null_safe_join(digests, originals, ["content"])
        .where("page_id != original")
        .distinct()
    )

    date = (
        (fetched_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    members = pages.join(revisits, ["page_id", "content"], "left").mapInArrow(
        partial(_build_gzip_members, date, level), "member binary"
    )
    # Spark's text writer copies bytes unchanged but requires a line separator, so use each member's trailing zero byte.
    writer = members.select(col("member").cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(folder, compression="none", lineSep="\0")

    fs = FileSystem(pages.sparkSession)
    part_files = [
        entry.path
        for entry in fs.glob(re.sub(r"([*?\[\]{}\\])", r"\\\1", folder) + "/part-*.txt")
    ]
    rename_tasks = [
        partial(fs.move, path, path.removesuffix(".txt") + ".warc.gz")
        for path in part_files
    ]
    run_concurrently(pages.sparkSession, rename_tasks)


def _build_gzip_members(
    date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each page as a gzip member, omitting the trailing zero byte that the writer adds as a separator."""
    for batch in batches:
        chunk_rows = max(len(batch) * _BATCH_BYTES // max(batch.nbytes, 1), 1)
        for start in range(0, len(batch), chunk_rows):
            members = [
                gzip_member(_format_page_record(date, **page), level)
                for page in batch[start : start + chunk_rows].to_pylist()
            ]
            # A member ends with the high byte of its uncompressed size. If that is nonzero, append an empty member.
            zero_terminated = [
                member + gzip_member(b"", level) if member[-1] else member
                for member in members
            ]
            yield pa.record_batch(
                [pa.array([member[:-1] for member in zero_terminated], pa.binary())],
                ["member"],
            )


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    content: bytes,
    original: int | None,
) -> bytes:
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}:{content[:8].hex()}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    if original is None:
        return format_record(fields, http_header + BLANK_LINE + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": f"<urn:page:{original}:{content[:8].hex()}>",
    }
    return format_record(fields | revisit_fields, http_header + BLANK_LINE)


def read_archives(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read the plain or gzipped archives at a path, in parallel across files, recovering every valid record.

    Each row covers ``length`` bytes at ``offset`` in ``file``. Rows with a null ``problem`` are valid records, with
    ``record_type``, ``record_id``, ``refers_to``, ``url``, ``date``, ``payload``, ``payload_bytes`` and base-32 SHA-1
    ``payload_digest``. A revisit has no payload and reports the size and digest of the payload it refers to.

    The other rows are corrupt byte ranges to quarantine. Each failed gzip member, header, length or block digest
    validation and has the skipped bytes as its ``payload``. Empty files and folders yield no rows. Files must be under 2 GB.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        partial(_read_files, with_payloads), from_arrow_schema(_SPAN_SCHEMA)
    )


def read_records(
    spark: SparkSession, path: str, quarantine: str, with_payloads: bool = True
) -> DataFrame:
    """Return the valid records from `read_archives` and write corrupt ranges to the ``quarantine`` table, in one read."""
    is_corrupt = col("problem").isNotNull()
    spans, metrics = stage_measured(
        read_archives(spark, path, with_payloads), gaps=count_if(is_corrupt)
    )
    corrupt_spans = spans.where(is_corrupt).select(
        "file", "offset", "length", "problem", "payload"
    )
    insert_if_absent(corrupt_spans, quarantine, ["file", "offset", "length"])
    if metrics["gaps"]:
        log.warning(
            "Skipped %d damaged stretches of the archives; see %s",
            metrics["gaps"],
            quarantine,
        )
    return spans.where(~is_corrupt).drop("problem")


def _read_files(
    with_payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, content in (file for batch in batches for file in zip(*batch.columns)):
        file_path, data = path.as_py(), content.as_py()
        for span in recover_records(data):
            row = {
                "file": file_path,
                "offset": span.offset,
                "length": span.length,
                **_extract_record_columns(span, data),
            }
            buffered_bytes += len(row["payload"] or b"") + 1024
            rows.append(row if with_payloads else row | {"payload": None})
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _SPAN_SCHEMA)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _SPAN_SCHEMA)


def _extract_record_columns(span: Span, data: bytes) -> dict:
    if span.record is None:
        return {
            "problem": span.problem,
            "payload": data[span.offset : span.offset + span.length],
        }
    fields, payload = span.record
    http_header = b""
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_header, _, payload = payload.partition(BLANK_LINE)
    if fields["warc-type"] == "revisit":
        length_match = re.fullmatch(
            "[0-9]{1,18}", parse_header_fields(http_header).get("content-length", "")
        )
        digest = fields.get("warc-payload-digest", "").partition(":")[2] or None
        payload = None
        size = int(length_match[0]) if length_match else None
    else:
        size, digest = len(payload), sha1_base32(payload)
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "date": fields["warc-date"],
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }
