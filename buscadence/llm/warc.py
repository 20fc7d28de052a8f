"""Read and write web archives: WARC records stored in Zstandard frames with a shared dictionary."""

from __future__ import annotations

import string
import struct
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from typing import TypeVar
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, sha2, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from buscadence.llm.arrays import chunk_slices
from buscadence.llm.documents import utf8_bytes
from buscadence.llm.warc_format import (
    SKIPPABLE_HEADER,
    SKIPPABLE_MAGICS,
    CorruptArchiveError,
    compress_archive,
    format_record,
    scan_archive,
    sha1_digest,
)
from buscadence.operators.joins import broadcast_if_few, skew_join
from buscadence.runtime import materialize, materialize_with_metrics
from buscadence.sources.files import read_binary_files

Item = TypeVar("Item")

# WARC profile URI for a revisit record whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 4 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def read_records(
    spark: SparkSession,
    input_dir: str,
    strict: bool = True,
    max_record_bytes: int = 1 << 30,
) -> DataFrame:
    """Read the archives under ``input_dir`` into a DataFrame with one row per WARC record.

    The columns are ``archive``, ``offset``, ``fields``, ``payload`` and ``problem``.

    Frame checksums, version, mandatory fields, lengths and digests are validated. A corrupt record fails the
    job if ``strict`` is set; otherwise its error is reported in ``problem`` and reading continues.
    Empty files and directories produce no rows. Each archive is read by a single task and may be up to 2 GiB.
    """
    archives_df = read_binary_files(spark, input_dir, "web archives").select(
        "path", "content"
    )
    return archives_df.mapInArrow(
        partial(_read_archive_batches, strict, max_record_bytes),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def write_pages(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = 32 << 20,
) -> None:
    """Write one WARC record per row of ``pages_df`` (``page_id``, ``url``, ``html``) to a new ``output_dir``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a
    response record and its duplicates as revisit records. Each part file is a complete archive of about
    ``archive_bytes`` before compression. Spark's text writer gives the files a ``.txt`` extension, but is used
    because it supports any storage backend and commits the output once.

    Null html becomes an empty payload, a null or empty URL becomes ``about:blank``, and invalid URL characters
    are percent-encoded. A page with a null id is never a revisit target. Duplicate rows are all written, and
    rows that tie for the smallest id are all responses. Empty input produces no records.
    """
    captures_df = pages_df.select(
        col("page_id").cast("long"),
        utf8_bytes("url").alias("url"),
        utf8_bytes("html").alias("payload"),
    )
    captures_df = captures_df.withColumn("digest", unhex(sha2("payload", 256)))
    by_digest = captures_df.where(length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates_df = (
        by_digest.agg(F.min("page_id").alias("first_id"), count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    joined_df = skew_join(
        captures_df,
        broadcast_if_few(*materialize_with_metrics(duplicates_df)),
        ["digest"],
        "left",
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    archives_df = joined_df.mapInArrow(
        partial(_write, date, archive_bytes), "archive binary"
    )
    writer = archives_df.select(col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(output_dir, compression="none", lineSep="\n")


def page_index(records_df: DataFrame) -> DataFrame:
    """Build an index of the response and revisit records in ``records_df``, excluding payloads.

    The columns are ``page_id``, ``url``, ``record_type``, ``payload_bytes``, ``payload_digest``, ``refers_to``,
    ``archive`` and ``offset``. For a revisit, ``payload_bytes`` and ``refers_to`` are the payload size and page id
    of the referenced response. Both are null if that response is missing from the input.
    """
    fields = col("fields")
    entries_df = materialize(
        records_df.where(fields["warc-type"].isin("response", "revisit")).select(
            fields["page-id"].try_cast("long").alias("page_id"),
            fields["warc-target-uri"].alias("url"),
            fields["warc-type"].alias("record_type"),
            when(
                fields["warc-type"] == "response", length("payload").cast("long")
            ).alias("own_bytes"),
            fields["warc-payload-digest"].alias("payload_digest"),
            fields["warc-record-id"].alias("record_id"),
            fields["warc-refers-to"].alias("response_id"),
            "archive",
            "offset",
        )
    )
    responses_df, revisits_df = (
        entries_df.where(col("record_type") == kind) for kind in ("response", "revisit")
    )
    lookup_df = responses_df.groupBy(col("record_id").alias("response_id")).agg(
        F.min("page_id").alias("refers_to"), F.min("own_bytes").alias("response_bytes")
    )
    index_df = skew_join(revisits_df, lookup_df, ["response_id"], "left").unionByName(
        responses_df, allowMissingColumns=True
    )
    payload_bytes = coalesce("own_bytes", "response_bytes").alias("payload_bytes")
    return index_df.select(
        "page_id",
        "url",
        "record_type",
        payload_bytes,
        "payload_digest",
        "refers_to",
        "archive",
        "offset",
    )


def _read_archive_batches(
    strict: bool, max_record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[dict]:
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for row in scan_archive(content.as_py(), max_record_bytes):
                    if strict and "problem" in row:
                        raise CorruptArchiveError(
                            f"{path} at byte {row['offset']}: {row['problem']}"
                        )
                    yield {"archive": path, **row}

    for row_batch in _batch_by_size(
        iter_rows(), lambda row: 1024 + len(row.get("payload", b"")), _BATCH_BYTES
    ):
        yield pa.RecordBatch.from_pylist(row_batch, _RECORD_SCHEMA)


def _write(
    date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (
        _format_page_record(date, **page)
        for batch in batches
        for chunk in chunk_slices(batch["payload"], _BATCH_BYTES)
        for page in batch[chunk].to_pylist()
    )
    # The text writer appends a newline to each row. End with a skippable frame header so readers ignore that byte.
    trailer = struct.pack(SKIPPABLE_HEADER, SKIPPABLE_MAGICS[0], 1)
    for archive_records in _batch_by_size(records, len, archive_bytes):
        yield pa.record_batch(
            {
                "archive": pa.array(
                    [compress_archive(archive_records) + trailer], pa.binary()
                )
            }
        )


def _format_page_record(
    date: str,
    page_id: int | None,
    url: bytes,
    payload: bytes,
    digest: bytes,
    first_id: int | None,
) -> bytes:
    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{record_page_id}/{digest.hex()}').urn}>"

    is_revisit = first_id not in (None, page_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation) or "about:blank",
        "WARC-Payload-Digest": sha1_digest(payload),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_record_id(first_id),
        }
    return format_record(
        fields, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )


def _batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Group consecutive ``items`` into batches, flushing each once it reaches or exceeds ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
