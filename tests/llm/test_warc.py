import base64
import hashlib
import struct

import pytest
import zstandard

from buscadence.llm import queries, warc
from buscadence.llm.warc_format import (
    DICTIONARY_MAGIC,
    CorruptArchiveError,
    format_record,
    parse_record,
    scan_archive,
)
from buscadence.sources.tables import read_table
from tests.llm import corpus
from tests.support import assert_same_rows

# All pages and records, including the corrupted ones, are synthetic.
PAGE_SCHEMA = "page_id long, url string, html string"
PAGES = [
    *(
        (
            number,
            f"http://example.org/{number}",
            f"<p>{corpus.prose(number % 150, 200)}</p>",
        )
        for number in range(200)
    ),
    (300, None, None),
    (301, "", ""),
    (
        302,
        "http://example.org/é x\r\nWARC-Type: revisit",
        "é\r\n\r\nWARC/1.1\r\n\r\n\x00",
    ),
    (303, "http://example.org/long", corpus.text("long", 300_000)),
    (304, "http://example.org/twice", "twice"),
    (304, "http://example.org/twice", "twice"),
    (None, "http://example.org/unnamed", "twice"),
    (None, "http://example.org/alone", "alone"),
]
FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2020-01-02T03:04:05Z",
}
RECORD = format_record(FIELDS, b"some content")


def expected_index(pages, min_revisit_bytes=0):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, _, text in pages
            if (text or "") == (html or "") and other_id is not None
        ]
        canonical_id = min(matching_ids, default=None)
        is_revisit = (
            canonical_id not in (None, page_id) and len(payload) >= min_revisit_bytes
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, "revisit" if is_revisit else "response", (
            canonical_id if is_revisit else None
        )


@pytest.mark.parametrize("min_revisit_bytes", [0, 6])
def test_round_trip(spark, tmp_path, min_revisit_bytes):
    archive_dir = tmp_path / "archives"
    pages = corpus.with_conflicting_columns(
        spark.createDataFrame(PAGES, PAGE_SCHEMA).coalesce(2)
    )
    warc.write_pages(pages, str(archive_dir), min_revisit_bytes, archive_bytes=100_000)
    records = warc.read_records(spark, str(archive_dir))

    index = warc.page_index(records).selectExpr(
        "page_id",
        "payload_bytes",
        "substr(payload_digest, 6)",
        "record_type",
        "refers_to",
    )
    assert_same_rows(index.collect(), expected_index(PAGES, min_revisit_bytes))
    payloads = {
        row.payload.decode()
        for row in records.filter("fields['warc-type'] = 'response'").collect()
    }
    assert payloads == {html or "" for _, _, html in PAGES}
    assert (
        sum(
            file.read_bytes()[:4] == struct.pack("<I", DICTIONARY_MAGIC)
            for file in archive_dir.glob("part-*")
        )
        > 2
    )


@pytest.mark.parametrize("compressed", [False, True])
def test_scans_archive_with_dictionary_and_skippable_frames(compressed):
    records = [
        format_record(FIELDS, corpus.prose(seed, 80).encode()) for seed in range(60)
    ]
    dictionary = zstandard.train_dictionary(4096, records)
    dict_bytes = (
        zstandard.compress(dictionary.as_bytes())
        if compressed
        else dictionary.as_bytes()
    )
    skippable_frame = struct.pack("<II", 0x184D2A51, 3) + b"any"
    frames = skippable_frame.join(
        map(zstandard.ZstdCompressor(dict_data=dictionary).compress, records)
    )

    rows = list(
        scan_archive(
            struct.pack("<II", DICTIONARY_MAGIC, len(dict_bytes)) + dict_bytes + frames,
            1 << 20,
        )
    )
    assert [row["payload"].decode() for row in rows] == [
        corpus.prose(seed, 80) for seed in range(60)
    ]
    assert all("problem" in row for row in scan_archive(frames, 1 << 20))


@pytest.mark.parametrize(
    "record, problem",
    [
        (RECORD.replace(b"WARC/1.1", b"HTTP/1.1"), "version"),
        (RECORD.replace(b"WARC-Date", b"Other-Date"), "missing warc-date"),
        (RECORD.replace(b"2020-01", b"January"), "malformed warc-date"),
        (RECORD.replace(b"WARC-Type:", b"WARC-Type"), "malformed header"),
        (RECORD.replace(b"Length: 12", b"Length: 11"), "does not match"),
        (RECORD.replace(b"Length: 12", b"Length: -1"), "malformed content-length"),
        (RECORD.replace(b"some", b"same"), "block digest"),
        (
            format_record({**FIELDS, "WARC-Payload-Digest": "sha256:00"}, b"x"),
            "payload digest",
        ),
        (format_record({**FIELDS, "content-length": 1}, b"x"), "repeated"),
        (RECORD + RECORD, "does not match"),
    ],
)
def test_rejects_invalid_records(record, problem):
    with pytest.raises(CorruptArchiveError, match=problem):
        parse_record(record)


def test_corruption_is_reported_in_permissive_mode_and_raises_in_strict_mode(
    spark, tmp_path
):
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    oversized = zstandard.compress(format_record(FIELDS, bytes(10_000)))
    (tmp_path / "a.warc.zst").write_bytes(
        frame + frame[:-4] + b"oops" + frame + oversized + frame + frame[:30]
    )
    (tmp_path / "empty.warc.zst").touch()
    rows = (
        warc.read_records(spark, str(tmp_path), strict=False, max_record_bytes=5_000)
        .orderBy("offset")
        .collect()
    )
    assert [row.payload for row in rows] == [b"some content", None] * 3
    assert "checksum" in rows[1].problem
    assert [row.problem for row in rows[3::2]] == ["record too large", "cut-off frame"]
    with pytest.raises(Exception, match=f"a.warc.zst at byte {len(frame)}"):
        warc.read_records(spark, str(tmp_path)).collect()


def test_handles_empty_input(spark, tmp_path):
    warc.write_pages(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "none"))
    assert (
        warc.page_index(warc.read_records(spark, str(tmp_path / "none"))).collect()
        == []
    )


def test_query_matches_expected_index(spark, data_dir):
    pages = (
        read_table(spark, data_dir, "pages").select("page_id", "url", "html").collect()
    )
    assert_same_rows(
        queries.warc_round_trip(spark, data_dir).collect(), expected_index(pages)
    )
