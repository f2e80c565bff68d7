"""Test WARC archive round trips and bundle compatibility with a plain Zstandard decoder."""

import base64
import hashlib
import io
import struct
from itertools import accumulate

import pytest
import zstandard

from buyerlens.llm import queries
from buyerlens.llm.seekable import (
    CorruptBundleError,
    read_frame_offsets,
    read_frame,
    build_seek_table,
)
from buyerlens.llm.warc import fetch_records, read_index, read_pages, write_archive
from buyerlens.llm.warc_records import format_record, parse_record
from buyerlens.operators.joins import BROADCAST_BYTES_CONF, SAMPLE_FRACTION_CONF
from tests.llm.corpora import (
    PAGES_SCHEMA,
    random_text,
    read_rows,
    create_df_with_conflicting_columns,
)
from tests.support import assert_same_rows, settings

# Synthetic pages, including a payload that mimics a WARC record and a header injection URL.
EDGE_CASE_PAGES = [
    (1, "http://a.example/1", None),
    (2, None, ""),
    (3, "", "é\0\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"),
    (4, "http://a.example/é x\r\nPage-ID: 9", random_text(100_000)),
    (None, "http://a.example/none", "twice"),
    *[(-5, "http://a.example/5", "twice")] * 2,
    *[
        (100 + n, f"http://b.example/{n}", random_text(50, n if n % 3 else "hot"))
        for n in range(150)
    ],
]


def expected_warc_metadata(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    pages_with_id = sorted(page for page in payloads if page[0] is not None)
    response_ids = {payload: page_id for page_id, payload in pages_with_id}
    return [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if response_ids[payload] == page_id
            else ("revisit", response_ids[payload])
        )
        for page_id, payload in payloads
    ]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "with space"
    with settings(spark, {BROADCAST_BYTES_CONF: 0, SAMPLE_FRACTION_CONF: 1}):
        pages_df = create_df_with_conflicting_columns(
            spark, EDGE_CASE_PAGES, PAGES_SCHEMA
        )
        write_archive(pages_df, str(archive_dir), frame_bytes=3000, bundle_frames=4)
    return archive_dir


def test_sample_pages_have_expected_metadata(spark, corpus_dir):
    actual = [row[:5] for row in queries.warc_round_trip(spark, corpus_dir).collect()]
    pages = read_rows(corpus_dir, "pages", "page_id", "url", "html")
    assert_same_rows(actual, expected_warc_metadata(pages))


def test_duplicate_payloads_become_revisits_of_max_page_id(spark, archive):
    records_df = fetch_records(read_index(spark, str(archive)), str(archive))
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert_same_rows(
        records_df.select(*columns).collect(), expected_warc_metadata(EDGE_CASE_PAGES)
    )


def test_read_pages_ignores_orphaned_bundle_from_failed_task(spark, archive):
    (archive / "bundles/lost.warc.zst").write_bytes(b"cut short")
    encoded_urls = {EDGE_CASE_PAGES[3][1]: "http://a.example/é%20x%0D%0APage-ID:%209"}
    expected = [
        (page_id, encoded_urls.get(url, url), html or "")
        for page_id, url, html in EDGE_CASE_PAGES
    ]
    assert_same_rows(read_pages(spark, str(archive)).collect(), expected)


def test_seek_table_allows_random_access_to_records(spark, archive):
    index = read_index(spark, str(archive)).collect()
    assert (
        len({entry.bundle for entry in index}) > 3
        and max(entry.frame for entry in index) == 3
    )
    for entry in index:
        data = (archive / "bundles" / entry.bundle).read_bytes()
        n_frames, _, magic = struct.unpack("<IBI", data[-9:])
        sizes = list(struct.iter_unpack("<II", data[-9 - 8 * n_frames : -9]))
        offsets = [0, *accumulate(compressed_size for compressed_size, _ in sizes)]
        frame = zstandard.decompress(
            data[offsets[entry.frame] : offsets[entry.frame + 1]]
        )
        assert magic == 0x8F92EAB1 and len(frame) == sizes[entry.frame][1]
        assert (
            parse_record(frame[entry.offset : entry.offset + entry.length])["record_id"]
            == entry.record_id
        )

        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read()
        )
        assert len(decompressed) == sum(
            size for _, size in sizes
        ) and decompressed.startswith(b"WARC/1.1\r\n")


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages_df = create_df_with_conflicting_columns(
        spark, [(n, None, "ab"[: 1 + n // 2]) for n in range(4)], PAGES_SCHEMA
    )
    index_df = write_archive(pages_df, str(tmp_path), min_revisit_bytes=2).filter(
        "page_id < 3"
    )
    actual = (
        fetch_records(index_df, str(tmp_path)).select("page_id", "refers_to").collect()
    )
    assert dict(actual) == {0: None, 1: None, 2: 3}


def test_empty_input_round_trips(spark, tmp_path):
    write_archive(
        create_df_with_conflicting_columns(spark, [], PAGES_SCHEMA), str(tmp_path)
    )
    assert read_pages(spark, str(tmp_path)).isEmpty()


def test_corrupt_bundle_or_record_raises():
    # Build a synthetic record and bundle, then deliberately corrupt them.
    record = format_record(
        "2024-01-01T00:00:00Z", "<urn:x:1>", 1, None, b"payload", None, None
    )
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(record)
    bundle = frame + build_seek_table([(len(frame), len(record))])
    for corrupted in (
        b"",
        bundle[:-1],
        bundle[1:],
        bundle[:40] + b"\0\0" + bundle[42:],
    ):
        with pytest.raises(CorruptBundleError):
            read_frame(
                io.BytesIO(corrupted), read_frame_offsets(io.BytesIO(corrupted)), 0
            )
    for corrupted in (record[1:], record[:-1], record.replace(b"payload", b"PAYLOAD")):
        with pytest.raises(CorruptBundleError):
            parse_record(corrupted)
