"""Test WARC format compliance and write/read round trips using synthetic pages."""

import base64
import hashlib
import random
import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from evenstep.llm.queries import warc_round_trip
from evenstep.llm.warc import read_archives, write_archives
from tests.llm.corpus import collect_sorted_by_id, generate_prose, table

PAGES_SCHEMA = "page_id bigint, url string, html string"


def generate_pages(count):
    rng = random.Random(0)
    return [
        (i, f"http://example.org/{i}", f"<html><p>{generate_prose(rng, 80)}</p>")
        for i in range(count)
    ]


def local(archive_uri):
    return Path(archive_uri.removeprefix("file:"))


def test_round_trip_reports_response_and_revisit_records(spark, folder_of, any_limits):
    htmls = ["same", None, "é\r\n\r\nWARC/1.1\r\n", "same", "", "x" * 3_000_000, "same"]
    urls = [None, "http://a/é b\r\nWARC-Type: x"]
    rows = [(i, urls[i % 2], html) for i, html in enumerate(htmls)]
    expected = []
    for page_id, refers_to in enumerate([6, 4, None, 6, None, None, None]):
        payload = (htmls[page_id] or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "response" if refers_to is None else "revisit"
        expected.append((page_id, len(payload), digest, record_type, refers_to))
    actual = collect_sorted_by_id(
        warc_round_trip(spark, folder_of(pages=table(spark, PAGES_SCHEMA, rows)))
    )
    assert list(map(tuple, actual)) == expected


def test_records_are_single_zstd_frames_requiring_embedded_dictionary(spark, tmp_path):
    rows = generate_pages(300)
    index_df = write_archives(
        table(spark, PAGES_SCHEMA, rows), f"{tmp_path}/a b%20", archive_bytes=30_000
    )
    records = collect_sorted_by_id(read_archives(index_df))
    assert [(row.page_id, row.url, row.payload.decode()) for row in records] == rows

    entries = collect_sorted_by_id(index_df)
    assert len({entry.archive for entry in entries}) > 3
    data = local(entries[7].archive).read_bytes()
    magic, size = struct.unpack("<II", data[:8])
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    frame = data[entries[7].offset :][: entries[7].length]
    assert magic == 0x184D2A5D
    assert zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
    record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
    assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
        f"{rows[7][2]}\r\n\r\n".encode()
    )
    assert len(frame) < 0.7 * len(zstandard.compress(record))


def test_small_payloads_null_ids_and_duplicate_rows_are_response_records(
    spark, tmp_path
):
    long_html = "long enough"
    rows = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", long_html),
        (4, "u", long_html),
        (4, "u", long_html),
    ]
    pages_df = table(spark, PAGES_SCHEMA, [*rows, (None, None, long_html)])
    records = collect_sorted_by_id(
        read_archives(write_archives(pages_df, f"{tmp_path}/a", revisit_from_bytes=3))
    )
    assert [row.refers_to for row in records] == [None, None, 4, None, None, None]
    assert (records[2].payload, records[-1].url) == (None, "about:blank")


def test_corrupt_archive_raises_checksum_error(spark, tmp_path):
    index_df = write_archives(
        table(spark, PAGES_SCHEMA, generate_pages(1)), f"{tmp_path}/a"
    )
    path = local(index_df.first().archive)
    # Deliberately corrupt the last two bytes of the archive.
    path.write_bytes(path.read_bytes()[:-2] + b"??")
    with pytest.raises(PythonException, match="checksum"):
        read_archives(index_df).collect()


def test_empty_input_writes_no_archives_and_existing_output_dir_raises(spark, tmp_path):
    assert (
        read_archives(
            write_archives(table(spark, PAGES_SCHEMA, []), f"{tmp_path}/a")
        ).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_archives(table(spark, PAGES_SCHEMA, []), f"{tmp_path}/a")
