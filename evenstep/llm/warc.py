"""Read and write web pages as dictionary-compressed WARC archives.

A ``.warc.zst`` file starts with a skippable Zstandard frame that holds a dictionary. Each record
follows in its own frame, so it can be fetched by offset, while the dictionary recovers most of the
savings of compressing records together.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote, urlsplit

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, length, lit, sha2, substring, unhex
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenstep.llm.tables import bounded_sample, shuffle_partitions, with_group_totals
from evenstep.operators.joins import join_stored
from evenstep.sources.files import FileSystem, WorkTables
from evenstep.sources.tables import write_table

INDEX_SCHEMA = "page_id bigint, archive string, offset bigint, length bigint"
RECORDS_SCHEMA = """page_id bigint, url string, record_type string, refers_to bigint,
    payload_bytes bigint, payload_digest string, payload binary"""

# Magic number of the skippable frame that stores the dictionary.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D

_FRAME_HEADER_FORMAT = "<II"
_TRAINING_PAYLOAD_BYTES = 2**14
_BATCH_BYTES = 4 * 2**20
_ROW_BYTES = 512
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    revisit_from_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = 2**30,
    dictionary_bytes: int = 2**16,
    sample_size: int = 1_000,
    level: int = 6,
) -> DataFrame:
    """Write a record per ``(page_id, url, html)`` row and return the stored index (``INDEX_SCHEMA``).

    Identical payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the highest
    ID is written as a response and the others as revisits. The dictionary is trained on at most
    ``sample_size`` records; if there are too few to train on, their raw bytes are used instead.

    ``output_dir`` must be new and accessible to executors through ``pyarrow.fs``. The index, in the
    ``index`` subdirectory, lists the valid archives: a failed task may leave an orphaned file.

    Null HTML is treated as empty and a null URL becomes ``about:blank``; characters that are invalid
    in a URI are percent-encoded. Duplicate rows each get a record. A page with a null ID is always
    written as a response.
    """
    spark = pages.sparkSession
    filesystem = FileSystem(spark, output_dir)
    filesystem.make_folder(output_dir)
    output_dir = filesystem.qualified(output_dir)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = (
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload")
    )
    df = pages.select(col("page_id").cast("bigint"), col("url").cast("string"), payload)
    dictionary = _train_dictionary(
        bounded_sample(df, sample_size), date, dictionary_bytes
    )
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        frames = (
            (page["page_id"], compressor.compress(_record(date=date, **page)))
            for batch in batches
            for page in batch.to_pylist()
        )
        for first_frame in frames:
            archive = f"{output_dir}/{uuid.uuid4().hex}.warc.zst"
            entries = _write_archive(
                archive, dictionary, chain([first_frame], frames), archive_bytes
            )
            yield from _to_record_batches(entries, schema)

    index = _mark_revisits(df, revisit_from_bytes).mapInArrow(
        write_partition, INDEX_SCHEMA
    )
    return write_table(index, f"{output_dir}/index")


def read_archives(index: DataFrame) -> DataFrame:
    """Read the responses and revisits of every file in the ``archive`` column as ``RECORDS_SCHEMA``.

    Responses are validated against their digests. A revisit has a null ``payload``, but carries the
    size and digest of the payload it refers to.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["archive"].to_pylist():
                yield from _to_record_batches(_read_archive(archive), schema)

    # Repartition explicitly: AQE would size partitions by the path strings, not by the file sizes.
    archives = index.select("archive").dropna().distinct()
    return archives.repartition(shuffle_partitions(index.sparkSession)).mapInArrow(
        read_partition, RECORDS_SCHEMA
    )


def _mark_revisits(df: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``refers_to`` and ``refers_to_url``, shuffling digests instead of payloads to find them."""
    hashed_df = df.withColumn("digest", unhex(sha2("payload", 256)))
    eligible_df = hashed_df.where(
        col("page_id").isNotNull() & (length("payload") >= min_bytes)
    )
    with WorkTables(df.sparkSession, "revisits") as work_tables:
        pages = work_tables.store(
            eligible_df.select("digest", F.struct("page_id", "url").alias("page"))
        )
        matched_df = with_group_totals(
            pages, "digest", "page", response=(F.max, "page")
        )
        revisits = matched_df.where(
            col("page.page_id") != col("response.page_id")
        ).select(
            "page.page_id",
            "digest",
            col("response.page_id").alias("refers_to"),
            col("response.url").alias("refers_to_url"),
        )
        stored_revisits = work_tables.keep(work_tables.store(revisits.distinct()))
    return join_stored(hashed_df, stored_revisits, ["page_id", "digest"], "left").drop(
        "digest"
    )


def _train_dictionary(sample: DataFrame, date: str, size: int) -> bytes:
    """Train a dictionary on truncated records, since it helps most at the start of a record."""
    truncated_df = sample.withColumn(
        "payload", substring("payload", 1, _TRAINING_PAYLOAD_BYTES)
    )
    records = [_record(date=date, **page.asDict()) for page in truncated_df.collect()]
    try:
        return zstandard.train_dictionary(size, records, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[:size]


def _record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    date: str,
    refers_to: int | None = None,
    refers_to_url: str | None = None,
) -> bytes:
    """Serialize a WARC/1.1 record. A revisit keeps the HTTP header and omits the payload."""
    digest = _compute_digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        payload if refers_to is None else b""
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _make_record_id(refers_to, digest, date),
            "WARC-Refers-To-Target-URI": _encode_uri(refers_to_url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": refers_to,
        }
    return _format_header("WARC/1.1", fields) + block + b"\r\n\r\n"


def _format_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _compute_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _make_record_id(page_id: int | None, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest} {date}').urn}>"


def _encode_uri(url: str | None) -> str:
    return quote(url, safe=_URL_PUNCTUATION) if url else "about:blank"


def _resolve_path(archive: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark location, which is not percent-encoded, to a file system and path."""
    if not urlsplit(archive).scheme:
        return fs.LocalFileSystem(), archive
    return fs.FileSystem.from_uri(
        quote(archive, safe=":/@").replace("s3a://", "s3://", 1)
    )


def _write_archive(
    archive: str,
    dictionary: bytes,
    frames: Iterator[tuple[int | None, bytes]],
    size: int,
) -> Iterator[dict]:
    """Write frames until the archive reaches ``size`` bytes, and yield their index entries."""
    filesystem, path = _resolve_path(archive)
    compressed = zstandard.compress(dictionary)
    with filesystem.open_output_stream(path, compression=None) as output:
        output.write(
            struct.pack(_FRAME_HEADER_FORMAT, DICTIONARY_FRAME_MAGIC, len(compressed))
            + compressed
        )
        for page_id, frame in frames:
            offset = output.tell()
            output.write(frame)
            yield {
                "page_id": page_id,
                "archive": archive,
                "offset": offset,
                "length": len(frame),
            }
            if output.tell() >= size:
                return


def _read_archive(archive: str) -> Iterator[dict]:
    filesystem, path = _resolve_path(archive)
    with filesystem.open_input_stream(path, compression=None) as source:
        magic, size = struct.unpack(
            _FRAME_HEADER_FORMAT, source.read(struct.calcsize(_FRAME_HEADER_FORMAT))
        )
        if magic != DICTIONARY_FRAME_MAGIC:
            raise ValueError(f"{archive} does not start with a dictionary")
        dictionary = source.read(size)
        if dictionary.startswith(zstandard.FRAME_HEADER):
            dictionary = zstandard.decompress(dictionary)
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        stream = io.BufferedReader(
            decompressor.stream_reader(source, read_across_frames=True)
        )
        while fields := _read_header(stream):
            block = stream.read(int(fields["content-length"]))
            if stream.read(4) != b"\r\n\r\n":
                raise ValueError(f"{archive} has a record that is cut short")
            if fields["warc-type"] in ("response", "revisit"):
                yield _parse_record(fields, io.BytesIO(block))


def _read_header(stream: BinaryIO) -> dict[str, str]:
    """Skip the first line and parse header fields up to a blank line, keyed by lowercase name."""
    stream.readline()
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _parse_record(fields: dict[str, str], block: BinaryIO) -> dict:
    def get_int_field(header: dict[str, str], name: str) -> int | None:
        return int(header[name]) if name in header else None

    http_headers = _read_header(block)
    algorithm, _, expected_digest = fields.get("warc-payload-digest", "").partition(":")
    record = {
        "page_id": get_int_field(fields, "page-id"),
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "refers_to": get_int_field(fields, "refers-to-page-id"),
        "payload_bytes": get_int_field(http_headers, "content-length"),
        "payload_digest": expected_digest,
    }
    if record["record_type"] == "response":
        payload = block.read()
        digest = _compute_digest(payload)
        if algorithm == "sha1" and digest != expected_digest:
            raise ValueError(
                f"record {fields['warc-record-id']} does not match its digest"
            )
        record |= {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": digest,
        }
    return record


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += _ROW_BYTES + len(row.get("payload", b""))
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
