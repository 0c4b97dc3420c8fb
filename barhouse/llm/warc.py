"""Write pages to WARC archives and read them back, verifying every digest.

Tasks stream whole files through PyArrow filesystems, so the folder must be accessible from every
executor: a shared mount, HDFS, S3 or GCS. Other URI schemes are rejected up front.
Credentials come from the executors' environment, not from the session's Hadoop configuration.
"""

from __future__ import annotations

import itertools
import re
import uuid
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barhouse.llm import warc_records
from barhouse.llm.batches import CHUNK_BYTES, Batches, chunk_batches
from barhouse.llm.exact_dedup import mark_copies
from barhouse.llm.tables import shuffle_partitions, materialize, workspace
from barhouse.llm.text import null_to_empty
from barhouse.llm.warc_records import Record, parse_long
from barhouse.sources import files

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_ROWS_PER_BATCH = 4096
_SCHEME_PATTERN = r"^(?:([A-Za-z][A-Za-z0-9+.-]*):)?"
_SUPPORTED_SCHEMES = ("", "file", "hdfs", "s3", "s3a", "gs")

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)
_CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "piece": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    revisit_min_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row and return ``records`` counts by ``archive``.

    Identical payloads of at least ``revisit_min_bytes`` are deduplicated: the page with the largest
    ID is written as a response and the rest as revisit records, even if they share that ID. A null
    ID sorts lowest and is omitted from its record. Null HTML becomes an empty payload. A null or
    empty URL is written as ``about:blank``, and spaces and control characters in URLs are
    percent-encoded.

    The folder must not already contain archives. Each archive is written to a temporary file and
    renamed on completion, so a retried task overwrites its own output.
    """
    spark = pages.sparkSession
    if not list_archives(spark, folder).isEmpty():
        raise FileExistsError(f"{folder} already holds archives.")
    folder = files.qualify_path(spark, folder)
    _validate_scheme(folder)
    fs, fs_path = files.locate(spark, folder)
    fs.mkdirs(fs_path)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_archive, folder=folder, date=date)

    texts = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8("url").alias("url"),
        null_to_empty("html").alias("text"),
    )
    is_revisit = ~F.col("kept") & (F.octet_length("text") >= revisit_min_bytes)
    with workspace(spark) as retain:
        records = mark_copies(texts, F.col("text"), "page_id").select(
            "page_id",
            "url",
            F.col("text").cast("binary").alias("text"),
            "keep_id",
            "kept",
            is_revisit.alias("is_revisit"),
        )
        return retain(
            records.mapInArrow(write_partition, "archive string, records long")
        )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``archive`` paths in a folder. A missing folder returns no rows."""
    _validate_scheme(folder)
    if not files.exists(spark, folder):
        return spark.range(0).select(F.lit("").alias("archive"))
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    return listing.select(F.col("path").alias("archive"))


def read_warc(archives: DataFrame, max_payload_bytes: int = 2**26) -> DataFrame:
    """Read each ``archive`` into one row per record, with headers, ``payload`` and ``problem``.

    ``problem`` is null if the record's length and digests are valid. Otherwise it describes the
    error, the payload is null, and reading continues with the next record. A revisit has no
    payload, but reports the payload size and digest of the record it ``refers_to``. Null paths and
    empty archives produce no rows.

    Records of any size are measured and verified. Payloads larger than ``max_payload_bytes`` are
    omitted from the row; use :func:`read_payload_chunks` to read them.
    """
    read_partition = partial(_read_archives, max_payload_bytes=max_payload_bytes)
    return _repartition_evenly(archives.select("archive")).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def read_payload_chunks(records: DataFrame) -> DataFrame:
    """Read valid records' payloads, by ``archive`` and ``offset``, in numbered 1 MiB chunks."""
    locations = _repartition_evenly(records.select("archive", "offset"))
    return locations.mapInArrow(_read_chunks, from_arrow_schema(_CHUNK_SCHEMA))


def _repartition_evenly(locations: DataFrame) -> DataFrame:
    locations = materialize(locations.dropna())
    schemes = locations.select(
        F.regexp_extract("archive", _SCHEME_PATTERN, 0)
    ).distinct()
    for (scheme,) in schemes.take(len(_SUPPORTED_SCHEMES) + 1):
        _validate_scheme(scheme)
    return locations.repartition(shuffle_partitions(locations.sparkSession))


def _validate_scheme(path: str) -> None:
    if (scheme := re.match(_SCHEME_PATTERN, path)[1] or "") not in _SUPPORTED_SCHEMES:
        raise ValueError(f"Archives cannot be streamed from or to {scheme}: paths.")


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path (not percent-encoded) to a PyArrow filesystem and path."""
    uri = re.sub(r"^s3a:", "s3:", quote(path, safe="/:@"))
    return FileSystem.from_uri(f"file:{uri}" if uri.startswith("/") else uri)


def _write_archive(batches: Batches, folder: str, date: str) -> Batches:
    pages = (page for chunk in chunk_batches(batches) for page in chunk.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    name = f"pages-{TaskContext.get().partitionId():05d}.warc.gz"
    fs, fs_path = _resolve_path(folder)
    temp_path = f"{fs_path}/_{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as stream:
        for count, page in enumerate(itertools.chain([first_page], pages), 1):
            stream.write(_encode_page_record(page, folder, f"{name}#{count}", date))
    fs.move(temp_path, f"{fs_path}/{name}")
    yield pa.record_batch({"archive": [f"{folder}/{name}"], "records": [count]})


def _encode_page_record(
    page: dict, folder: str, record_location: str, date: str
) -> bytes:
    payload = page["text"]
    is_revisit = page["is_revisit"]
    digest = warc_records.compute_labelled_digest(payload)

    def make_record_id(name: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{folder}/{name}').urn}>"

    # Derive the canonical record's ID from its payload digest, so revisits need no lookup.
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(digest if page["kept"] else record_location),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_HEADER.sub(
            lambda m: quote(m[0]), page["url"] or _NO_URL
        ),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = make_record_id(digest)
        headers["Refers-To-Page-ID"] = page["keep_id"]
    http_header = warc_records.encode_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    return warc_records.encode_record(
        headers, http_header if is_revisit else http_header + payload
    )


def _read_chunks(batches: Batches) -> Batches:
    for record in (record for batch in batches for record in batch.to_pylist()):
        fs, fs_path = _resolve_path(record["archive"])
        with fs.open_input_file(fs_path) as archive:
            for index, chunk in enumerate(
                warc_records.read_payload(archive, record["offset"])
            ):
                row = record | {"piece": index, "payload": chunk}
                yield pa.RecordBatch.from_pylist([row], _CHUNK_SCHEMA)


def _read_archives(batches: Batches, max_payload_bytes: int) -> Batches:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["archive"].to_pylist()):
        fs, fs_path = _resolve_path(path)
        with fs.open_input_file(fs_path) as archive:
            for record in warc_records.read_records(archive, max_payload_bytes):
                rows.append(_record_to_row(path, record))
                buffered_bytes += len(record.payload or b"")
                if buffered_bytes >= CHUNK_BYTES or len(rows) >= _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(path: str, record: Record) -> dict:
    get_header = record.headers.get
    return {
        "archive": path,
        "offset": record.offset,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "page_id": parse_long(get_header("page-id")),
        "refers_to": parse_long(get_header("refers-to-page-id")),
        "refers_to_record": get_header("warc-refers-to"),
        "payload_bytes": record.payload_bytes,
        "payload_digest": get_header("warc-payload-digest"),
        "payload": record.payload,
        "problem": record.problem,
    }
