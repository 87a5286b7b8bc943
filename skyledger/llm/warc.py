"""WARC archives: a writer that deduplicates payloads, and a reader that splits compressed files by byte range.

Tasks open files directly, so the folder must be accessible from every executor through an Arrow file system:
a shared mount, HDFS, S3 or Google Cloud Storage.
"""

import base64
import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.frames import SLICE_BYTES, broadcast_if_small
from skyledger.llm.warc_records import WarcReader, encode_member
from skyledger.session import expected_cores, materialize, rebalance
from skyledger.sources.files import Folder

RANGES_PER_TASK = 8

_RECORDS_SCHEMA = (
    "path string, offset long, headers map<string, string>, payload binary"
)
_RECORDS_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)

# Approximate in-memory size of a record's headers.
_HEADER_BYTES = 1000

# Base32 alphabets used by Spark and by RFC 4648.
_SPARK_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to ``.warc.gz`` files in a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: every row with the largest id for a payload is written
    as a ``response``, and the rest as ``revisit`` records that refer to it. A null ``html`` becomes an empty payload,
    a null ``url`` becomes ``about:blank``, and null ids rank lowest. Other columns are ignored, payloads are never
    truncated, and empty input leaves the folder empty.
    """
    target = Folder(pages.sparkSession, folder)
    if target.exists():
        raise FileExistsError(f"{folder} exists already; archives go to a new folder.")
    uri = target.address()
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(string(html), '')) AS payload",
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    duplicates = (
        pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    records = pages.join(
        broadcast_if_small(duplicates.drop("copies"), "responses"), "content", "left"
    )
    # Partition deterministically by row values so that a retried task writes the same file.
    records = rebalance(records, "page_id", "content")
    record_counts = records.mapInArrow(
        lambda batches: _write_archive(batches, uri, date), "records long"
    )
    record_counts.write.format("noop").mode("append").save()


def read_archives(
    spark: SparkSession, folder: str, range_bytes: int = 2**23
) -> DataFrame:
    """Read all records under a folder as ``path``, ``offset``, ``headers`` (lowercase names) and ``payload``.

    Each ``.warc.gz`` file is split into byte ranges, and a task reads the records that start in its ranges; no index
    is needed. A folder without archives returns no rows, and a corrupt archive fails the job.
    """
    if not Folder(spark, folder).exists():
        raise FileNotFoundError(f"There is no folder {folder}.")
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    ranges = files.selectExpr(
        "path", f"explode(sequence(0L, length - 1, {range_bytes:d}L)) AS start"
    )
    ranges = ranges.repartition(
        max(ranges.count() // RANGES_PER_TASK, expected_cores(spark))
    )
    return ranges.mapInArrow(
        lambda batches: _read_ranges(batches, range_bytes), _RECORDS_SCHEMA
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Build an index with one row per response or revisit record.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``. Size and
    digest are computed from the payload as read. Revisits take them from the referenced response, or get nulls if
    that response is missing from ``records``.
    """
    entries = records.filter("headers['warc-type'] IN ('response', 'revisit')").select(
        F.expr("try_cast(headers['page-id'] AS long) AS page_id"),
        F.expr("headers['warc-type'] AS record_type"),
        F.expr(
            "coalesce(headers['warc-refers-to'], headers['warc-record-id']) AS response"
        ),
        F.length("payload").cast("long").alias("bytes"),
        _base32_sha1("payload").alias("digest"),
    )
    entries = materialize(entries, "warc-entries")
    responses = (
        entries.filter("record_type = 'response'")
        .groupBy("response")
        .agg(F.expr("max(struct(page_id, bytes, digest)) AS original"))
    )
    return entries.join(
        materialize(responses, "warc-responses"), "response", "left"
    ).selectExpr(
        "page_id",
        "original.bytes AS payload_bytes",
        "original.digest AS payload_digest",
        "record_type",
        "if(record_type = 'revisit', original.page_id, NULL) AS refers_to",
    )


def _base32_sha1(column: str) -> Column:
    """Return the Base32-encoded SHA-1 of a column, converting each group of 10 hex digits to 8 Base32 digits."""
    hex_groups = F.regexp_extract_all(F.sha1(column), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_groups, lambda group: F.lpad(F.conv(group, 16, 32), 8, "0")), ""
    )
    return F.translate(digits, _SPARK_BASE32_DIGITS, _BASE32_DIGITS)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe="/:@"))


def _write_archive(
    batches: Iterator[pa.RecordBatch], uri: str, date: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a hidden file and rename it on completion, so a failed task leaves no partial archive."""
    file_system, folder = _resolve_filesystem(uri)
    file_system.create_dir(folder)
    if (first_batch := next(batches, None)) is None:
        return
    temp_path = posixpath.join(folder, f".{uuid.uuid4().hex}.open")
    num_records = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as file:
        for batch in chain([first_batch], batches):
            num_records += len(batch)
            for page in batch.to_struct_array():
                file.write(_encode_page_record(date, **page.as_py()))
    file_system.move(
        temp_path,
        posixpath.join(folder, f"pages-{TaskContext.get().partitionId():06d}.warc.gz"),
    )
    yield pa.record_batch({"records": [num_records]})


def _encode_page_record(
    date: str,
    content: bytes,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    response_id: int | None,
) -> bytes:
    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{record_page_id} {content.hex()}').urn}>"

    is_revisit = response_id not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        headers["WARC-Refers-To"] = make_record_id(response_id)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return encode_member(
        headers, http_header.encode() + (b"" if is_revisit else payload)
    )


def _read_ranges(
    batches: Iterator[pa.RecordBatch], range_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        file_system, path = _resolve_filesystem(split["path"])
        with file_system.open_input_file(path) as file:
            for record in WarcReader(file, path).records(
                split["start"], split["start"] + range_bytes
            ):
                rows.append(
                    {
                        **split,
                        "offset": record.offset,
                        "headers": record.headers,
                        "payload": record.payload,
                    }
                )
                buffered_bytes += len(record.block) + _HEADER_BYTES
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_ARROW_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_ARROW_SCHEMA)
