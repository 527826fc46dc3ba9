"""Read and write WARC archives of pages, deduplicating identical payloads with revisit records.

Tasks access archives through PyArrow file systems, so the directory may be local, on HDFS or in an object store.
"""

import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworth.llm.frames import salted_join, store, text_bytes
from tillworth.llm.shards import (
    SHARD_BYTES,
    batch_by_size,
    resolve_file_system,
    map_rows,
)
from tillworth.llm.warc_records import WarcRecord, encode_record, read_records
from tillworth.sources import files

REVISIT_MIN_BYTES = 100
ARCHIVE_BYTES = 1 << 30
ARCHIVE_SUFFIX = ".warc.gz"

CAPTURE_SCHEMA = (
    "record_id string, page_id bigint, url string, captured_at string, record_type string, payload_bytes bigint, "
    "payload_digest string, refers_to bigint, archive string, offset bigint, length bigint"
)

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_GZIP_LEVEL = 3


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: Column,
    revisit_min_bytes: int = REVISIT_MIN_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write each row's ``page_id``, ``url`` and ``html`` as a WARC record in a new directory, and list the archives.

    The payload is the UTF-8 encoded HTML, or empty if null. Among identical payloads of at least
    ``revisit_min_bytes``, the row with the lowest ``page_id`` becomes the response and the others become revisits.
    Rows tied for the lowest ``page_id`` are all responses, and nulls sort last. A null URL or ``page_id`` is omitted
    from the headers, a null timestamp defaults to the Unix epoch, and spaces and control characters in URLs are
    percent-encoded. Other columns are ignored, and empty input produces no archives.

    Each archive is written to a hidden temporary file and then renamed. Task retries write the same bytes to the same
    path, so a lost executor leaves no partial archives or duplicate records.
    """
    spark = pages.sparkSession
    if files.list_names(spark, output_dir):
        raise FileExistsError(
            f"{output_dir} is not empty; give each set of archives a folder of its own."
        )
    target_dir = files.make_folder(spark, output_dir)
    captures = pages.select(
        F.struct(
            F.col("page_id").isNull().alias("is_unnamed"),
            "page_id",
            "url",
            F.coalesce(F.unix_seconds(captured_at.cast("timestamp")), F.lit(0)).alias(
                "seconds"
            ),
        ).alias("capture"),
        F.sha2(text_bytes("html"), 256).alias("digest"),
        text_bytes("html").alias("payload"),
    )
    by_digest = captures.filter(F.length("payload") >= revisit_min_bytes).groupBy(
        "digest"
    )
    duplicates = store(
        by_digest.agg(
            F.count("*").alias("n_rows"), F.min("capture").alias("first")
        ).filter("n_rows > 1")
    )
    # Small payloads never match. Give each its own join key to avoid skew from the many empty payloads.
    join_key = F.when(
        F.length("payload") >= revisit_min_bytes, F.col("digest")
    ).otherwise(F.hex(F.xxhash64("capture")))
    joined = salted_join(
        captures.withColumn("key", join_key),
        duplicates.withColumnRenamed("digest", "key"),
        "key",
        "capture",
        "left",
    )
    original = F.expr("IF(first.page_id <=> capture.page_id, NULL, first) AS original")

    def write_partition(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
        for archive_index, first_row in enumerate(rows):
            gzip_members = (
                _encode_capture(*row[1:]) for row in chain([first_row], rows)
            )
            yield [
                _write_archive(
                    target_dir,
                    f"{first_row[0]:06d}-{archive_index:04d}{ARCHIVE_SUFFIX}",
                    gzip_members,
                    archive_bytes,
                )
            ]

    records = joined.sortWithinPartitions("capture", "digest")
    records = records.select(
        F.spark_partition_id(), "capture", "digest", "payload", original
    )
    return store(
        map_rows(
            records, write_partition, "archive string, n_records bigint, n_bytes bigint"
        )
    )


def map_archives(
    spark: SparkSession,
    input_dir: str,
    func: Callable[[Iterator[tuple[tuple, bytes]]], Iterator[Sequence]],
    schema: str,
) -> DataFrame:
    """Stream each archive under ``input_dir`` through ``func`` as ``(capture, payload)`` pairs.

    A capture has the fields of ``CAPTURE_SCHEMA``. Records other than responses and revisits are skipped. A
    response's size and digest are computed from its payload. A corrupt archive raises an error giving the location.
    """

    def read_partition(rows: Iterator[tuple]) -> Iterator[Sequence]:
        for (archive,) in rows:
            fs, path = resolve_file_system(archive)
            with fs.open_input_stream(
                path, compression=None, buffer_size=1 << 20
            ) as stream:
                records = read_records(stream, archive)
                captures = (
                    r
                    for r in records
                    if r.headers.get("warc-type") in ("response", "revisit")
                )
                yield from func(_decode_capture(record, archive) for record in captures)

    archive_files = spark.read.load(
        input_dir,
        "binaryFile",
        pathGlobFilter=f"*{ARCHIVE_SUFFIX}",
        recursiveFileLookup=True,
    )
    return map_rows(archive_files.select("path"), read_partition, schema)


def read_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ``page_id``, ``url``, ``captured_at`` and ``html`` of every capture, with revisits resolved.

    A revisit's ``html`` is null if its original response is not in these archives.
    """

    def batch_captures(
        captures: Iterator[tuple[tuple, bytes]],
    ) -> Iterator[list[tuple]]:
        return batch_by_size(
            ((*capture, payload) for capture, payload in captures),
            lambda r: len(r[-1]) + 512,
            SHARD_BYTES,
        )

    records = store(
        map_archives(
            spark, input_dir, batch_captures, f"{CAPTURE_SCHEMA}, payload binary"
        )
    )
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'")
    revisit_counts = revisits.groupBy("payload_digest").agg(
        F.count("*").alias("n_rows")
    )
    payloads = responses.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    originals = store(payloads.join(revisit_counts, "payload_digest"))
    resolved_revisits = salted_join(
        revisits.drop("payload"), originals, "payload_digest", "record_id", "left"
    )
    return responses.unionByName(resolved_revisits.drop("n_rows")).selectExpr(
        "page_id",
        "url",
        "try_to_timestamp(captured_at) AS captured_at",
        "string(payload) AS html",
    )


def _write_archive(
    output_dir: str, name: str, gzip_members: Iterable[bytes], target_bytes: int
) -> tuple[str, int, int]:
    """Write gzip members until the archive reaches ``target_bytes``, and return its path, record count and size."""
    fs, path = resolve_file_system(output_dir)
    temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
    n_records = 0
    n_bytes = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for member in gzip_members:
            n_records, n_bytes = n_records + 1, n_bytes + stream.write(member)
            if n_bytes >= target_bytes:
                break
    fs.move(temp_path, f"{path}/{name}")
    return f"{output_dir}/{name}", n_records, n_bytes


def _build_record_identity(capture: dict, digest: str) -> tuple[str, str | None, str]:
    """Return the record ID, URL and date for a capture's WARC headers."""
    url = capture["url"] and re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), capture["url"]
    )
    date = (
        datetime.fromtimestamp(capture["seconds"], UTC)
        .isoformat()
        .replace("+00:00", "Z")
    )
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {capture["page_id"]} {digest}').urn}>",
        url,
        date,
    )


def _encode_capture(
    capture: dict, digest: str, payload: bytes, original: dict | None
) -> bytes:
    record_id, url, date = _build_record_identity(capture, digest)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        header_names = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        headers |= zip(
            header_names, _build_record_identity(original, digest), strict=True
        )
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return encode_record(
        headers, http_headers.encode() + (b"" if original else payload), _GZIP_LEVEL
    )


def _decode_capture(record: WarcRecord, archive: str) -> tuple[tuple, bytes]:
    get_header = record.headers.get
    http_headers, _, payload = record.block.partition(b"\r\n\r\n")
    if get_header("warc-type") == "response":
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
    else:
        length_match = re.search(rb"(?im)^content-length: *(\d+)", http_headers)
        size = length_match and int(length_match[1])
        digest = get_header("warc-payload-digest", "").removeprefix("sha256:")
    page_id, refers_to = (
        get_header(name) and int(get_header(name))
        for name in ("page-id", "refers-to-page-id")
    )
    metadata = (
        get_header("warc-record-id"),
        page_id,
        get_header("warc-target-uri"),
        get_header("warc-date"),
        get_header("warc-type"),
    )
    return (
        *metadata,
        size,
        digest,
        refers_to,
        archive,
        record.offset,
        record.length,
    ), payload
