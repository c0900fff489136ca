"""Write pages to WARC archives and read them back, recovering valid records from corrupt files.

Each task streams whole files through PyArrow's file systems (local, HDFS, S3, GCS or Azure).
A file is written under a unique hidden name and then renamed after its partition, so a failed or
re-executed task leaves no partial or duplicate archive.
"""

import logging
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallystream.llm.frames import quoted_col, text_or_empty, slice_text_batches
from tallystream.llm.warc_records import (
    Gap,
    Record,
    encode_record,
    salvage,
    sha1_base32,
)
from tallystream.operators.lookup import lookup_join
from tallystream.operators.reuse import materialize
from tallystream.sources.folders import Folder

logger = logging.getLogger(__name__)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID_FIELD = "Page-ID"
_RECORD_SCHEMA = (
    "record_id string, record_type string, page_id string, url string, date string, refers_to_record string, "
    "payload_digest string, payload_bytes long, payload binary"
)
_BATCH_BYTES = 4 * 2**20


class ArchiveReadResult(NamedTuple):
    """The valid ``records`` and the unreadable ``gaps`` (``file``, ``offset``, ``length``, ``reason``) in archives."""

    records: DataFrame
    gaps: DataFrame


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=timezone.utc),
    compression_level: int | None = 3,
) -> DataFrame:
    """Write one record per page into the empty ``folder``, and return each ``file`` with its ``records`` and ``bytes``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest key gets the response
    record and the others get revisit records. Each input partition becomes one file, gzipped per record unless
    ``compression_level`` is None.

    Null payloads are written as empty, and long payloads are never truncated. URLs are percent-encoded as headers
    require, and a null URL becomes ``about:blank``. Null keys sort last. Duplicate rows produce identical records.
    Empty input produces no files.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} already holds files")
    target.create()
    folder_uri = quote(target.uri, safe="/:@")
    date = f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

    normalized_df = pages.select(
        quoted_col(key), quoted_col(url), text_or_empty(payload).cast("binary")
    ).toDF("id", "url", "body")
    # Compare payloads by SHA-256, because real crawls contain SHA-1 collisions.
    hashed_df = normalized_df.withColumn("content", F.unhex(F.sha2("body", 256)))
    first_page = F.min(F.struct(F.col("id").isNull(), "id", "url"))
    payloads_df = (
        hashed_df.where(F.length("body") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            first_page["id"].alias("first_id"),
            first_page["url"].alias("first_url"),
            F.count("*").alias("holders"),
        )
    )
    joined_df = lookup_join(
        hashed_df,
        materialize(payloads_df.where("holders > 1"), "repeated-payloads"),
        ["content"],
    )
    write_partition = partial(
        _write_warc_file, folder=folder_uri, date=date, level=compression_level
    )
    return materialize(
        joined_df.mapInArrow(write_partition, "file string, records long, bytes long"),
        "archives",
    )


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    with_payload: bool = True,
    max_record_bytes: int = 2**28,
) -> ArchiveReadResult:
    """Read the ``.warc`` and ``.warc.gz`` files at or below ``path`` once, materializing them in the shared folder.

    A valid record has a version line and the mandatory fields, and matches its declared length and block digest.
    The leading records of a truncated or corrupt multi-record gzip member are recovered if they declare a digest.
    All other bytes are quarantined as gaps, whose total is logged. Records over ``max_record_bytes`` are quarantined
    too, which bounds memory use against corrupt lengths and compression bombs. Gzip members have no size limit.

    The payload is the block without its HTTP header. Its digest is recomputed, except for revisit records, which have
    only the declared digest. Missing fields are null. Empty files and folders produce no rows.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    schema = StructType.fromDDL(
        f"file string, offset long, length long, reason string, {_RECORD_SCHEMA}"
    )
    schema = schema if with_payload else schema[:-1]
    arrow_schema = to_arrow_schema(schema)
    entries_df = (
        reader.load(path)
        .select("_metadata.file_path")
        .mapInArrow(
            lambda batches: _read_warc_files(batches, arrow_schema, max_record_bytes),
            schema,
        )
    )
    materialized_df = materialize(entries_df, "warc-records")
    gaps_df = materialized_df.where("reason IS NOT NULL").select(
        "file", "offset", "length", "reason"
    )
    gap_count, gap_bytes = gaps_df.agg(F.count("*"), F.sum("length")).first()
    if gap_count:
        logger.warning(
            "quarantined %d bytes in %d gaps of the archives at %s",
            gap_bytes,
            gap_count,
            path,
        )
    return ArchiveReadResult(
        materialized_df.where("reason IS NULL").drop("length", "reason"), gaps_df
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response, adding that record's page ID as ``refers_to`` and its ``payload_bytes``.

    Both columns are null for a revisit whose response is missing from ``records``.
    """
    grouped_responses = records.where("record_type = 'response'").groupBy(
        F.col("record_id").alias("refers_to_record")
    )
    originals_df = grouped_responses.agg(
        F.min("page_id").alias("refers_to"),
        F.min("payload_bytes").alias("payload_bytes"),
    )
    revisits_df = records.where("record_type = 'revisit'").drop("payload_bytes")
    referenced_df = originals_df.join(
        revisits_df.select("refers_to_record").distinct(), "refers_to_record"
    )
    resolved_df = lookup_join(
        revisits_df, materialize(referenced_df, "revisited"), ["refers_to_record"]
    )
    return records.where("record_type != 'revisit'").unionByName(
        resolved_df, allowMissingColumns=True
    )


def _write_warc_file(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, level: int | None
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in slice_text_batches(batches, "body")
        for page in batch.to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    filename = f"part-{TaskContext.get().partitionId():06d}.warc{'' if level is None else '.gz'}"
    fs, folder_path = _resolve_filesystem(folder)
    temp_path = f"{folder_path}/_draft-{uuid.uuid4().hex}"
    record_count = 0
    bytes_written = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        for page in chain([first_page], pages):
            bytes_written += stream.write(_encode_page_record(page, date, level))
            record_count += 1
    fs.move(temp_path, f"{folder_path}/{filename}")
    yield pa.record_batch(
        {
            "file": [f"{folder}/{filename}"],
            "records": [record_count],
            "bytes": [bytes_written],
        }
    )


def _encode_page_record(page: dict, date: str, level: int | None) -> bytes:
    def make_record_id(page_id: object) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, repr((page_id, page['content'].hex())))}>"

    def escape_header_value(value: object) -> str:
        return quote(str(value), safe=punctuation).replace("WARC/1.", "WARC/1%2E")

    is_revisit = page["holders"] is not None and page["id"] != page["first_id"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["id"]),
        "WARC-Date": date,
        "WARC-Target-URI": escape_header_value(page["url"] or "about:blank"),
        _PAGE_ID_FIELD: None if page["id"] is None else escape_header_value(page["id"]),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(page['body'])}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = make_record_id(page["first_id"])
        fields["WARC-Refers-To-Target-URI"] = escape_header_value(
            page["first_url"] or "about:blank"
        )
        fields["WARC-Refers-To-Date"] = date
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['body'])}\r\n\r\n"
    return encode_record(
        fields, header.encode() + (b"" if is_revisit else page["body"]), level
    )


def _read_warc_files(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch[0].to_pylist()):
        fs, path = _resolve_filesystem(uri)
        with fs.open_input_file(path) as file:
            for entry in salvage(file, max_bytes):
                rows.append(
                    {"file": uri}
                    | (
                        entry._asdict()
                        if isinstance(entry, Gap)
                        else _record_to_row(entry)
                    )
                )
                buffered_bytes += 1024 + rows[-1].get("payload_bytes", 0)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _record_to_row(record: Record) -> dict:
    get_field = record.fields.get
    is_http = get_field("content-type", "").lower().startswith("application/http")
    payload = record.block.partition(b"\r\n\r\n")[2] if is_http else record.block
    declared_digest = (
        get_field("warc-payload-digest", "").rpartition(":")[2].upper() or None
    )
    return {
        "offset": record.offset,
        "record_id": get_field("warc-record-id"),
        "record_type": get_field("warc-type"),
        "page_id": get_field(_PAGE_ID_FIELD.lower()),
        "url": get_field("warc-target-uri"),
        "date": get_field("warc-date"),
        "refers_to_record": get_field("warc-refers-to"),
        "payload_digest": (
            declared_digest
            if get_field("warc-type") == "revisit"
            else sha1_base32(payload)
        ),
        "payload_bytes": len(payload),
        "payload": payload,
    }


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop-style URI."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
