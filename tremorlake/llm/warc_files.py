"""Read and write WARC 1.1 archives of response and revisit records.

I/O goes through Spark's built-in reader and writer, so archives can be stored on any file system
that Spark supports, and failed or duplicate task attempts leave no orphaned files.
"""

import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from tremorlake.llm.words import iter_binary_values
from tremorlake.scratch import resolve_hadoop_path

RESPONSE, REVISIT = "response", "revisit"

# Digests are prefixed with the algorithm, e.g. "sha256:...". Revisit records have a null payload.
WARC_RECORD_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to_id": pa.string(),
        "refers_to_url": pa.string(),
        "refers_to_date": pa.string(),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)

# Maps column names to header fields. All but Page-ID are defined by the WARC standard.
_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "Page-ID",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to_id": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_GZIP_LEVEL = 4
_BATCH_BYTES = 8 * 2**20
_RECORDS_PER_BATCH = 256


def write_archives(
    records: DataFrame, output_dir: str, records_per_file: int = 20_000
) -> None:
    """Write `records` to a new `output_dir` as `.warc.gz` files, with one gzip member per record.

    Spaces and control characters in header values, such as URLs, are percent-encoded. Null
    fields are omitted.
    """
    members = records.select(*WARC_RECORD_SCHEMA.names).mapInArrow(
        _compress_batches, "member binary"
    )
    writer = members.select(col("member").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "none", lineSep="\0"
    )

    file_system, output_path = resolve_hadoop_path(records.sparkSession, output_dir)
    for status in file_system.listStatus(output_path):
        path = status.getPath().toString()
        if path.endswith(".txt"):
            _, archive_path = resolve_hadoop_path(
                records.sparkSession, path.removesuffix(".txt") + ".warc.gz"
            )
            if not file_system.rename(status.getPath(), archive_path):
                raise OSError(f"Could not rename {path}.")


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read response and revisit records from the `.warc` and `.warc.gz` files in `input_dir`.

    Rows follow `WARC_RECORD_SCHEMA`. Other record types are skipped, and a corrupt archive raises
    an error. A response without a digest gets the SHA-256 of its payload. Each task loads a whole
    compressed file into memory and decompresses it incrementally.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(input_dir)
    )
    return files.select("content").mapInArrow(
        _parse_files, from_arrow_schema(WARC_RECORD_SCHEMA)
    )


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _RECORDS_PER_BATCH):
            members = map(
                _compress_record, batch.slice(start, _RECORDS_PER_BATCH).to_pylist()
            )
            yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _compress_record(record: dict[str, Any]) -> bytes:
    """Gzip a record and drop the trailing zero byte, which the writer's line separator restores.

    That byte is the most significant byte of the uncompressed size in the gzip trailer. It is
    nonzero for records of 16 MiB or more, so an empty gzip member is appended to supply the zero.
    """
    member = gzip.compress(_serialize_record(record), _GZIP_LEVEL, mtime=0)
    if member[-1]:
        member += gzip.compress(b"", mtime=0)
    return member[:-1]


def _serialize_record(record: dict[str, Any]) -> bytes:
    block = (record["http_head"] or b"") + _BLANK_LINE + (record["payload"] or b"")
    fields = {
        field: _UNSAFE_HEADER_CHARS.sub(
            lambda match: quote(match[0]), str(record[column])
        )
        for column, field in _HEADER_FIELDS.items()
        if record[column] is not None
    }
    if record["record_type"] == REVISIT:
        fields["WARC-Profile"] = _REVISIT_PROFILE
    fields["WARC-Block-Digest"] = _digest(block)
    fields["Content-Type"] = "application/http;msgtype=response"
    fields["Content-Length"] = str(len(block))
    header = "\r\n".join(
        ["WARC/1.1", *(f"{field}: {value}" for field, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for content in iter_binary_values(batch["content"]):
            stream = io.BytesIO(content)
            for fields, block in _iter_raw_records(
                gzip.open(stream) if content[:2] == b"\x1f\x8b" else stream
            ):
                if fields.get("warc-type") in (RESPONSE, REVISIT):
                    buffer.append(_to_record(fields, block))
                    buffered_bytes += len(block) + sum(map(len, fields.values()))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, WARC_RECORD_SCHEMA)
                    buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, WARC_RECORD_SCHEMA)


def _iter_raw_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"Expected the start of a WARC record, found {line[:40]!r}."
            )
        fields, name = {}, ""
        while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if line[0] in " \t" and fields:
                fields[name.lower()] += " " + line.strip(" \t")
            else:
                name, _, value = line.partition(":")
                fields[name.lower()] = value.strip(" \t")
        length = fields.get("content-length")
        if length is None or len(block := stream.read(int(length))) != int(length):
            raise ValueError(f"WARC record {fields.get('warc-record-id')} is cut off.")
        yield fields, block


def _to_record(fields: dict[str, str], block: bytes) -> dict[str, Any]:
    record = {
        column: fields.get(field.lower()) for column, field in _HEADER_FIELDS.items()
    }
    record["page_id"] = int(record["page_id"]) if record["page_id"] else None
    payload = block
    if fields.get("content-type", "").startswith("application/http"):
        record["http_head"], _, payload = block.partition(_BLANK_LINE)
    if record["record_type"] == RESPONSE:
        record["payload"] = payload
        record["payload_digest"] = record["payload_digest"] or _digest(payload)
    return record
