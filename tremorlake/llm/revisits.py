"""Deduplicate WARC archives by storing each payload once and referencing it from revisit records.

Only headers are shuffled by payload digest, and map-side aggregation first reduces them to one
original per digest. Even a page captured a billion times therefore causes no task skew.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    format_string,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    to_json,
    when,
)

from tremorlake.llm.columns import text_bytes
from tremorlake.llm.warc_files import (
    WARC_RECORD_SCHEMA,
    RESPONSE,
    REVISIT,
    read_archives,
    write_archives,
)
from tremorlake.operators.joins import broadcast_if_small
from tremorlake.scratch import staged

# Below this payload size, a revisit record would be larger than the response it replaces.
MIN_PAYLOAD_BYTES = 100

_HTTP_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"


def to_response_records(
    pages: DataFrame, captured_at: datetime | None = None
) -> DataFrame:
    """Build a response record for each row of `pages` (`page_id`, `url`, `html`).

    `captured_at` defaults to the current time. Null html becomes an empty payload, and a null URL
    becomes "about:blank".
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = pages.select(
        lit(RESPONSE).alias("record_type"),
        lit(date).alias("date"),
        coalesce("url", lit("about:blank")).alias("url"),
        col("page_id").cast("long").alias("page_id"),
        concat(lit("sha256:"), sha2(text_bytes("html"), 256)).alias("payload_digest"),
        lit(_HTTP_RESPONSE_HEADER).alias("http_head"),
        text_bytes("html").alias("payload"),
    )
    return _reset_headers(records)


def deduplicate(records: DataFrame, min_bytes: int = MIN_PAYLOAD_BYTES) -> DataFrame:
    """Deduplicate payloads of at least `min_bytes` and regenerate all record ids.

    The response with the smallest page id (nulls last), then the earliest date, is kept; the others
    become revisits of it. Existing revisits are updated to reference that response too, or keep
    their old reference if it is missing. Rows with the same page id, URL, date and payload count as
    one record: all of them are returned and handled identically.
    """
    records_with_ids = records.withColumn("record_id", _record_id())
    headers = staged(
        records_with_ids.withColumn("bytes", octet_length("payload")).drop("payload")
    )
    is_response = col("record_type") == RESPONSE
    originals = _find_original_responses(headers, "record_id", "url")
    is_duplicate = (col("bytes") >= min_bytes) & (
        col("record_id") != col("original.record_id")
    )
    revisit_columns = {
        "record_type": lit(REVISIT),
        "refers_to_id": coalesce("original.record_id", "refers_to_id"),
        "refers_to_url": coalesce("original.url", "refers_to_url"),
        "refers_to_date": coalesce("original.date", "refers_to_date"),
        "payload": lit(None).cast("binary"),
    }
    revisits = staged(
        headers.join(originals, "payload_digest", "left")
        .filter(~is_response | is_duplicate)
        .withColumns(revisit_columns)
        .select(*WARC_RECORD_SCHEMA.names)
    )
    revisit_ids = broadcast_if_small(revisits.select("record_id").distinct())
    responses = records_with_ids.filter(is_response).join(
        revisit_ids, "record_id", "anti"
    )
    return responses.select(*WARC_RECORD_SCHEMA.names).unionByName(revisits)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return each record's header with the `payload_bytes` and `payload_sha256` of its full payload.

    A revisit takes these from the response with the same digest, whose page id is returned as
    `refers_to`. All three are null for a revisit whose response is not in `records`.
    """
    payload_stats = {
        "payload_bytes": octet_length("payload").cast("long"),
        "payload_sha256": sha2("payload", 256),
    }
    headers = staged(
        records.select(*WARC_RECORD_SCHEMA.names)
        .withColumns(payload_stats)
        .drop("payload", "http_head")
    )
    resolved = (
        headers.filter(col("record_type") == REVISIT)
        .join(
            _find_original_responses(headers, *payload_stats), "payload_digest", "left"
        )
        .withColumns({name: col(f"original.{name}") for name in payload_stats})
        .withColumn("refers_to", col("original.page_id"))
    )
    responses = headers.filter(col("record_type") == RESPONSE)
    return responses.unionByName(resolved.drop("original"), allowMissingColumns=True)


def deduplicate_archives(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    min_bytes: int = MIN_PAYLOAD_BYTES,
) -> None:
    """Deduplicate the archives in `source_dir` and write them to the new directory `target_dir`."""
    write_archives(deduplicate(read_archives(spark, source_dir), min_bytes), target_dir)


def _find_original_responses(headers: DataFrame, *columns: str) -> DataFrame:
    """Return the `original` response, including `columns`, for each digest with multiple records."""
    sort_key = struct(isnull("page_id").alias("nameless"), "page_id", "date", *columns)
    original = F.min(when(col("record_type") == RESPONSE, sort_key)).alias("original")
    digests = headers.groupBy("payload_digest").agg(
        original, count("*").alias("records")
    )
    return broadcast_if_small(digests.filter("records > 1").drop("records"))


def _reset_headers(records: DataFrame) -> DataFrame:
    reference_columns = [
        name for name in WARC_RECORD_SCHEMA.names if name.startswith("refers_to")
    ]
    null_references = dict.fromkeys(reference_columns, lit(None).cast("string"))
    return records.withColumns({"record_id": _record_id(), **null_references}).select(
        *WARC_RECORD_SCHEMA.names
    )


def _record_id() -> Column:
    """Build a deterministic, name-based UUID (version 8) so that task retries produce the same ids."""
    digest = sha2(to_json(struct("page_id", "url", "date", "payload_digest")), 256)
    groups = (
        digest.substr(start, size)
        for start, size in ((1, 8), (9, 4), (13, 3), (16, 3), (19, 12))
    )
    return format_string("<urn:uuid:%s-%s-8%s-8%s-%s>", *groups)
