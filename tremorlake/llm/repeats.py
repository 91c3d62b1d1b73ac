"""Find and remove text windows that duplicate content in an earlier document.

Shared by exact and near-duplicate substring removal.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tremorlake.llm.arrays import merge_spans, concat_ranges
from tremorlake.llm.columns import document_key, text_bytes, unique_column_name
from tremorlake.llm.routing import (
    NearDuplicateSearch,
    DuplicateSearch,
    SizeLimits,
    route_passages,
    iter_fragments,
    route_deferred_passages,
)
from tremorlake.llm.strips import Strip
from tremorlake.llm.words import iter_binary_values
from tremorlake.scratch import Workspace, staged
from tremorlake.session import get_shuffle_partitions

_SPAN_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "text_hash", "start", "end"], pa.int64())
)


def remove_duplicate_spans(
    docs: DataFrame, search: DuplicateSearch, limits: SizeLimits
) -> DataFrame:
    """Add `removed` and `kept` to `docs`, replacing any existing columns with those names.

    `removed` lists the maximal runs of symbols covered by duplicate windows, each with its `start`
    and exclusive `end`. `kept` holds the remaining bytes of `text`.
    """
    join_key = unique_column_name(docs, "key")
    spans_column = unique_column_name(docs, "spans")
    spans = _find_duplicate_spans(docs, search, limits).toDF(join_key, spans_column)
    # Never broadcast the spans: they grow with the corpus and are ten times larger than on disk.
    joined = docs.withColumn(join_key, document_key()).join(
        spans.hint("merge"), join_key, "left"
    )
    output_columns = {
        "removed": coalesce(spans_column, array()),
        "kept": _strip_spans(col(spans_column), search),
    }
    return joined.withColumns(output_columns).drop(join_key, spans_column)


def removed_symbol_count() -> Column:
    """Return the total number of symbols in the `removed` spans."""
    return expr(
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )


def _find_duplicate_spans(
    docs: DataFrame, search: DuplicateSearch, limits: SizeLimits
) -> DataFrame:
    """Return the `key` and duplicate `spans` of each document that has any."""
    with Workspace(docs.sparkSession) as workspace:
        passages, symbol_count, deferred = route_passages(
            docs, search, limits, workspace
        )
        spans = _search_comparison_groups(passages, symbol_count, search, limits)
        if isinstance(search, NearDuplicateSearch) and not deferred.isEmpty():
            first_pass_spans = workspace.staged(_merge_document_spans(spans))
            passages, symbol_count = route_deferred_passages(
                deferred, first_pass_spans, search, limits, workspace
            )
            second_pass_spans = _search_comparison_groups(
                passages, symbol_count, search, limits
            )
            spans = first_pass_spans.select("key", inline("spans")).unionByName(
                second_pass_spans
            )
        return staged(_merge_document_spans(spans))


def _search_comparison_groups(
    passages: DataFrame, symbol_count: int, search: DuplicateSearch, limits: SizeLimits
) -> DataFrame:
    """Return the `key`, `start` and `end` of the duplicate spans within each comparison group."""
    partition_count = get_shuffle_partitions(passages.sparkSession)
    bucket_count = partition_count * (
        1 + symbol_count // (limits.bucket_symbols * partition_count)
    )
    bucket = pmod(xxhash64("place", "room"), lit(bucket_count)).cast("int")
    spans = (
        passages.withColumn("bucket", bucket)
        .drop("place", "room")
        .repartitionById(partition_count, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda rows: _search_bucket(rows, search), from_arrow_schema(_SPAN_SCHEMA)
        )
    )
    return spans.distinct().select(
        struct("doc_id", "text_hash").alias("key"), "start", "end"
    )


def _search_bucket(passages: pa.Table, search: DuplicateSearch) -> pa.Table:
    """Return the duplicate spans in `passages`, searching identical passages only once."""
    passages = passages.sort_by(
        [(name, "ascending") for name in ("doc_id", "text_hash", "offset")]
    )
    doc_ids, hashes, offsets = (
        passages[n].to_numpy() for n in ("doc_id", "text_hash", "offset")
    )
    content_ids = (
        passages["symbols"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    _, first_rows = np.unique(content_ids, return_index=True)
    strip = Strip.of(list(iter_fragments(passages.take(first_rows), search)))

    if "seeks" in passages.column_names:
        starts = strip.window_starts(search.width)
        query_fragments = content_ids[passages["seeks"].to_numpy()]
        starts = search.repeated_among(
            strip, starts[np.isin(strip.piece_at(starts), query_fragments)]
        )
    else:
        starts = search.repeated(strip)
    fragment_idx = strip.piece_at(starts)
    # Offset each fragment by its index so that spans in adjacent fragments are not merged.
    first_windows, ends = merge_spans(
        starts + fragment_idx, starts + fragment_idx + search.width
    )
    fragment_idx = fragment_idx[first_windows]
    starts = starts[first_windows] - strip.bounds[fragment_idx]
    ends = ends - fragment_idx - strip.bounds[fragment_idx]

    is_duplicate = doc_ids > strip.doc_ids[content_ids]
    duplicate_rows = np.flatnonzero(is_duplicate)
    searched_rows = np.flatnonzero(~is_duplicate)
    span_counts = np.bincount(fragment_idx, minlength=len(first_rows))[
        content_ids[searched_rows]
    ]
    span_idx = concat_ranges(
        np.searchsorted(fragment_idx, content_ids[searched_rows]), span_counts
    )
    rows = np.concatenate([duplicate_rows, np.repeat(searched_rows, span_counts)])
    starts = np.concatenate([np.zeros_like(duplicate_rows), starts[span_idx]])
    ends = np.concatenate(
        [np.diff(strip.bounds)[content_ids[duplicate_rows]], ends[span_idx]]
    )
    return pa.table(
        [doc_ids[rows], hashes[rows], offsets[rows] + starts, offsets[rows] + ends],
        _SPAN_SCHEMA,
    )


def _merge_document_spans(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_spans = (
        spans.withColumn("after_gap", col("start") > previous_max_end)
        .withColumn("run", count_if("after_gap").over(window_spec))
        .groupBy("key", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
    )
    return merged_spans.groupBy("key").agg(
        sort_array(collect_list("span")).alias("spans")
    )


def _strip_spans(spans: Column, search: DuplicateSearch) -> Column:
    """Return the bytes of `text` outside `spans`. Texts with no spans never leave the JVM."""

    def remove_spans(
        text: bytes | None, doc_spans: list[dict[str, int]] | None
    ) -> bytes | None:
        if text is None:
            return None
        byte_spans = search.byte_spans(
            text, np.array([(span["start"], span["end"]) for span in doc_spans])
        )
        bounds = [0, *byte_spans.ravel().tolist(), len(text)]
        return b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_spans, iter_binary_values(texts), span_lists.to_pylist()),
            pa.binary(),
        )

    return coalesce(
        remove_spans_udf(when(spans.isNotNull(), text_bytes()), spans), text_bytes()
    )
