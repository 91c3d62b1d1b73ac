"""Line-by-line parsing and validation of raw catalogue CSV from external sources.

Spark's CSV reader pads short lines, truncates long ones and does not distinguish either from an
invalid value. This module validates the field count first, then parses the fields as strings, and
finally casts them, so that each type of error can be counted or quarantined separately.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat,
    from_csv,
    isnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    substr,
    transform,
    when,
)

from tremorlake.functions.parsing import with_pushdown_barrier, parse_as
from tremorlake.schema import RAW_COLUMNS, RAW_TYPES, TEXT

# Line classifications, stored in the `kind` column.
BLANK = "blank"
MALFORMED = "malformed"
HEADER = "header"
WITHOUT_ID = "without_id"
RECORD = "record"

_TEXT_SCHEMA = ", ".join(f"{name} string" for name in RAW_COLUMNS)

# A well-formed field is fully quoted or has no quotes. A well-formed line has only such fields.
_WELL_FORMED_FIELD_PATTERN = r'(?>(?:"[^"]*+")++|[^",]*+)'
_WELL_FORMED_LINE_PATTERN = rf"\A{_WELL_FORMED_FIELD_PATTERN}(?:,{_WELL_FORMED_FIELD_PATTERN}){{{len(RAW_COLUMNS) - 1}}}+\z"
# Matches a comma and the next field. Quoted commas are literal; an unclosed quote runs to line end.
_LENIENT_FIELD_PATTERN = r',((?:[^",]++|"[^"]*+"?)*+)'


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into `file_id`, `line_no`, `kind`, `has_bad_value` and typed raw fields.

    The fields are only meaningful where `kind` is 'record'. `rejected_line` holds the original
    text of lines that are malformed or have no id.
    """
    line, raw_fields = col("line"), col("texts")
    parsed_line = from_csv(_normalise_quotes(line), _TEXT_SCHEMA, {"escape": '"'})
    kind = (
        when(line == "", BLANK)
        .when(raw_fields.isNull(), MALFORMED)
        .when(raw_fields["id"] == "id", HEADER)
        .when(raw_fields["id"].isNull(), WITHOUT_ID)
        .otherwise(RECORD)
    )
    typed_columns = {
        name: parse_as(raw_fields[name], data_type)
        for name, data_type in RAW_TYPES.items()
    }
    cast_failures = (
        raw_fields[name].isNotNull() & isnull(name)
        for name, data_type in RAW_TYPES.items()
        if data_type != TEXT
    )
    return (
        lines_df.withColumn("texts", with_pushdown_barrier(parsed_line))
        .withColumns(typed_columns)
        .select(
            "file_id",
            "line_no",
            kind.alias("kind"),
            when(kind.isin(MALFORMED, WITHOUT_ID), line).alias("rejected_line"),
            reduce(or_, cast_failures).alias("has_bad_value"),
            *RAW_COLUMNS,
        )
    )


def select_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the raw catalogue columns of the lines classified as records."""
    return parsed_df.filter(col("kind") == RECORD).select(*RAW_COLUMNS)


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their source file, line number and rejection reason."""
    return parsed_df.filter(col("rejected_line").isNotNull()).select(
        "file_id",
        "line_no",
        col("kind").alias("reason"),
        col("rejected_line").alias("line"),
    )


def _normalise_quotes(line: Column) -> Column:
    """Normalise stray quotes, which parsers disagree on. Return null if the field count is wrong."""
    fields = regexp_extract_all(concat(lit(","), line), lit(_LENIENT_FIELD_PATTERN))
    return when(line.rlike(_WELL_FORMED_LINE_PATTERN), line).when(
        array_size(fields) == len(RAW_COLUMNS),
        array_join(transform(fields, _requote_field), ","),
    )


def _requote_field(field: Column) -> Column:
    unquoted = regexp_replace(substr(field, lit(2)), '"("?)', "$1")
    text = when(field.startswith('"'), unquoted).otherwise(field)
    return concat(lit('"'), regexp_replace(text, '"', '""'), lit('"'))
