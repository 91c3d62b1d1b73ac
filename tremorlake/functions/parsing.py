"""Parse strings into typed values. Malformed input becomes null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, when
from pyspark.sql.types import DataType

from tremorlake.functions.numbers import whole_number
from tremorlake.schema import NUMBER, TIMESTAMP, LONG

# Spark's casts alone are too permissive: they accept "NaN", "4d" and a bare year.
_NUMBER_PATTERN = r"^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$"
_TIME_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?$"


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse `text` as one of the catalogue's data types. "12.0" is accepted as an integer."""
    if data_type == TIMESTAMP:
        return when(text.rlike(_TIME_PATTERN), text.try_cast(TIMESTAMP))
    if data_type == NUMBER:
        return when(text.rlike(_NUMBER_PATTERN), text.try_cast(NUMBER))
    if data_type == LONG:
        return when(text.rlike(_NUMBER_PATTERN), whole_number(text.try_cast(NUMBER)))
    return text


def with_pushdown_barrier(expr: Column) -> Column:
    """Prevent predicate pushdown from duplicating an expensive `expr` in downstream filters.

    Spark pushes filters through projections by inlining the projected expression, but it
    does not push them through a generator, even one that yields a single row.
    """
    return explode(array(expr))
