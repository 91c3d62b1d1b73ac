"""Extract countries, towns and comma-delimited lists from the catalogue's free-text fields."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    lit,
    nullif,
    regexp_extract,
    split,
    translate,
)

UNKNOWN = "Unknown"

# Captures the text after the last comma, excluding leading whitespace.
COUNTRY_PATTERN = r"(?U),\s*([^,]+)$"
# Captures the distance and town from a place such as "12 km NW of Town, Country".
TOWN_PATTERN = r"^([0-9]{1,4}) km [NESW]{1,3} of ([^,]+),"


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def coalesce_unknown(text: Column) -> Column:
    """Replace nulls with 'Unknown'."""
    return coalesce(text, lit(UNKNOWN))


def country_of(place: Column) -> Column:
    """Extract the trailing country, falling back to `place` itself (e.g. for seas and ridges)."""
    return coalesce(empty_to_null(regexp_extract(place, COUNTRY_PATTERN, 1)), place)


def town_of(place: Column) -> Column:
    """Extract the reference town from `place`, or null if there is none."""
    return empty_to_null(regexp_extract(place, TOWN_PATTERN, 2))


def km_from_town(place: Column) -> Column:
    """Extract the distance to the reference town from `place`, or null if there is none."""
    return empty_to_null(regexp_extract(place, TOWN_PATTERN, 1)).cast("int")


def list_entries(text: Column) -> Column:
    """Split a list such as ",a,b," into distinct non-empty entries. Outer commas are optional."""
    return array_distinct(array_remove(split(text, ","), ""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
