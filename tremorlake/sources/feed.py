"""Parse GeoJSON responses downloaded from the event service into catalogue rows.

Each body is parsed once against the declared schema. The few that do not match are reparsed feature
by feature, so a type mismatch nulls only the affected value instead of the whole response.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    schema_of_variant,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructType, VariantType

from tremorlake.functions.numbers import whole_number
from tremorlake.functions.parsing import with_pushdown_barrier
from tremorlake.functions.text import empty_to_null
from tremorlake.functions.times import from_epoch_millis
from tremorlake.schema import (
    COORDINATES,
    NUMBER,
    PROPERTY_TYPES,
    RAW_COLUMNS,
    TEXT,
    TIMESTAMP,
    LONG,
    struct_of,
)

HTTP_OK = 200

# Properties that the service returns with camelCase names.
CAMEL_CASE_NAMES = [
    "locationSource",
    "magType",
    "magError",
    "magNst",
    "magSource",
    "depthError",
]
_JSON_NAMES = {name.lower(): name for name in (*PROPERTY_TYPES, *CAMEL_CASE_NAMES)}

# Sentinel field at the end of an envelope. Its name is random, so no response body can contain it.
_CLOSING_MARKER = f"end_{secrets.token_hex(16)}"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_CONVERTERS = {TEXT: empty_to_null, TIMESTAMP: from_epoch_millis, LONG: whole_number}


def read_geojson_files(spark: SparkSession, path: str) -> DataFrame:
    """Read saved GeoJSON files as successful responses with `file`, `status_code` and `body`."""
    return spark.read.text(path, wholetext=True).select(
        col("_metadata.file_path").alias("file"),
        lit(HTTP_OK).alias("status_code"),
        col("value").alias("body"),
    )


def check_responses(responses_df: DataFrame) -> DataFrame:
    """Validate responses, replacing `body` with `problem` (null if valid) and a `records` count.

    A response is valid if its status is 200 and its body is a single complete JSON object.
    """
    record_count = coalesce(array_size("features"), lit(0))
    return (
        _with_features(responses_df, ["id"])
        .withColumn("records", record_count)
        .drop("features")
    )


def flatten_responses(
    responses_df: DataFrame, fields: Sequence[str] = RAW_COLUMNS
) -> DataFrame:
    """Explode features into rows of response columns, `problem`, 1-based `feature_no` and `fields`.

    A response with no features, failed or not, yields one row with null `feature_no` and `fields`.
    """
    parsed_df = _with_features(responses_df, fields)
    response_columns = [name for name in parsed_df.columns if name != "features"]
    return parsed_df.select(
        *response_columns, posexplode_outer("features").alias("index", "feature")
    ).select(
        *response_columns,
        (col("index") + 1).alias("feature_no"),
        *(_extract_raw_field(name).alias(name) for name in fields),
    )


def feed_events(
    responses_df: DataFrame, fields: Sequence[str] = RAW_COLUMNS
) -> DataFrame:
    """Return flattened features with an event id, keeping duplicates. `fields` must include `id`."""
    successful_df = responses_df.filter(col("status_code") == HTTP_OK)
    return flatten_responses(successful_df, fields).filter(isnotnull("id"))


def _with_features(responses_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace `body` with a parsed `features` array, or a `problem` code if there is none."""
    status = col("status_code")
    typed = col("typed")
    untyped = col("texts")
    schema = _feature_schema(fields)
    # Spark stops parsing after the first JSON value. Wrap the body in an envelope, so that
    # truncation or trailing content prevents the parser from reaching the closing marker.
    envelope = concat(lit('{"bodies":['), "body", lit(f'],"{_CLOSING_MARKER}":true}}'))
    # The corrupt record column `misfit` captures both malformed JSON and schema mismatches.
    is_valid_json = (
        untyped["misfit"].isNull() | try_parse_json(untyped["misfit"]).isNotNull()
    )
    fallback_features = transform(
        _extract_features(untyped), lambda text: from_json(text, schema, _STRICT_JSON)
    )
    features = when(typed["misfit"].isNull(), _extract_features(typed)).when(
        is_valid_json, fallback_features
    )
    problem = (
        when(status.isNull(), "no_answer")
        .when(status != HTTP_OK, "http_error")
        .when(isnull("features"), "unreadable_body")
    )
    return (
        responses_df.withColumn(
            "typed", _parse_envelope(when(status == HTTP_OK, envelope), schema)
        )
        .withColumn("texts", _parse_envelope(typed["misfit"], TEXT))
        .withColumn("features", with_pushdown_barrier(features))
        .withColumn("problem", problem)
        .drop("body", "typed", "texts")
    )


def _feature_schema(fields: Sequence[str]) -> StructType:
    """Build a feature schema pruned to `fields`, so the parser skips everything else."""
    field_types = {"id": TEXT}
    properties = {
        _JSON_NAMES[name]: TEXT if data_type == TEXT else NUMBER
        for name, data_type in PROPERTY_TYPES.items()
        if name in fields
    }
    if properties:
        field_types["properties"] = struct_of(**properties)
    if set(COORDINATES) & set(fields):
        # Use variants, as one non-numeric element would null an entire array of doubles.
        field_types["geometry"] = struct_of(coordinates=ArrayType(VariantType()))
    return struct_of(**field_types)


def _parse_envelope(envelope: Column, feature_type: DataType) -> Column:
    bodies_type = ArrayType(struct_of(features=ArrayType(feature_type)))
    schema = struct_of(
        bodies=bodies_type, misfit=TEXT, **{_CLOSING_MARKER: BooleanType()}
    )
    return with_pushdown_barrier(from_json(envelope, schema, _STRICT_JSON))


def _extract_features(envelope: Column) -> Column:
    """Return the features of a parsed envelope, or null unless it contains exactly one object."""
    document = get(envelope["bodies"], 0)
    has_single_body = envelope[_CLOSING_MARKER] & (array_size(envelope["bodies"]) == 1)
    is_valid = has_single_body & document.isNotNull()
    return when(is_valid, coalesce(document["features"], array()))


def _extract_raw_field(name: str) -> Column:
    if name == "id":
        return empty_to_null(col("feature.id"))
    if name in COORDINATES:
        coordinate = get("feature.geometry.coordinates", COORDINATES.index(name))
        return when(
            ~schema_of_variant(coordinate).isin("STRING", "BOOLEAN"),
            coordinate.try_cast(NUMBER),
        )
    value = col(f"feature.properties.{_JSON_NAMES[name]}")
    converter = _CONVERTERS.get(PROPERTY_TYPES[name])
    return converter(value) if converter else value
