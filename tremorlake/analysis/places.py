"""Reports derived from the place text: nearby towns, spelling variants and top events by country."""

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    get,
    isnotnull,
    isnull,
    lit,
    pandas_udf,
    pmod,
    regexp_replace,
    sort_array,
    struct,
    xxhash64,
)

from tremorlake.cleaning.clean import read_cleaned
from tremorlake.functions.parsing import with_pushdown_barrier
from tremorlake.functions.text import km_from_town, town_of
from tremorlake.operators.grouping import top_per_group, with_group_totals
from tremorlake.operators.joins import broadcast_if_small
from tremorlake.registry import job
from tremorlake.schema import TEXT
from tremorlake.scratch import checkpointed


def _fold_case_and_accents(names: pd.Series) -> pd.Series:
    def normalise(name: str) -> str:
        decomposed = unicodedata.normalize("NFD", name)
        return "".join(
            c for c in decomposed if not unicodedata.category(c).startswith("M")
        ).lower()

    return names.map(normalise)


def find_spelling_variants(quakes: DataFrame) -> DataFrame:
    """Find country names that differ only in case, accents or surrounding whitespace.

    `preferred` is the most frequent spelling, and `total_quakes` counts rows across all spellings.
    """
    # Spark has no Unicode decomposition. Aggregate first so the UDF runs once per distinct name.
    normalise_udf = pandas_udf(_fold_case_and_accents, TEXT)
    trimmed = regexp_replace("country", r"(?U)\A\s+|\s+\z", "")
    counts = quakes.groupBy("country").agg(count("*").alias("quakes"))
    spellings = checkpointed(counts.withColumn("name", normalise_udf(trimmed)))
    totals = {
        "commonest": (F.min, struct(-col("quakes"), "country")),
        "total_quakes": (F.sum, col("quakes")),
    }
    return (
        with_group_totals(spellings, "name", spread_by="country", totals=totals)
        .where(col("total_quakes") > col("quakes"))
        .select(
            "country",
            "quakes",
            col("commonest.country").alias("preferred"),
            "total_quakes",
        )
    )


def summarise_towns(quakes: DataFrame) -> DataFrame:
    """Aggregate event count, distance and maximum magnitude by the town named in `place`."""
    return (
        quakes.withColumn("town", with_pushdown_barrier(town_of(col("place"))))
        .where(isnotnull("town"))
        .withColumn("km", km_from_town(col("place")))
        .groupBy("country", "town")
        .agg(
            count("*").alias("quakes"),
            F.min("km").alias("nearest_km"),
            avg("km").alias("avg_km"),
            F.max("mag").alias("max_mag"),
        )
    )


def get_yearly_strongest(quakes: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top `limit` distinct ids per country and year, ranked by maximum magnitude.

    A first pass hashes the ids into a few buckets and takes the maximum magnitude of each. The
    `limit`th largest maximum is a threshold that at least `limit` ids reach, so rows below it can
    be filtered out before the shuffle.
    """
    group_keys = ["country", "year"]
    max_mag = F.max("mag").alias("mag")
    valid_quakes = quakes.dropna(subset=["time", "mag"])
    buckets = valid_quakes.groupBy(
        *group_keys, pmod(xxhash64("id"), lit(4 * limit))
    ).agg(max_mag)
    thresholds = (
        buckets.groupBy(*group_keys)
        .agg(get(sort_array(collect_list("mag"), asc=False), limit - 1).alias("bar"))
        .where(isnotnull("bar"))
    )
    candidates = (
        valid_quakes.join(broadcast_if_small(thresholds), group_keys, "left")
        .where(isnull("bar") | (col("mag") >= col("bar")))
        .groupBy(*group_keys, "id")
        .agg(max_mag)
    )
    top_quakes = top_per_group(candidates, group_keys, [desc("mag"), "id"], limit)
    return top_quakes.select(*group_keys, "position", "id", "mag")


@job
def country_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find countries with multiple spellings and the preferred spelling of each."""
    return find_spelling_variants(read_cleaned(spark, data_dir))


@job
def nearest_town_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the count and distance of earthquakes near each town."""
    return summarise_towns(read_cleaned(spark, data_dir))


@job
def strongest_per_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three strongest earthquakes of each country in each year."""
    return get_yearly_strongest(read_cleaned(spark, data_dir))
