"""The Gutenberg-Richter law, log10(N) = a - b * M, fitted by country or by network and year.

Catalogues miss small events, so the fit starts at the magnitude of completeness, taken as the most
frequent magnitude (maximum curvature). b is then Aki's maximum-likelihood estimate (1965).
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, isnotnull, log10

from tremorlake.cleaning.clean import read_cleaned
from tremorlake.functions.numbers import floor_div, to_hundredths
from tremorlake.registry import job

# Magnitudes are rounded to tenths, so the lowest bin starts this far below its centre.
HALF_BIN_WIDTH = 0.05


def count_by_magnitude_bin(quakes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count rows per group and magnitude bin (`tenths`), for magnitudes from 0 to 10."""
    mag_bin = floor_div(to_hundredths(col("mag")) + 5, 10).alias("tenths")
    return quakes.filter(col("mag").between(0, 10)).groupBy(*key, mag_bin).count()


def fit_gutenberg_richter(
    quakes: DataFrame, key: Sequence[str] = ("country",), min_quakes: int = 50
) -> DataFrame:
    """Fit a and b per group with at least `min_quakes` rows from its completeness magnitude up."""
    # Aggregating first limits each window partition to 101 bins.
    bins = count_by_magnitude_bin(quakes, key)
    frequency_window = Window.partitionBy(*key).orderBy(desc("count"), "tenths")
    bins_with_peak = bins.withColumn("peak", first("tenths").over(frequency_window))

    num_quakes = F.sum("count")
    completeness_mag = col("completeness_mag")
    mean_mag = col("mean_mag")
    return (
        bins_with_peak.filter(col("tenths") >= col("peak"))
        .groupBy(*key)
        .agg(
            (F.min("tenths") / 10).alias("completeness_mag"),
            num_quakes.alias("quakes_used"),
            (F.sum(col("tenths") * col("count")) / (10 * num_quakes)).alias("mean_mag"),
        )
        .filter(col("quakes_used") >= min_quakes)
        .withColumn(
            "b_value",
            math.log10(math.e) / (mean_mag - completeness_mag + HALF_BIN_WIDTH),
        )
        .withColumn("a_value", log10("quakes_used") + col("b_value") * completeness_mag)
    )


@job
def b_value_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the completeness magnitude and Gutenberg-Richter b-value for each country."""
    return fit_gutenberg_richter(read_cleaned(spark, data_dir))


@job
def completeness_by_network_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate completeness per network and year, to tell better detection from more activity."""
    dated_quakes = read_cleaned(spark, data_dir, isnotnull("time"))
    return fit_gutenberg_richter(dated_quakes, ["net", "year"])
