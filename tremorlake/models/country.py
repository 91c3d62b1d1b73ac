"""Predict countries from coordinates by a weighted vote of nearby labelled events.

Votes are aggregated at grid resolutions from a quarter degree up to the whole globe. Finer grids
get more weight, and coarser grids act as a fallback where training data is sparse.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, isnotnull, lit, sqrt

from tremorlake.defaults import LAST_YEAR
from tremorlake.functions.geo import has_valid_position, grid_cell_indices
from tremorlake.functions.text import country_of
from tremorlake.functions.times import year_start
from tremorlake.operators.grouping import greatest_per_key
from tremorlake.operators.joins import broadcast_if_small
from tremorlake.registry import job
from tremorlake.sources.inputs import read_raw_quakes

_CELLS_PER_DEGREE = 4
# Side length of a square at each grid resolution, in cells. The largest covers the globe.
_SQUARE_SIZES = [1, 4, 16, 64, 2048]
_CELL_KEY = ["row", "column"]
_SQUARE_KEY = ["side", "square_row", "square_column"]


def predict_countries(raw: DataFrame, score_from: int = LAST_YEAR) -> DataFrame:
    """Return `predicted_country` for rows from year `score_from` on or with a null place."""
    row, column = grid_cell_indices(_CELLS_PER_DEGREE)
    gridded_df = raw.filter(isnotnull("time") & has_valid_position()).withColumns(
        {
            "country": country_of(col("place")),
            "row": row + 90 * _CELLS_PER_DEGREE,
            "column": column + 180 * _CELLS_PER_DEGREE,
        }
    )
    is_training = (col("time") < year_start(score_from)) & isnotnull("place")
    scoring_df = gridded_df.filter(~is_training)

    votes = (
        _explode_to_squares(
            gridded_df.filter(is_training).groupBy(*_CELL_KEY, "country").count()
        )
        .groupBy(*_SQUARE_KEY, "country")
        .agg(F.sum("count").alias("votes"))
    )
    top_countries = greatest_per_key(votes, _SQUARE_KEY, ["votes"])
    # Weight grows with vote count so that one misspelt place cannot outweigh the wider region.
    weight = col("votes") / (col("votes") + 2) / sqrt("side")
    candidates = (
        _explode_to_squares(scoring_df.select(*_CELL_KEY).distinct())
        .join(top_countries, _SQUARE_KEY)
        .groupBy(*_CELL_KEY, col("country").alias("predicted_country"))
        .agg(F.round(F.sum(weight), 9).alias("say"))
    )
    predictions = greatest_per_key(candidates, _CELL_KEY, ["say"]).drop("say")
    return scoring_df.join(broadcast_if_small(predictions), _CELL_KEY, "left").select(
        "id", "time", "country", "predicted_country"
    )


def _explode_to_squares(cells: DataFrame) -> DataFrame:
    """Explode each cell into one row per grid resolution, keyed by its enclosing square."""
    return cells.withColumn("side", explode(lit(_SQUARE_SIZES))).withColumns(
        {f"square_{name}": floor(col(name) / col("side")) for name in _CELL_KEY}
    )


@job
def infer_missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the country for events without place text, and for the latest events as validation."""
    return predict_countries(read_raw_quakes(spark, data_dir))
