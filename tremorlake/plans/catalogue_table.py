"""Load and read the cleaned 'earthquake' table used by analytical queries and the dashboard."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tremorlake.cleaning.clean import CONSTANT_FILLS, clean
from tremorlake.cleaning.profile import (
    CHECKED_COLUMNS,
    count_missing_values,
    null_counts,
    require_no_nulls,
)
from tremorlake.registry import job
from tremorlake.schema import CLEAN_COLUMNS
from tremorlake.sources.inputs import read_raw_quakes
from tremorlake.sources.store import Store

log = logging.getLogger(__name__)

CATALOGUE_TABLE = "earthquake"
PREVIEW_ROWS = 10


def load_catalogue(store: Store, raw_df: DataFrame) -> DataFrame:
    """Clean the raw rows and overwrite the catalogue table with the result."""
    return replace_catalogue(store, clean(raw_df))


def replace_catalogue(store: Store, cleaned_df: DataFrame) -> DataFrame:
    """Overwrite the table with `cleaned_df`, partitioned by year, and return the stored table.

    The existing table is kept if the write fails or post-write validation finds nulls in an
    imputed column.
    """
    # Without rebalancing, late-arriving rows would produce a small file per task per year.
    rebalanced_df = cleaned_df.hint("rebalance", "year")
    try:
        store.replace_table(
            CATALOGUE_TABLE,
            rebalanced_df,
            partition_by=["year"],
            check=_validate_stored_catalogue,
        )
    except Exception as error:
        log.error("Loading table '%s' failed: %s", CATALOGUE_TABLE, error)
        raise
    return read_catalogue_table(store)


def _validate_stored_catalogue(stored: DataFrame) -> None:
    counts = stored.agg(
        count("*").alias("rows"), *null_counts(["rms", *CONSTANT_FILLS])
    ).first()
    # If every RMS residual is null, there is no median to impute with.
    imputed_cols = (
        [*CONSTANT_FILLS, "rms"] if counts.rms < counts.rows else CONSTANT_FILLS
    )
    require_no_nulls(counts.asDict(), imputed_cols)
    log.info("Loaded %d rows into table '%s'", counts.rows, CATALOGUE_TABLE)


def read_catalogue_table(store: Store) -> DataFrame:
    """Read the catalogue table by name."""
    return store.table(CATALOGUE_TABLE).selectExpr(*CLEAN_COLUMNS)


def ensure_catalogue(store: Store, data_dir: str) -> DataFrame:
    """Return the catalogue table, loading it from the raw data first if it does not exist."""
    if store.has_table(CATALOGUE_TABLE):
        return read_catalogue_table(store)
    return load_catalogue(store, read_raw_quakes(store.spark, data_dir))


def run_sql(store: Store, statement: str) -> DataFrame:
    """Run a Spark SQL statement in the store's database, which must contain the cleaned table."""
    store.table(CATALOGUE_TABLE)
    with store.selected():
        return store.spark.sql(statement)


def list_tables(store: Store) -> list[str]:
    """List the non-temporary tables in the store's database."""
    with store.selected():
        return [
            table.name
            for table in store.spark.catalog.listTables()
            if not table.isTemporary
        ]


@job
def load_catalogue_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw catalogue and overwrite the 'earthquake' table."""
    return load_catalogue(
        Store.open(spark, output_dir), read_raw_quakes(spark, data_dir)
    )


@job
def catalogue_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the cleaned table's row and column counts, and log databases, tables and a preview.

    The table is reloaded first so that the counts reflect the current raw catalogue.
    """
    store = Store.open(spark, output_dir)
    catalogue = load_catalogue(store, read_raw_quakes(spark, data_dir))
    log.info("Databases: %s", [row[0] for row in spark.sql("SHOW DATABASES").collect()])
    log.info("Tables in %s: %s", store.database, list_tables(store))
    for row in catalogue.take(PREVIEW_ROWS):
        log.info("Preview: %s", row.asDict())
    return catalogue.agg(
        lit(CATALOGUE_TABLE).alias("table_name"),
        count("*").alias("row_count"),
        lit(len(catalogue.columns)).alias("column_count"),
    )


@job
def gap_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the missing values in the cleaned catalogue's eight measurement columns.

    Uses the stored table, loading it first if it does not exist.
    """
    catalogue = ensure_catalogue(Store.open(spark, output_dir), data_dir)
    return count_missing_values(catalogue.select(*CHECKED_COLUMNS))
