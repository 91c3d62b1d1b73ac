"""Readers for input tables, each a `<name>.parquet` file or directory in the data directory."""

from pyspark.sql import Column, DataFrame, SparkSession

from tremorlake.schema import INPUT_SCHEMAS
from tremorlake.session import get_shuffle_partitions

# Approximate input size per shuffle partition for each micro-batch when processing a backlog.
BYTES_PER_PARTITION = 256 * 2**20


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table `name`."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema and no transformations."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table of text, repartitioning it if most cores would otherwise be idle.

    Text compresses so well that a single small file can take minutes to parse.
    """
    df = read_input(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream that picks up new files as they are added."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    batch_bytes = BYTES_PER_PARTITION * get_shuffle_partitions(spark)
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(pattern)


def normalise_missing_values(df: DataFrame) -> DataFrame:
    """Replace empty strings and NaN with null. Spark would sort NaN above every number.

    `id` is left unchanged, so that jobs can rely on it never being null.
    """
    string_columns = [
        name for name, dtype in df.dtypes if dtype == "string" and name != "id"
    ]
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.replace("", None, string_columns).replace(
        float("nan"), None, double_columns
    )


def read_raw_quakes(
    spark: SparkSession, data_dir: str, where: Column | None = None
) -> DataFrame:
    """Read the raw catalogue, replacing NaN and empty strings with null.

    Filters on the result cannot be pushed down to the Parquet scan, because its columns are
    computed. `where` applies to the stored values, so it can be. NaN passes a lower bound, however,
    so `where` reduces I/O but does not replace the same filter on the result.
    """
    raw_df = read_input(spark, data_dir, "raw_quakes")
    return normalise_missing_values(raw_df if where is None else raw_df.filter(where))
