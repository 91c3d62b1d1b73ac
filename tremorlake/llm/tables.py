"""Corpus table readers. Each table is a Parquet file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tremorlake.sources.inputs import input_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` with its stored schema, which may include columns not in `SCHEMAS`."""
    return spark.read.parquet(input_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if needed for CPU-intensive text processing."""
    return spread(read_table(spark, data_dir, "documents"))


def spread(df: DataFrame) -> DataFrame:
    """Repartition `df` to the default parallelism if it would use at most half of the cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df
