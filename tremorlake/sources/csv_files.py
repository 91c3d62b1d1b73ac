"""CSV readers and writers that round-trip values. Empty fields are read as null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tremorlake.functions.parsing import parse_as
from tremorlake.schema import RAW_TYPES

# Use a header row and escape quotes by doubling them, as spreadsheets and pandas expect.
_CSV_OPTIONS = {"header": True, "escape": '"'}

# Place names can contain line breaks, which makes files non-splittable, so cap their size.
_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as a directory of CSV files, overwriting existing output."""
    df.write.options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=_ROWS_PER_FILE,
    ).csv(path, mode="overwrite")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv`. A header that does not match `schema` is an error."""
    # Set lineSep explicitly, as auto-detection would also alter line endings inside values.
    options = _CSV_OPTIONS | {
        "multiLine": True,
        "lineSep": "\n",
        "enforceSchema": False,
    }
    return spark.read.schema(schema).options(**options).csv(path)


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw columns, by name, from a catalogue exported by another tool.

    Column order, case and extra columns are ignored. All files must have the same header.
    """
    raw_df = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False
    ).csv(path)
    return raw_df.toDF(*map(str.lower, raw_df.columns)).select(
        *(
            parse_as(col(name), data_type).alias(name)
            for name, data_type in RAW_TYPES.items()
        )
    )
