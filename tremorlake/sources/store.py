"""Storage for job outputs: a root directory and a database for the named tables in it."""

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tremorlake.scratch import resolve_hadoop_path, new_scratch_path


class MissingTableError(LookupError):
    """Raised when a table is requested before it has been loaded."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists on its Hadoop-compatible file system."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match the glob `pattern`."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    file_system, hadoop_path = resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimiser recognises as empty."""
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class Store:
    """A root directory of output datasets, each in a subdirectory named after it."""

    spark: SparkSession
    folder: str

    @classmethod
    def open(cls, spark: SparkSession, folder: str | None = None) -> "Store":
        """Open the store in `folder`. Defaults to a new scratch path to avoid overwriting tables."""
        file_system, hadoop_path = resolve_hadoop_path(
            spark, str(folder or new_scratch_path(spark, "store"))
        )
        return cls(spark, file_system.makeQualified(hadoop_path).toString())

    @property
    def database(self) -> str:
        """The store's database name, derived from its path so that stores do not collide."""
        return f"seismic_{hashlib.sha256(self.folder.encode()).hexdigest()[:12]}"

    def path(self, name: str) -> str:
        """Return the path of the dataset `name`."""
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        """Return whether `name` has a `_SUCCESS` marker. Partial writes do not count."""
        return path_exists(self.spark, self.path(f"{name}/_SUCCESS"))

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite `name` with `df` as Parquet, and return a DataFrame over the written files."""
        _create_overwrite_writer(df, partition_by).parquet(self.path(name))
        return self.load(name, df.schema)

    def save_counted(self, name: str, df: DataFrame) -> int:
        """Overwrite `name` with `df` as Parquet, and return the number of rows written."""
        observation = Observation()
        _create_overwrite_writer(
            df.observe(observation, count("*").alias("rows"))
        ).parquet(self.path(name))
        return observation.get["rows"]

    def save_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions of `name` present in `df` (dynamic partition overwrite)."""
        writer = _create_overwrite_writer(df, partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path(name))

    def load(self, name: str, schema: StructType) -> DataFrame:
        """Read the dataset `name`, or return an empty DataFrame if it does not exist."""
        if not path_exists(self.spark, self.path(name)):
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .selectExpr(*schema.names)
        )

    def replace_table(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Replace the table `name` with `df`, leaving it unchanged if the write or `check` fails.

        A table alternates between two directories. Each load overwrites the inactive one, and
        `check` validates the data written there. Only then does an empty marker file commit it.
        """
        load_id = self._loads(name) + 1
        staged_df = self.save(self._side(name, load_id), df, partition_by)
        if check:
            check(staged_df)
        file_system, marker_path = resolve_hadoop_path(
            self.spark, self.path(f"{name}/_load-{load_id:010d}")
        )
        file_system.create(marker_path, False).close()
        self._register(name, load_id, df.schema)

    def has_table(self, name: str) -> bool:
        """Return whether the table `name` has at least one committed load."""
        return self._loads(name) > 0

    def table(self, name: str) -> DataFrame:
        """Return the latest committed load of the table `name`, whichever session wrote it."""
        if not (load_id := self._loads(name)):
            raise MissingTableError(
                f"{self.folder} holds no table '{name}'. Load it first."
            )
        catalog = self.spark.catalog
        full_name = f"{self.database}.{name}"
        description = (
            catalog.tableExists(full_name) and catalog.getTable(full_name).description
        )
        if description != f"load {load_id}":
            self._register(name, load_id)
        return self.spark.table(full_name)

    @contextmanager
    def selected(self) -> Iterator[None]:
        """Temporarily set the store's database as the session's current database."""
        catalog = self.spark.catalog
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(self.database)
        try:
            yield
        finally:
            catalog.setCurrentDatabase(previous_database)

    def _loads(self, name: str) -> int:
        markers = glob_paths(self.spark, self.path(name), "_load-*")
        return int(markers[-1].rpartition("-")[2]) if markers else 0

    @staticmethod
    def _side(name: str, load_id: int) -> str:
        return f"{name}/side-{load_id % 2}"

    def _register(
        self, name: str, load_id: int, schema: StructType | None = None
    ) -> None:
        """Register an external table over the files of `load_id`. Dropping it deletes no files."""
        catalog = self.spark.catalog
        full_name = f"{self.database}.{name}"
        table_path = self.path(self._side(name, load_id))
        self._create_database()
        self.spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": full_name})
        is_partitioned = bool(glob_paths(self.spark, table_path, "*=*"))
        # Spark only discovers partitions during schema inference.
        explicit_schema = None if is_partitioned else schema
        catalog.createTable(
            full_name,
            table_path,
            "parquet",
            explicit_schema,
            description=f"load {load_id}",
        )
        if is_partitioned:
            catalog.recoverPartitions(full_name)

    def _create_database(self) -> None:
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
            {"name": self.database, "folder": self.path("_database")},
        )


def _create_overwrite_writer(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    # Both options are Spark's defaults, but clusters often override them and `Store` needs them.
    writer = (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )
    return writer.partitionBy(*partition_by) if partition_by else writer
