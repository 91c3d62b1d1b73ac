"""Checkpointing, staging and caching of intermediate results that tolerate executor loss.

Results with truncated lineage are written to the shared directory set in `spark.checkpoint.dir`.
Cached results keep their lineage, so Spark can recompute them.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any, Self

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only a local session may leave it unconfigured."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _get_temp_dir(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _get_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="tremorlake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/tremorlake/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to truncate their lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def measured(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Checkpoint `rows` and return them with each aggregate's value, computed in the same pass."""
    return _save_with_metrics(checkpointed, rows, aggregates)


def _save_with_metrics(
    save: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    aggregates: Sequence[Column],
) -> tuple[DataFrame, *tuple[Any, ...]]:
    names = [f"value_{index}" for index in range(len(aggregates))]
    observation = Observation()
    metric_cols = (aggregate.alias(name) for aggregate, name in zip(aggregates, names))
    saved = save(rows.observe(observation, *metric_cols))
    metrics = observation.get
    return saved, *(metrics[name] for name in names)


def counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `rows` and return them with the row count."""
    return measured(rows, count("*"))


def staged(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back, for use in later iterations of a loop.

    A checkpoint would retain Spark's size estimate. Every join multiplies that estimate, until
    computing it alone takes minutes. A Parquet table reports its actual size.
    """
    return Workspace(rows.sparkSession).staged(rows)


def stage_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Stage `rows` and return them with the row count."""
    return Workspace(rows.sparkSession).measured(rows, count("*"))


class Workspace:
    """A unique staging directory, deleted on exit when used as a context manager.

    Any DataFrame needed after the `with` block must first be staged or checkpointed elsewhere.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, "stage")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete all tables staged in this workspace."""
        file_system, hadoop_path = resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(hadoop_path, True)

    def staged(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to Parquet and read them back."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        rows.write.parquet(path, compression="zstd")
        return self._spark.read.schema(rows.schema).parquet(path)

    def measured(
        self, rows: DataFrame, *aggregates: Column
    ) -> tuple[DataFrame, *tuple[Any, ...]]:
        """Stage `rows` and return them with each aggregate's value, computed in the same pass."""
        return _save_with_metrics(self.staged, rows, aggregates)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within a block that reads them repeatedly or a few columns at a time."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
