"""Spark session setup for the CLI and tests.

The library itself works with any session: no result depends on the session's time zone.
"""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from operator import call
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_JOBS = 8

_SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With isolation, every stream gets its own class loader and recompiles all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if `local_cores` is set, else on spark-submit's master."""
    config = dict(_SPARK_CONFIG)
    if local_cores:
        config["spark.master"] = f"local[{local_cores}]"
        config["spark.sql.shuffle.partitions"] = str(local_cores)
    config.update(settings or {})
    return SparkSession.builder.appName("tremorlake").config(map=config).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that short stages do not leave executors idle.

    Returns their results in order, or raises the exception of the first failed step.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        return list(
            pool.map(call, [inheritable_thread_target(spark)(step) for step in steps])
        )
