"""Default Spark configuration and helpers for working with an externally configured session."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Sketches for a few thousand groups fit in task memory, which avoids sort-based aggregation.
SKETCH_DEFAULTS = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **SKETCH_DEFAULTS,
}

_MAX_CONCURRENT_JOBS = 8


def build_session(app_name: str = "tillstar") -> SparkSession:
    """Build the CLI session. Master, resources and shared directory come from spark-submit."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    for key, value in _filter_unset_settings(spark, SQL_DEFAULTS).items():
        spark.conf.set(key, value)
    return spark


def _filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    applied_settings = _filter_unset_settings(spark, settings)
    for key, value in applied_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in applied_settings:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
