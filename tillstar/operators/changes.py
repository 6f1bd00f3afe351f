"""Change data capture (CDC) logs: rows with an increasing ``change_id``, an ``op`` and new values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup
from tillstar.schema import DELETE


def get_latest_changes(changes_df: DataFrame, *keys: str) -> DataFrame:
    """Return the change with the highest ``change_id`` per key, dropping duplicate deliveries.

    Spark applies the rank filter in each task before the shuffle, so hot keys do not cause skew.
    """
    latest_window = Window.partitionBy(*keys).orderBy(F.desc("change_id"))
    return (
        changes_df.withColumn("_age", F.row_number().over(latest_window))
        .filter("_age = 1")
        .drop("_age")
    )


def filter_newer_changes(
    latest_df: DataFrame, applied_df: DataFrame, key: str
) -> DataFrame:
    """Keep changes newer than their key's applied change. ``key`` must be unique in both inputs."""
    applied_ids_df = applied_df.select(key, F.col("change_id").alias("_applied"))
    return (
        latest_df.join(applied_ids_df, key, "left")
        .filter("_applied IS NULL OR change_id > _applied")
        .select(*latest_df.columns)
    )


def filter_upserts(changes_df: DataFrame) -> DataFrame:
    """Return all changes except deletes."""
    return changes_df.filter(F.col("op") != DELETE)


def apply_changes(target_df: DataFrame, latest_df: DataFrame, key: str) -> DataFrame:
    """Delete all rows of each changed key in ``target_df``, or replace them with the upserted row."""
    unchanged_df = lookup(target_df, latest_df.select(key), key, "left_anti")
    return unchanged_df.unionByName(filter_upserts(latest_df).to(target_df.schema))
