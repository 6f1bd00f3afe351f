"""Scratch space on shared storage, where intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillstar.files import HadoopFileSystem
from tillstar.session import is_local, map_concurrently

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or spark_context.getCheckpointDir()
    )
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="tillstar-"))
        folder = spark_context.getCheckpointDir()
    return folder.rstrip("/")


def generate_output_path(spark: SparkSession) -> str:
    """Generate a unique path in the shared folder for a job with no explicit output location."""
    return f"{get_shared_folder(spark)}/tillstar-output/{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder on shared storage and return its path.

    It is deleted when the enclosing ``scratch_scope`` exits, or otherwise at application shutdown.
    """
    folder = HadoopFileSystem(spark).temporary_folder(
        f"{get_shared_folder(spark)}/tillstar-scratch"
    )
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder.path


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table in the shared folder and read it back.

    This truncates lineage like a checkpoint, but also allows column pruning and gives later joins
    accurate size statistics for broadcast decisions. See ``create_scratch_folder`` for the table's
    lifetime.
    """
    spark = spark or rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_buckets(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize ``rows`` bucketed by ``key``, so that joins on that key avoid a shuffle.

    Bucketing requires a catalog table. The table is dropped immediately, but its files remain.
    """
    spark = rows.sparkSession
    table_name = f"tillstar_scratch_{uuid.uuid4().hex}"
    writer = rows.write.options(
        path=f"{create_scratch_folder(spark)}/rows", compression="zstd"
    )
    try:
        writer.bucketBy(num_buckets, key).saveAsTable(table_name, format="parquet")
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return map_concurrently(dfs[0].sparkSession, materialize, dfs)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete temporary tables created in the block on exit. Consume results inside the block."""
    with ExitStack() as scope, scratch_until(scope):
        yield


@contextmanager
def scratch_until(owner: ExitStack) -> Iterator[None]:
    """Retain temporary tables created in the block until ``owner`` is closed."""
    token = _scope.set(owner)
    try:
        yield
    finally:
        _scope.reset(token)
