"""Document keys and key-based filters that handle null or duplicate ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup, measured


def document_key() -> Column:
    """Return a null-safe composite ``key`` of ``doc_id`` and the hash of ``text``."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose document key is not in ``keys``."""
    return _filter_by_keys(docs, keys, "left_anti").select("row.*")


def select_distinct_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose document key is in ``keys``, deduplicated by key."""
    return (
        _filter_by_keys(docs, keys, "left_semi").dropDuplicates(["key"]).select("row.*")
    )


def _filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    # Nest the caller's columns in a struct to avoid name collisions with the join columns.
    keyed_docs = docs.select(document_key(), F.struct("*").alias("row"))
    return lookup(keyed_docs, measured(keys.select("key")), "key", how)
