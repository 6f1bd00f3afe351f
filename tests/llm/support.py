"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.reshape import create_literal_df

# Intermediate column names used internally by the operators.
CONFLICTING_COLUMNS = """
    key row _lane words hash start position score spans fingerprint copies toxic fold length ids
    sequence_id offset kind value path matches k lists shard features
""".split() + ["odd.name"]

EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "Ä\u00a0b \U0001f600 İ\x00x \u212a"]
EDGE_CASE_TEXTS += ["a  b\r\nc\x0bd\x1cd\x0c e "]


def prose(seed: int, words: int) -> str:
    """Generate deterministic sentences of synthetic words with a skewed frequency distribution."""
    rng = Random(seed)
    syllables = "ka lo mi nu re sa ti vo ze pa".split()

    def generate_word() -> str:
        return "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3, 4])))

    return " ".join(
        generate_word() + ("." if rng.random() < 0.1 else "") for _ in range(words)
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns to expose name collisions."""
    return add_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, text string")
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.coalesce(2).select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    )
