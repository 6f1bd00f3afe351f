"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory containing
the ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns,
including extra ones. IDs and texts may be null or duplicated, and all stages accept empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.decontamination import drop_leaks
from tillstar.llm.packing import pack_documents
from tillstar.llm.pii import mask_pii
from tillstar.llm.queries import held_out_toxicity_model
from tillstar.llm.simhash import drop_near_duplicates
from tillstar.llm.toxicity import drop_toxic
from tillstar.scratch import materialize
from tillstar.sources import open_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``labels``. Null text is scored as empty."""
    return drop_toxic(
        docs, held_out_toxicity_model(docs, open_tables(spark, sf_dir)["labels"])
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping each group's lowest ID. Texts without words share a group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with null or empty text are retained."""
    return drop_leaks(docs, open_tables(spark, sf_dir)["benchmark"])


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. No rows are dropped."""
    return mask_pii(docs, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and position in a training sequence."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = open_tables(spark, sf_dir)["documents"]
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
