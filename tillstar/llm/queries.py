"""Queries that run each operator on a full corpus table with its production parameters.

The corpus directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.decontamination import find_leaks
from tillstar.llm.expressions import ascii_lower
from tillstar.llm.extraction import extract_main_text, train_extractor
from tillstar.llm.language_model import score_texts, train_language_model
from tillstar.llm.license_templates import BASE_PHRASES, TEMPLATES
from tillstar.llm.licenses import find_licenses
from tillstar.llm.neighbours import nearest_neighbours
from tillstar.llm.packing import SEQUENCE_LENGTH, pack_pieces
from tillstar.llm.page_examples import generate_example_pages
from tillstar.llm.pii import find_pii
from tillstar.llm.pii_labelers import RULE_BASED_KINDS
from tillstar.llm.secret_examples import generate_example_findings
from tillstar.llm.secret_scan import find_secrets, train_secret_forest
from tillstar.llm.simhash import find_near_duplicates
from tillstar.llm.tokenization import tokenize_documents
from tillstar.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from tillstar.sources import Source, open_tables

NEIGHBOURS = 20
QUERY_ID_MODULUS = 20


def page_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, adverts and comments."""
    pages = open_tables(spark, source)["pages"]
    extracted_df = extract_main_text(
        pages, train_extractor(generate_example_pages(spark))
    )
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def embedding_neighbours(spark: SparkSession, source: Source) -> DataFrame:
    """Find the 20 nearest neighbours, among all embeddings, for each id divisible by 20."""
    vectors = open_tables(spark, source)["embeddings"]
    return nearest_neighbours(
        vectors, vectors.filter(f"vec_id % {QUERY_ID_MODULUS} = 0"), NEIGHBOURS
    )


def benchmark_leaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find documents that contain benchmark items, with one row per document and item."""
    tables = open_tables(spark, source)
    return find_leaks(tables["documents"], tables["benchmark"])


def simhash_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups_df = find_near_duplicates(open_tables(spark, source)["documents"])
    return groups_df.withColumn(
        "fingerprint", F.lpad(ascii_lower(F.hex("fingerprint")), 16, "0")
    )


def pii_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the rule-based spans."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return F.size(
            F.filter(rule_based_spans, lambda span: span["kind"] == kind)
        ).cast("long")

    rule_based_spans = F.filter("spans", lambda span: span["base"])
    return find_pii(open_tables(spark, source)["documents"]).select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in RULE_BASED_KINDS],
        F.sha2(format_spans(rule_based_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def license_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report each document's licence labels, highest match score and base phrase positions."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    base_template_ids = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    base_matches = F.filter(
        "matches", lambda match: match["template"].isin(base_template_ids)
    )
    return find_licenses(open_tables(spark, source)["documents"]).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).cast("long").alias("first_word"),
        F.array_max(base_matches["first_word"]).cast("long").alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def packing_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document piece's sequence and offset, with a checksum of its token ids."""
    pieces = tokenize_documents(
        open_tables(spark, source)["documents"], SEQUENCE_LENGTH
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def secret_findings(spark: SparkSession, source: Source) -> DataFrame:
    """Locate credentials in the documents, using the ``source`` column as the file path."""
    forest = train_secret_forest(generate_example_findings(spark))
    return find_secrets(
        open_tables(spark, source)["documents"], forest, F.col("source")
    )


def toxicity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels for evaluation."""
    tables = open_tables(spark, source)
    model = held_out_toxicity_model(tables["documents"], tables["labels"])
    return score_toxicity(tables["documents"], model).select(
        "doc_id",
        _in_fold(1, 3).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def held_out_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the model used by ``toxicity_scores``, excluding the held-out labels."""
    return train_toxicity_model(docs, labels.filter(~_in_fold(1, 3)))


def language_model_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each document's log probability under a trigram model trained on a 90% split."""
    docs = open_tables(spark, source)["documents"]
    model = train_language_model(docs.filter(~_in_fold(0, 10)))
    return score_texts(docs, model).select(
        "doc_id",
        _in_fold(0, 10).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a row's ``doc_id`` hashes to ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
