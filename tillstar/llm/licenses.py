"""Detect license text in documents by diagonal voting, using only DataFrame operations.

Each word n-gram shared by a document and a template votes for a diagonal: its document position
minus its template position. All votes from an exact copy fall on the same diagonal, and each
insertion or deletion shifts the subsequent votes to a nearby one.
"""

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.documents import document_key, text_or_empty
from tillstar.llm.expressions import ascii_lower, case_when
from tillstar.llm.license_templates import TEMPLATES, Template
from tillstar.operators.joins import lookup
from tillstar.operators.reshape import create_literal_df
from tillstar.scratch import materialize

# A word is a sequence of ASCII letters, ASCII digits or non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_MAX_BROADCAST_GRAMS = 1_000_000


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = 3,
    max_gap: int = 8,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and all ``matches`` of ``templates`` in its text.

    Each match has zero-based ``first_word`` and ``last_word`` positions, the ``template`` index and
    ``label``, and a ``score``: the number of words matched in order, divided by the length of the
    template or passage, whichever is longer. A single edit may insert or delete up to ``max_gap``
    words. Matches may overlap and are sorted by position. Null and empty texts have no words or
    matches, duplicate rows are preserved, and empty input gives an empty result.
    """
    template_ngrams = [_template_ngrams(template, ngram_size) for template in templates]
    index = _build_template_index(docs.sparkSession, templates, template_ngrams)
    ngram_sizes = sorted({len(ngrams[0]) for ngrams in template_ngrams})
    passages = _merge_nearby_diagonals(
        _collect_diagonal_votes(docs, index, ngram_sizes), max_gap
    )
    match = F.struct(
        "first_word",
        "last_word",
        F.expr("template.number AS template"),
        "template.label",
        "score",
    )
    doc_matches = (
        _verify_passages(passages)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(match)).alias("all"))
    )
    word_counts = docs.select(
        document_key(),
        F.size(_extract_words(text_or_empty())).cast("long").alias("n_words"),
    )
    matches = F.coalesce("all", F.array()).alias("matches")
    return lookup(word_counts, materialize(doc_matches), "key").select(
        "key.doc_id", "n_words", matches
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _tokenize_template(text: str) -> list[str]:
    return re.findall(
        _WORD_PATTERN, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def _template_ngrams(template: Template, size: int) -> list[list[str]]:
    """Return the template's word n-grams. A template shorter than ``size`` is a single n-gram."""
    words = _tokenize_template(template.text)
    if not words:
        raise ValueError(f"a template for {template.label} has no words")
    return [
        words[start : start + size] for start in range(max(len(words) - size, 0) + 1)
    ]


def _find_required_positions(template: Template) -> list[int]:
    words = _tokenize_template(template.text)
    required_words = _tokenize_template(template.required)
    for start in range(len(words)):
        if words[start : start + len(required_words)] == required_words:
            return list(range(start, start + len(required_words)))
    raise ValueError(f"a template for {template.label} lacks its own required words")


def _build_template_index(
    spark: SparkSession, templates: Sequence[Template], template_ngrams: list
) -> DataFrame:
    """Build one row per ``template`` and ``gram``, with its position (``place``) and ``hash``."""
    if not 0 < sum(map(len, template_ngrams)) <= _MAX_BROADCAST_GRAMS:
        raise ValueError(
            f"one scan takes from 1 to {_MAX_BROADCAST_GRAMS} words of templates"
        )
    rows = []
    for template_id, (template, ngrams) in enumerate(zip(templates, template_ngrams)):
        size = len(ngrams[0])
        required = _find_required_positions(template)
        metadata = (
            template_id,
            template.label,
            size,
            len(ngrams) + size - 1,
            template.min_score,
            required,
        )
        rows += [(metadata, position, ngram) for position, ngram in enumerate(ngrams)]
    fields = "number int, label string, k int, length int, min_score double, required array<int>"
    index = create_literal_df(
        spark, rows, f"template struct<{fields}>, place int, gram array<string>"
    )
    return index.withColumn("hash", F.xxhash64("gram"))


def _collect_diagonal_votes(
    docs: DataFrame, index: DataFrame, ngram_sizes: Sequence[int]
) -> DataFrame:
    """Collect matching n-gram positions as ``votes`` per document, template and ``diagonal``."""
    word_cols = [
        F.get("words", F.col("position") + offset) for offset in range(max(ngram_sizes))
    ]
    hashes = {size: F.xxhash64(*word_cols[:size]) for size in ngram_sizes}
    return (
        docs.select(
            document_key(), _extract_words(ascii_lower(text_or_empty())).alias("words")
        )
        .withColumn("k", F.explode_outer(F.lit(ngram_sizes)))
        .withColumn(
            "position",
            F.expr("explode_outer(sequence(0, greatest(size(words) - k, 0)))"),
        )
        .withColumn("hash", case_when(F.col("k"), hashes, 0))
        .join(F.broadcast(index), "hash")
        .filter("slice(words, position + 1, k) = gram")
        .groupBy("key", "template", F.expr("position - place AS diagonal"))
        .agg(F.collect_set(F.struct("position", "place")).alias("votes"))
    )


def _merge_nearby_diagonals(diagonals: DataFrame, max_gap: int) -> DataFrame:
    """Merge the ``votes`` of nearby diagonals into candidate passages.

    A passage is kept only if one of its diagonals covers all the required words. A diagonal that
    matches the entire template forms its own passage.
    """
    has_required = """forall(template.required, wanted ->
        exists(votes, vote -> vote.place <= wanted AND wanted < vote.place + template.k))"""
    window = Window.partitionBy("key", "template", "whole").orderBy("diagonal")
    within_gap = F.col("diagonal") - F.lag("diagonal").over(window) <= max_gap
    return (
        diagonals.withColumn(
            "whole", F.expr("size(votes) + template.k - 1 = template.length")
        )
        .filter("whole OR template.min_score < 1")
        .withColumn("begins", F.when(within_gap & ~F.col("whole"), 0).otherwise(1))
        .withColumn("passage", F.sum("begins").over(window))
        .withColumn("anchored", F.expr(has_required))
        .groupBy("key", "template", "whole", "passage")
        .agg(
            F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"),
            F.bool_or("anchored").alias("anchored"),
        )
        .filter("anchored")
    )


def _verify_passages(passages: DataFrame) -> DataFrame:
    """Score passages by in-order word matches and keep those that reach ``template.min_score``."""
    chain = """aggregate(
        votes,
        struct(votes[0].position AS position, votes[0].place AS place, template.k AS agreeing),
        (last, vote) -> IF(
            vote.position > last.position AND vote.place > last.place,
            struct(
                vote.position AS position,
                vote.place AS place,
                last.agreeing
                    + least(template.k, vote.position - last.position, vote.place - last.place)
                    AS agreeing),
            last))"""
    max_length = "greatest(template.length, last_word - first_word + 1)"
    return (
        passages.selectExpr("*", f"{chain} AS chain", "votes[0].position AS first_word")
        .withColumn("last_word", F.expr("chain.position + template.k - 1"))
        .withColumn("score", F.expr(f"chain.agreeing / {max_length}"))
        .filter("score >= template.min_score")
    )
