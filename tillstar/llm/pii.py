"""Finding and masking personal data by weak supervision, in SQL expressions alone.

Pattern, gazetteer and context labelers vote on candidate spans. Their agreement over the whole
corpus shows how reliable each is, and the resulting soft labels train the span classifier.
"""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.expressions import mask_spans
from tillstar.llm.pii_labelers import (
    PII_KINDS,
    PRIOR_ACCURACY,
    find_candidate_spans,
    is_rule_based_pii,
    span_features,
    labeler_votes,
)
from tillstar.llm.weak_supervision import (
    estimate_accuracies,
    fit_logistic,
    log_odds,
    compute_posterior,
)

# Where a kind's bias starts, so that a span of a kind unseen in training needs a vote in favour.
_PRIOR_BIAS = -0.3


@dataclass(frozen=True)
class PiiModel:
    """The labelers' ``accuracies``, and a logistic classifier over a span's kind and evidence."""

    accuracies: dict[str, float]
    biases: dict[str, float]
    weights: list[float]
    threshold: float = 0.5

    def spans(self, text: Column) -> Column:
        """The personal data in a whole text, ordered by kind as in ``KINDS`` and then by start.

        A span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``score``.
        It is kept if that is above the threshold, or if it is a ``base`` span: a valid email
        address, IP address, card or international phone number. Null and empty texts have none.
        """
        biases = F.map_from_arrays(
            F.lit(list(self.biases)), F.lit(list(self.biases.values()))
        )

        def scored(span: Column) -> Column:
            weighted = (
                value * weight
                for value, weight in zip(_evidence_columns(span), self.weights)
            )
            margin = sum(weighted, biases[span["kind"]])
            place = [span[name].alias(name) for name in ("kind", "start", "end")]
            score = 1 / (1 + F.exp(-margin))
            return F.struct(
                *place, is_rule_based_pii(span).alias("base"), score.alias("score")
            )

        judged = F.transform(find_candidate_spans(text), scored)
        return F.filter(
            judged, lambda span: span["base"] | (span["score"] > self.threshold)
        )


def train_pii_model(docs: DataFrame) -> PiiModel:
    """Learn from the votes on all candidates in ``docs``. Without any, the priors stand.

    Only the count of each pattern of evidence is collected: under ten thousand rows for any corpus.
    """

    def pattern(span: Column) -> Column:
        return F.struct(
            span["kind"].alias("kind"),
            F.array(*_evidence_columns(span)).alias("evidence"),
        )

    patterns = docs.select(
        F.inline(F.transform(find_candidate_spans(F.col("text")), pattern))
    )
    counted = sorted(patterns.groupBy("kind", "evidence").count().collect())
    labelers = len(PRIOR_ACCURACY)
    ballots = Counter()
    for _, evidence, count in counted:
        ballots[tuple(evidence[:labelers])] += count
    accuracies = estimate_accuracies(ballots, list(PRIOR_ACCURACY.values()))

    examples = []
    for kind, evidence, count in counted:
        features = (*(int(kind == name) for name in PII_KINDS), *evidence)
        examples.append(
            (features, compute_posterior(evidence[:labelers], accuracies), count)
        )
    unknown = [0.0] * len(span_features(F.col("span")))
    prior = [*[_PRIOR_BIAS] * len(PII_KINDS), *map(log_odds, accuracies), *unknown]
    weights = fit_logistic(examples, prior)
    return PiiModel(
        dict(zip(PRIOR_ACCURACY, accuracies)),
        dict(zip(PII_KINDS, weights)),
        weights[len(PII_KINDS) :],
    )


def find_pii(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Every row of ``docs`` with its ``spans``, which replaces any column of that name.

    Without a ``model``, one is trained on ``docs``. See ``PiiModel.spans`` for the spans.
    """
    return docs.withColumn(
        "spans", (model or train_pii_model(docs)).spans(F.col("text"))
    )


def mask_pii(
    docs: DataFrame, model: PiiModel | None = None, length_column: str | None = None
) -> DataFrame:
    """Every row of ``docs``, with markers such as ``[EMAIL]`` in place of its personal data.

    Rows without any, those with null and empty texts included, stay exactly as they are. In the
    others the ``length_column``, if ``docs`` has it, is set to the length of the new text.
    """
    text = F.col("text")
    clean = mask_spans(text, (model or train_pii_model(docs)).spans(text))
    if length_column not in docs.columns:
        return docs.withColumn("text", clean)
    rows = docs.select(F.struct("*").alias("row"), clean.alias("text"))
    row = rows["row"]
    new_length = F.length(text).cast(docs.schema[length_column].dataType)
    length = F.when(text != row["text"], new_length).otherwise(row[length_column])
    changed = {"text": text, length_column: length}
    return rows.select(
        [changed.get(name, row[name]).alias(name) for name in docs.columns]
    )


def _evidence_columns(span: Column) -> list[Column]:
    return [*labeler_votes(span), *span_features(span)]
