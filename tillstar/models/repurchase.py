"""Customer repurchase prediction."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import WEIGHT_COLUMN
from tillstar.models.classifiers import (
    FEATURES_COLUMN,
    LABEL_COLUMN,
    fit_classifier,
    load_model,
    save_model,
    with_probability,
)
from tillstar.plans.history import aggregate_by_customer_day
from tillstar.scratch import materialize
from tillstar.sources import Source, open_tables
from tillstar.warehouse import open_warehouse

REPURCHASE_MODEL = "repurchase"

# Aggregates over a customer's purchase days; ``age`` is the number of days before the snapshot date.
_FEATURE_EXPRESSIONS = {
    "frequency": "count(age)",
    "recency": "min(age)",
    "tenure": "max(age)",
    "days_last_half_year": "count_if(age <= 183)",
    "days_last_year": "count_if(age <= 365)",
    "gaps_overdue": "min(age) * count(age) / max(age)",
}


def repurchase_model(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    cutoff: date = date(2024, 7, 1),
    horizon_months: int = 6,
) -> DataFrame:
    """Return each customer's repurchase probability and outcome for the horizon after ``cutoff``.

    The model is trained on the two periods of ``horizon_months`` before the cutoff, whose labels were
    known by then. Later purchases are used only to populate ``bought_again``. The model is saved to
    the warehouse and reloaded for scoring.
    """
    customer_days_df = aggregate_by_customer_day(open_tables(spark, source))
    snapshots_df = materialize(
        _build_features_and_labels(customer_days_df, cutoff, horizon_months)
    )
    training_df = snapshots_df.filter("periods_back > 0").withColumns(
        {LABEL_COLUMN: F.col("bought_again"), WEIGHT_COLUMN: F.lit(1)}
    )
    encoder = VectorAssembler(
        inputCols=list(_FEATURE_EXPRESSIONS), outputCol=FEATURES_COLUMN
    )
    warehouse = open_warehouse(spark, location)
    save_model(warehouse, REPURCHASE_MODEL, fit_classifier(training_df, encoder))

    model = load_model(warehouse, REPURCHASE_MODEL)
    scored_df = with_probability(model, snapshots_df.filter("periods_back = 0"))
    return scored_df.select("customer_id", "past_days", "bought_again", "probability")


def _build_features_and_labels(
    customer_days_df: DataFrame, cutoff: date, horizon_months: int
) -> DataFrame:
    """Build customer features and labels as of the cutoff and of one and two periods before it."""
    snapshot_date = F.add_months(F.lit(cutoff), F.col("periods_back") * -horizon_months)
    in_horizon_expr = (
        f"day >= viewpoint AND day < add_months(viewpoint, {horizon_months})"
    )
    return (
        customer_days_df.withColumn("periods_back", F.expr("explode(array(0, 1, 2))"))
        .withColumn("viewpoint", snapshot_date)
        .withColumn(
            "age", F.expr("IF(day < viewpoint, datediff(viewpoint, day), NULL)")
        )
        .groupBy("customer_id", "periods_back")
        .agg(
            F.count("age").alias("past_days"),
            F.expr(f"any({in_horizon_expr}) AS bought_again"),
            *[
                F.expr(f"round(ln(1 + {sql}), 1) AS {name}")
                for name, sql in _FEATURE_EXPRESSIONS.items()
            ],
        )
        .filter("past_days > 0")
    )
