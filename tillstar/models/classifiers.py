"""Training, persistence and scoring helpers for binary classifiers."""

import uuid

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.measures import WEIGHT_COLUMN
from tillstar.operators.reshape import create_literal_df, union_all
from tillstar.scratch import materialize
from tillstar.warehouse import Warehouse

FEATURES_COLUMN = "features"
LABEL_COLUMN = "label"


def fit_classifier(examples_df: DataFrame, encoder: Transformer) -> PipelineModel:
    """Fit a logistic regression on weighted examples with a boolean ``label``.

    Identical examples are aggregated first, so each solver iteration scans only distinct examples.
    A pseudo-count of 0.5 per class keeps the fit well defined on any input, including an empty one.
    """
    input_cols = encoder.getInputCols()
    aggregated_df = examples_df.groupBy(
        *input_cols, F.col(LABEL_COLUMN).cast("double").alias(LABEL_COLUMN)
    ).agg(F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN))
    prior_df = create_literal_df(
        examples_df.sparkSession,
        [(0.0, 0.5), (1.0, 0.5)],
        f"{LABEL_COLUMN} double, {WEIGHT_COLUMN} double",
    )
    classifier = LogisticRegression(weightCol=WEIGHT_COLUMN, regParam=0.005, tol=1e-3)
    training_df = materialize(
        union_all([aggregated_df, prior_df]).fillna(0, input_cols)
    )
    return Pipeline(stages=[encoder, classifier]).fit(training_df)


def with_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a ``probability`` column with the predicted probability of the positive class."""
    scored_df = model.transform(df)
    return scored_df.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> None:
    """Save a model to the warehouse, replacing the previous version only after a complete write."""
    model_dir = f"_models/{name}/{uuid.uuid4().hex}"
    with warehouse.transaction() as txn:
        model.save(f"{warehouse.location}/{model_dir}")
        txn.marks[f"model:{name}"] = model_dir


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    model_dir = warehouse.mark(f"model:{name}")
    if model_dir is None:
        raise KeyError(f"{warehouse.location} holds no model {name}")
    return PipelineModel.load(f"{warehouse.location}/{model_dir}")
