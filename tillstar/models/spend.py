"""Linear regression model of spend per transaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.regression import fit_least_squares
from tillstar.operators.reshape import create_literal_df
from tillstar.plans.shop import get_spend_rows
from tillstar.schema import DISCOUNTED, RETURNING_CUSTOMER
from tillstar.sources import Source, open_tables

_COUNT_COLUMNS = ("quantity", "views_before_purchase")
_CONTROL_VARIABLES = ("product_price", *_COUNT_COLUMNS)


def spend_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Regress spend on discount use and returning status, controlling for price, quantity and views.

    Returns one row per term of a least-squares fit over purchases with non-null spend and control
    variables. The coefficients are null if the design matrix is rank deficient.
    """
    indicators = {
        "discounted": F.col("discount_used").eqNullSafe(DISCOUNTED).cast("int"),
        "returning": F.col("customer_status")
        .eqNullSafe(RETURNING_CUSTOMER)
        .cast("int"),
    }
    training_df = (
        get_spend_rows(
            open_tables(spark, source),
            ["discount_used", "customer_status", *_CONTROL_VARIABLES],
        )
        .filter(" AND ".join(f"{name} IS NOT NULL" for name in _CONTROL_VARIABLES))
        .withColumns(indicators)
    )
    fit = fit_least_squares(
        training_df,
        "spend_per_txn",
        [*indicators, *_CONTROL_VARIABLES],
        few_valued=[*indicators, *_COUNT_COLUMNS],
    )
    return create_literal_df(
        spark,
        [(term, value, fit.rows_used) for term, value in fit.coefficients.items()],
        "term string, coefficient double, rows_used bigint",
    )
