"""Spend and conversion KPIs, defined as ratios of additive totals.

Totals can be summed across groups, months and micro-batches, and subtracted when a purchase is
corrected. Ratios are not additive, so every job aggregates totals and divides as the last step.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WEIGHT_COLUMN = "weight"
TOTAL_COLUMNS = ("purchases", "spend_count", "spend_sum", "visits_sum")


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null for a zero or null denominator."""
    return F.try_divide(as_column(numerator).cast("double"), denominator)


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage (double), or null for a zero or null denominator."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def weighted_sum(value: str, weight: str = WEIGHT_COLUMN) -> Column:
    """Return the exact sum of ``value``, counting each row ``weight`` times."""
    return F.expr(f"sum(({value}) * {weight})")


def kpi_totals(weight: str = WEIGHT_COLUMN) -> list[Column]:
    """Return aggregates computing TOTAL_COLUMNS from purchases. Pass ``"1"`` if unweighted."""
    return [
        F.expr(f"coalesce(sum({weight}), 0) AS purchases"),
        F.expr(f"sum(IF(spend_per_txn IS NULL, 0, {weight})) AS spend_count"),
        weighted_sum("spend_per_txn", weight).alias("spend_sum"),
        weighted_sum("visits", weight).alias("visits_sum"),
    ]


def sums(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.expr(f"sum({name}) AS {name}") for name in columns]


def avg_spend() -> Column:
    """Compute the mean stored spend per transaction from TOTAL_COLUMNS, ignoring nulls."""
    return ratio("spend_sum", "spend_count").alias("avg_spend")


def conversion_rate() -> Column:
    """Compute purchases per 100 visits from TOTAL_COLUMNS, including purchases with no visits."""
    return percentage("purchases", "visits_sum").alias("conv_rate_percent")


def spend_moments(weight: str = WEIGHT_COLUMN) -> list[Column]:
    """Return exact aggregates for the count, sum and sum of squares of non-null spend in cents."""
    cents = "CAST(spend_per_txn * 100 AS DECIMAL(14, 0))"
    return [
        F.expr(f"sum({weight}) AS n"),
        weighted_sum(cents, weight).alias("cents"),
        weighted_sum(f"{cents} * {cents}", weight).alias("squared_cents"),
    ]


MOMENT_COLUMNS = ("n", "cents", "squared_cents")


def mean_from_moments() -> Column:
    """Compute mean spend from MOMENT_COLUMNS."""
    return ratio("cents", F.col("n") * 100.0)


def sum_squared_deviations() -> Column:
    """Compute the sum of squared deviations from mean spend, using MOMENT_COLUMNS.

    To avoid catastrophic cancellation, values are shifted by the mean in whole cents using exact
    arithmetic. Equal values give exactly zero, and a small variance around a large mean is kept.
    """
    shift = "(cents div nullif(n, 0))"
    shifted_sum_squares = f"squared_cents - {shift} * (cents + cents % nullif(n, 0))"
    return F.expr(
        f"(double({shifted_sum_squares}) - pow(cents % nullif(n, 0), 2) / n) / 10000"
    )
