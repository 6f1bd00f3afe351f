"""Monthly conversion rate forecasting."""

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import (
    WEIGHT_COLUMN,
    conversion_rate,
    sums,
    weighted_sum,
)
from tillstar.plans.shop import SHOP_STAR
from tillstar.scratch import materialize
from tillstar.sources import Source, open_tables

# Prior strengths: the number of purchases at which an effect is shrunk by half.
_SEASON_PRIOR = 200
_CATEGORY_PRIOR = 2000


def conversion_forecast(
    spark: SparkSession, source: Source, year: int = 2024
) -> DataFrame:
    """Return the forecast and actual conversion rates for each category and month of ``year``.

    The forecast uses earlier years only. Trend and seasonality are fitted shop-wide, because
    individual categories are too noisy, then scaled by each category's level relative to the shop.
    """
    monthly_df = materialize(
        SHOP_STAR.weighted(
            open_tables(spark, source), ["category", "year", "month", "visits"]
        )
        .filter(f"category IS NOT NULL AND year <= {year} AND month BETWEEN 1 AND 12")
        .groupBy("category", "year", "month")
        .agg(
            F.sum(WEIGHT_COLUMN).alias("purchases"),
            weighted_sum("int(visits IS NOT NULL)").alias("tracked"),
            weighted_sum("visits").alias("visits_sum"),
        )
    )
    history_df = monthly_df.filter(F.col("year") < year)
    # Safe to collect: one row per year and month, regardless of data volume.
    shop_series = (
        history_df.groupBy("year", "month")
        .agg(*sums("purchases", "tracked", "visits_sum"))
        .filter("visits_sum > 0")
        .collect()
    )
    forecast_df = (
        _estimate_category_factors(history_df)
        .select(
            "*",
            F.posexplode(F.lit(_forecast_shop_rates(shop_series, year))).alias(
                "index", "rate"
            ),
        )
        .selectExpr("category", "index + 1 AS month", "level * rate AS forecast_rate")
    )
    actual_df = monthly_df.filter(F.col("year") == year)
    return forecast_df.join(actual_df, ["category", "month"], "left").select(
        "category",
        "month",
        F.zeroifnull("purchases").alias("purchases"),
        conversion_rate().alias("actual_rate"),
        "forecast_rate",
    )


def _forecast_shop_rates(series: list[Row], year: int) -> list[float]:
    """Forecast twelve shop-wide monthly rates by ridge regression of the log rate on time and month.

    The fit uses only purchases with tracked visits, so a tracking outage does not look like a peak.
    The forecast is then scaled up to account for the median monthly share of untracked purchases.
    """
    if not series:
        return [0.0] * 12
    years, months, purchases, tracked, visits = np.array(series, dtype=float).T
    times = years + months / 12
    mean_time = np.average(times, weights=tracked)

    def build_design_matrix(time: np.ndarray, month: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.ones(len(time)), time - mean_time, np.eye(12)[month.astype(int) - 1]]
        )

    x_train = build_design_matrix(times, months)
    penalty = np.diag([0] + [_SEASON_PRIOR] * 13)
    weighted_xt = x_train.T * tracked
    coefficients = np.linalg.solve(
        weighted_xt @ x_train + penalty, weighted_xt @ np.log(tracked / visits)
    )

    # Extrapolate the trend at most one year beyond the history, then hold it constant.
    forecast_months = np.arange(1, 13)
    x_forecast = build_design_matrix(
        np.minimum(year + forecast_months / 12, times.max() + 1), forecast_months
    )
    return (
        100 * np.median(purchases / tracked) * np.exp(x_forecast @ coefficients)
    ).tolist()


def _estimate_category_factors(history_df: DataFrame) -> DataFrame:
    """Estimate each category's ratio of purchases to those expected from visits, shrunk towards 1."""
    month_window = Window.partitionBy("year", "month")
    masked_df = history_df.withColumns(
        {
            name: F.expr(f"IF(visits_sum > 0, {name}, NULL)")
            for name in ("tracked", "visits_sum")
        }
    )
    shop_rate = F.sum("tracked").over(month_window) / F.sum("visits_sum").over(
        month_window
    )
    observed = F.zeroifnull(F.sum("tracked")) + _CATEGORY_PRIOR
    expected = F.zeroifnull(F.sum("expected")) + _CATEGORY_PRIOR
    return (
        masked_df.withColumn("expected", F.col("visits_sum") * shop_rate)
        .groupBy("category")
        .agg((observed / expected).alias("level"))
    )
