"""Raking of yearly KPIs to a common demographic distribution."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import TOTAL_COLUMNS, avg_spend, conversion_rate, ratio
from tillstar.plans.shop import aggregate_kpi_totals
from tillstar.sources import Source, open_tables


def raked_totals(
    df: DataFrame, group_col: str, margins: Sequence[str], n_iter: int
) -> DataFrame:
    """Reweight each group towards the overall marginals using iterative proportional fitting.

    Each row of ``df`` is a cell: one combination of labels with its KPI totals. All purchases in
    a cell share one weight, so the fit scales with the number of cells rather than purchases.
    """
    grand_total = F.sum("purchases").over(Window.partitionBy())
    target_shares = {
        f"{margin}_target": ratio(
            F.sum("purchases").over(Window.partitionBy(margin)), grand_total
        )
        for margin in margins
    }
    total_cols = list(TOTAL_COLUMNS)
    numeric_df = df.withColumns(target_shares).withColumns(
        {name: F.zeroifnull(name).cast("double") for name in total_cols}
    )

    def fit_weights(pdf: pd.DataFrame) -> pd.DataFrame:
        cell_counts = pdf["purchases"].to_numpy()
        margin_targets = [
            (
                pd.factorize(pdf[margin], use_na_sentinel=False)[0],
                pdf[f"{margin}_target"].values,
            )
            for margin in margins
        ]
        weights = np.ones(len(pdf))
        for _ in range(n_iter):
            for label_codes, target_share in margin_targets:
                marginal_totals = np.bincount(label_codes, weights * cell_counts)
                weights *= target_share / (
                    marginal_totals[label_codes] / marginal_totals.sum()
                )
        return pdf[[group_col, *total_cols]].assign(factor=weights)

    schema = numeric_df.select(
        group_col, *total_cols, F.lit(1.0).alias("factor")
    ).schema
    return numeric_df.groupBy(group_col).applyInPandas(fit_weights, schema)


def demographic_raking(
    spark: SparkSession,
    source: Source,
    margins: Sequence[str] = ("age_group", "gender", "education"),
    sweeps: int = 20,
) -> DataFrame:
    """Compute yearly mean spend and conversion rate, reweighted to the overall demographic mix."""
    cells_df = aggregate_kpi_totals(
        open_tables(spark, source), ["year", *margins]
    ).where("year IS NOT NULL")
    return (
        raked_totals(cells_df, "year", margins, sweeps)
        .groupBy("year")
        .agg(
            F.expr("bigint(sum(purchases)) AS unweighted"),
            *[F.expr(f"sum({name} * factor) AS {name}") for name in TOTAL_COLUMNS],
        )
        .select(
            "year",
            F.col("unweighted").alias("purchases"),
            avg_spend().alias("adjusted_avg_spend"),
            conversion_rate().alias("adjusted_conv_rate"),
        )
    )
