"""Single-dimension breakdowns of the same totals, combined in one long-format table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.measures import TOTAL_COLUMNS, sums
from tillstar.operators.reshape import create_literal_df, stack, union_all

OVERALL = "overall"


def aggregate_breakdowns(
    totals_df: DataFrame,
    labels: Mapping[str, Column],
    sum_cols: Sequence[str] = TOTAL_COLUMNS,
) -> DataFrame:
    """Sum pre-aggregated totals by ``breakdown`` and ``group_label``, and add an overall row.

    The overall row has a null label and is present even if the input is empty.
    """
    label_exprs = {
        name: label.cast("string")
        for name, label in {OVERALL: F.lit(None), **labels}.items()
    }
    stacked_df = totals_df.select(
        stack(label_exprs, "breakdown", "group_label"), *sum_cols
    )
    default_df = create_literal_df(
        totals_df.sparkSession, [(OVERALL,)], "breakdown string"
    )
    return (
        union_all([stacked_df, default_df])
        .groupBy("breakdown", "group_label")
        .agg(*sums(*sum_cols))
    )
