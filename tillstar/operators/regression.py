"""Single-pass ordinary least squares using exact arithmetic."""

from collections.abc import Collection, Sequence
from fractions import Fraction
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.measures import WEIGHT_COLUMN

INTERCEPT = "intercept"


class RegressionResult(NamedTuple):
    """Coefficients by term, intercept first. All are None if the solution is not unique."""

    coefficients: dict[str, float | None]
    rows_used: int


def fit_least_squares(
    df: DataFrame,
    target: str,
    features: Sequence[str],
    few_valued: Collection[str] = (),
) -> RegressionResult:
    """Regress ``target`` on an intercept and ``features``, all non-null integer or decimal columns.

    Spark aggregates the weighted rows into the normal equations. The sums are exact, so detecting
    collinearity needs no tolerance. Rows are first grouped by the low-cardinality features in
    ``few_valued``, so only products of the other columns are computed per row.
    """
    terms = [INTERCEPT, *features]
    group_columns = [name for name in terms if name in few_valued or name == INTERCEPT]
    sum_aliases, matrix_exprs = {}, []
    for pair in product(terms, [*terms, target]):
        row_expr = " * ".join(
            [*sorted(name for name in pair if name not in group_columns), WEIGHT_COLUMN]
        )
        sum_alias = sum_aliases.setdefault(row_expr, f"_sum_{len(sum_aliases)}")
        group_factors = [
            "1BD",
            sum_alias,
            *(name for name in pair if name in group_columns),
        ]
        matrix_exprs.append(f"sum({' * '.join(group_factors)})")
    sums = (
        df.withColumn(INTERCEPT, F.lit(1))
        .groupBy(*group_columns)
        .agg(
            *[
                F.expr(f"sum({row_expr}) AS {name}")
                for row_expr, name in sum_aliases.items()
            ]
        )
        .selectExpr(*matrix_exprs)
        .first()
    )
    entries = [Fraction(value or 0) for value in sums]
    width = len(terms) + 1
    solution = _solve(
        [entries[start : start + width] for start in range(0, len(entries), width)]
    )
    return RegressionResult(dict(zip(terms, solution)), rows_used=int(entries[0]))


def _solve(equations: list[list[Fraction]]) -> list[float | None]:
    """Solve normal equations by Gauss-Jordan elimination. A zero pivot means collinear terms."""
    for index in range(len(equations)):
        pivot = equations[index][index]
        if pivot == 0:
            return [None] * len(equations)
        pivot_row = [value / pivot for value in equations[index]]
        equations = [
            [a - row[index] * b for a, b in zip(row, pivot_row)] for row in equations
        ]
        equations[index] = pivot_row
    return [float(row[-1]) for row in equations]
