"""Column helpers for labels and display formatting."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.measures import as_column

# Label shown in charts and reports for a null group key.
MISSING_LABEL = "None"


def as_label(value: Column | str, null_label: str = MISSING_LABEL) -> Column:
    """Cast a group key to string, replacing null with ``null_label``."""
    return F.coalesce(as_column(value).cast("string"), F.lit(null_label))


def format_ratio(
    numerator: Column | str, denominator: Column | str, suffix: str = ""
) -> Column:
    """Format a ratio to two decimals, rounding half away from zero. Return null if undefined.

    ``numerator`` may have up to two decimals and ``denominator`` must be an integer. The division
    uses integer hundredths because a double cannot distinguish an exact tie from a nearby value.
    """
    hundredths = (as_column(numerator) * 100).cast("decimal(32,0)")
    divisor = F.nullif(as_column(denominator), F.lit(0)).cast("decimal(20,0)")
    remainder = hundredths % divisor
    sign = (F.signum(hundredths) * F.signum(divisor)).cast("int")
    rounded = (hundredths - remainder) / divisor + F.when(
        F.abs(remainder) * 2 >= F.abs(divisor), sign
    ).otherwise(0)
    return F.concat((rounded / 100).cast("decimal(32,2)").cast("string"), F.lit(suffix))


def normalize_label(label: Column | str) -> Column:
    """Normalize a label to Unicode NFC, trim surrounding spaces and lowercase it.

    Spark has no Unicode normalization, so this uses a pandas UDF. Apply it to distinct labels only.
    """

    @F.pandas_udf("string")
    def normalise(labels: pd.Series) -> pd.Series:
        return labels.str.normalize("NFC").str.strip(" ").str.lower()

    return normalise(label)
