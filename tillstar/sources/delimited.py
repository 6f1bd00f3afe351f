"""Strict parsing of comma-separated numbers from database text exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StructType

STATUS_LOADED = "loaded"
NULL_FIELD = r"\N"


def _build_field_pattern(data_type: DataType) -> str:
    max_digits, fraction_pattern = 19, ""
    if isinstance(data_type, DecimalType):
        max_digits = max(data_type.precision - data_type.scale, 1)
        fraction_pattern = (
            rf"(?:\.[0-9]{{1,{data_type.scale}}})?+" if data_type.scale else ""
        )
    # The atomic group prevents backtracking across fields on lines with many leading zeros.
    return rf"(?:\\N|-?(?>0*[0-9]{{1,{max_digits}}}){fraction_pattern})"


def parse_numbers(
    lines_df: DataFrame, text_column: str, schema: StructType
) -> DataFrame:
    """Parse each line into a ``status`` and the ``schema`` columns, the first being a required id.

    The status is ``loaded`` or the first failed check: ``blank``, ``header``, ``field_count``,
    ``bad_value`` or ``no_id``. Values are null for rejected lines. Unlike Spark's CSV reader, this
    never trims spaces, drops digits or accepts exponents: ambiguous amounts are rejected.
    """
    line_pattern = (
        r"\A"
        + ",".join(_build_field_pattern(field.dataType) for field in schema)
        + r"\z"
    )
    values_sql = ", ".join(
        f"try_cast(nullif(get(_fields, {index}), r'{NULL_FIELD}') "
        f"AS {field.dataType.simpleString()}) AS {field.name}"
        for index, field in enumerate(schema)
    )
    out_of_range_sql = " OR ".join(
        f"_values.{name} IS NULL AND get(_fields, {index}) <> r'{NULL_FIELD}'"
        for index, name in enumerate(schema.names)
    )
    id_column = schema.names[0]
    status_sql = f"""CASE
        WHEN _line IS NULL OR _line = '' THEN 'blank'
        WHEN get(_fields, 0) = '{id_column}' THEN 'header'
        WHEN size(_fields) <> {len(schema)} THEN 'field_count'
        WHEN _values IS NULL OR {out_of_range_sql} THEN 'bad_value'
        WHEN _values.{id_column} IS NULL THEN 'no_id'
        ELSE '{STATUS_LOADED}'
    END"""
    return (
        lines_df.withColumn("_line", F.regexp_replace(text_column, r"\r\z", ""))
        .withColumn("_fields", F.split("_line", ",", len(schema) + 1))
        .withColumn(
            "_values",
            F.when(F.col("_line").rlike(line_pattern), F.expr(f"struct({values_sql})")),
        )
        .withColumn("status", F.expr(status_sql))
        .withColumn("_values", F.expr(f"IF(status = '{STATUS_LOADED}', _values, NULL)"))
        .select(*lines_df.columns, "status", "_values.*")
    )
