"""Schema definitions and validation for the shop's tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)

# Label values as stored in the source database.
DISCOUNTED = "Yes"
NOT_DISCOUNTED = "No"
RETURNING_CUSTOMER = "Vračajoč"

# Change log operation codes.
INSERT = "I"
UPDATE = "U"
DELETE = "D"


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def _columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _build_change_log_schema(table_schema: StructType) -> StructType:
    metadata_schema = _columns(
        change_id=LongType(), op=StringType(), changed_at=TimestampType()
    )
    return StructType(metadata_schema.fields + table_schema.fields)


FACT_SCHEMA = _columns(
    fact_id=LongType(),
    date_id=LongType(),
    location_id=LongType(),
    customer_id=LongType(),
    product_id=LongType(),
    discount_id=LongType(),
    socio_id=LongType(),
    demo_id=LongType(),
    quantity=LongType(),
    revenue=MONEY,
    spend_per_txn=MONEY,
    views_before_purchase=LongType(),
    discount_amount=MONEY,
    visits=LongType(),
    txns_by_membership=LongType(),
    customers_by_demo=LongType(),
    return_rate=DecimalType(5, 4),
)
FACT_COLUMNS = tuple(FACT_SCHEMA.names)
FACT_VALUE_COLUMNS = tuple(name for name in FACT_COLUMNS if name != "fact_id")

_CUSTOMER_SCHEMA = _columns(
    customer_id=LongType(), customer_status=StringType(), customer_txn_count=LongType()
)

SCHEMAS = {
    "fact_sales": FACT_SCHEMA,
    "dim_date": _columns(
        date_id=LongType(),
        full_date=DateType(),
        day_of_week=IntegerType(),
        week=IntegerType(),
        month=IntegerType(),
        year=IntegerType(),
    ),
    "dim_location": _columns(
        location_id=LongType(), country=StringType(), city=StringType()
    ),
    "dim_customer": _CUSTOMER_SCHEMA,
    "dim_product": _columns(
        product_id=LongType(),
        product_code=StringType(),
        product_name=StringType(),
        category=StringType(),
        product_price=MONEY,
    ),
    "dim_discount": _columns(discount_id=LongType(), discount_used=StringType()),
    "dim_socio": _columns(
        socio_id=LongType(), education=StringType(), employment_status=StringType()
    ),
    "dim_demo": _columns(
        demo_id=LongType(), gender=StringType(), age_group=StringType()
    ),
    "fact_changes": _build_change_log_schema(FACT_SCHEMA),
    "customer_changes": _build_change_log_schema(_CUSTOMER_SCHEMA),
    "fact_export": _columns(line_id=LongType(), raw_line=StringType()),
    "campaign_sales": _columns(
        sale_id=LongType(),
        **{name: LongType() for name in FACT_VALUE_COLUMNS if name.endswith("_id")},
        spend_per_txn=MONEY,
        randomized=BooleanType(),
    ),
}


def check_columns(
    table_name: str, df: DataFrame, *, exact_types: bool = False
) -> DataFrame:
    """Validate and return ``df``, or raise a SchemaError that lists every schema mismatch.

    Extra columns and tables without a registered schema are allowed.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in SCHEMAS.get(table_name, ()):
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif exact_types and actual_types[field.name] != field.dataType:
            errors.append(
                f"column {field.name} is {actual_types[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df
