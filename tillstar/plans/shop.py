"""The shop's star schema: one fact table of purchases and seven dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillstar.functions.measures import kpi_totals
from tillstar.plans.star import Dimension, Star
from tillstar.schema import FACT_VALUE_COLUMNS, SCHEMAS
from tillstar.sources import Tables

STAR_VIEW = "fact_with_dim"


def _build_dimension(table: str) -> Dimension:
    key, *attributes = SCHEMAS[table].names
    return Dimension(table, key, tuple(attributes))


DATE = _build_dimension("dim_date")
LOCATION = _build_dimension("dim_location")
CUSTOMER = _build_dimension("dim_customer")
PRODUCT = _build_dimension("dim_product")
DISCOUNT = _build_dimension("dim_discount")
SOCIO = _build_dimension("dim_socio")
DEMO = _build_dimension("dim_demo")

DIMENSIONS = (DATE, LOCATION, CUSTOMER, PRODUCT, DISCOUNT, SOCIO, DEMO)
FOREIGN_KEYS = tuple(dimension.key for dimension in DIMENSIONS)
ATTRIBUTES = tuple(name for dimension in DIMENSIONS for name in dimension.attributes)
MEASURES = tuple(name for name in FACT_VALUE_COLUMNS if name not in FOREIGN_KEYS)

SHOP_STAR = Star(
    fact="fact_sales",
    # Customers and products grow with the shop and may need a shuffle. Join them last, so that
    # filters on the other dimensions apply first and long product names are never shuffled twice.
    dimensions=(DATE, LOCATION, DISCOUNT, SOCIO, DEMO, CUSTOMER, PRODUCT),
    columns=("fact_id", "customer_id", *ATTRIBUTES, *MEASURES),
)


def aggregate_kpi_totals(
    tables: Tables,
    by: Sequence[str],
    star: Star = SHOP_STAR,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Return the additive KPI totals of the star view, grouped by the ``by`` columns."""
    weighted_df = star.weighted(tables, [*by, "spend_per_txn", "visits"], facts)
    return weighted_df.groupBy(*by).agg(*kpi_totals())


def get_spend_rows(
    tables: Tables, by: Sequence[str], star: Star = SHOP_STAR
) -> DataFrame:
    """Return the weighted view rows with a non-null spend, including the ``by`` columns."""
    return star.weighted(tables, [*by, "spend_per_txn"]).filter(
        "spend_per_txn IS NOT NULL"
    )
