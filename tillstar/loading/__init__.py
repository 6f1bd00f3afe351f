"""Jobs that load the warehouse and keep it up to date."""

from tillstar.loading.customers import customer_status_history, upsert_customers
from tillstar.loading.enrich import (
    facts_with_customer,
    facts_with_date,
    facts_with_demo,
    facts_with_discount,
    facts_with_location,
    facts_with_product,
    facts_with_socio,
)
from tillstar.loading.export import load_fact_export
from tillstar.loading.incremental import incremental_star_refresh
from tillstar.loading.ingest import (
    ingest_tables,
    inspect_warehouse,
    list_tables,
    query_warehouse,
    replace_table,
    source_row_counts,
    stored_facts,
)
from tillstar.loading.merge import fact_snapshot_diff, merge_fact_changes
from tillstar.loading.monthly import incremental_monthly_kpis
from tillstar.loading.refresh import warehouse_refresh
from tillstar.loading.views import (
    create_view,
    describe_columns,
    materialize_star,
    preview_rows,
    query_star,
    star_rows,
    star_view,
)

__all__ = [
    "create_view",
    "customer_status_history",
    "describe_columns",
    "fact_snapshot_diff",
    "facts_with_customer",
    "facts_with_date",
    "facts_with_demo",
    "facts_with_discount",
    "facts_with_location",
    "facts_with_product",
    "facts_with_socio",
    "incremental_monthly_kpis",
    "incremental_star_refresh",
    "ingest_tables",
    "inspect_warehouse",
    "list_tables",
    "load_fact_export",
    "materialize_star",
    "merge_fact_changes",
    "preview_rows",
    "query_star",
    "query_warehouse",
    "replace_table",
    "source_row_counts",
    "star_rows",
    "star_view",
    "stored_facts",
    "upsert_customers",
    "warehouse_refresh",
]
