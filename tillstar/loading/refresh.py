"""The main job: reload the warehouse, report the KPIs and publish the chart series."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillstar.kpis.charts import union_chart_series, build_published_charts
from tillstar.kpis.report import KpiSummary
from tillstar.loading.ingest import load_star
from tillstar.plans.shop import SHOP_STAR, STAR_VIEW
from tillstar.sources import Source, open_tables
from tillstar.warehouse import open_warehouse
from tillstar.warehouse.inspection import get_row_counts

ROW_COUNTS_TABLE = "row_counts"
REPORT_TABLE = "kpi_report"

log = logging.getLogger(__name__)


def warehouse_refresh(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Reload the warehouse at ``location`` from ``source`` and publish its metrics to ``output``.

    The output contains each table's row count, the KPI report and one table per chart. Returns all
    published chart points. The warehouse and the output are each updated atomically, so the job is
    safe to rerun after a failure.
    """
    warehouse = load_star(open_tables(spark, source), open_warehouse(spark, location))
    log.info("%s holds %s", warehouse.location, ", ".join(warehouse))

    summary = KpiSummary.of(warehouse, warehouse.definition(STAR_VIEW)).materialized()
    results = {
        ROW_COUNTS_TABLE: get_row_counts(warehouse, SHOP_STAR.tables),
        REPORT_TABLE: summary.report(),
        **build_published_charts(summary),
    }
    output_warehouse = open_warehouse(spark, output)
    with output_warehouse.transaction() as txn:
        txn.replace_all(results)
    log.info("published %s to %s", ", ".join(results), output_warehouse.location)
    return union_chart_series(output_warehouse)
