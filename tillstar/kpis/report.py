"""The KPI report: all headline metrics in one long-format table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import avg_spend, conversion_rate
from tillstar.functions.text import as_label, format_ratio
from tillstar.kpis.breakdowns import OVERALL, aggregate_breakdowns
from tillstar.kpis.share import customer_shares
from tillstar.operators.ordering import with_row_numbers
from tillstar.operators.reshape import create_literal_df, stack, union_all
from tillstar.plans.shop import SHOP_STAR, aggregate_kpi_totals
from tillstar.plans.star import Star
from tillstar.scratch import materialize_all
from tillstar.sources import Source, Tables, open_tables

REPORTED_BREAKDOWNS = {
    "avg_spend": (OVERALL, "discount_used", "customer_status"),
    "conversion_rate": (OVERALL, "discount_used", "year_month"),
}


@dataclass(frozen=True)
class KpiSummary:
    """Two small aggregates used to build the report and all charts."""

    totals: DataFrame
    education_shares: DataFrame

    @classmethod
    def of(cls, tables: Tables, star: Star = SHOP_STAR) -> "KpiSummary":
        return cls(
            aggregate_kpi_totals(
                tables, ["year", "month", "discount_used", "customer_status"], star
            ),
            customer_shares(tables, ["education"], subtotals=True, star=star),
        )

    def materialized(self) -> "KpiSummary":
        """Return a materialized copy that can be reused without rescanning the fact table."""
        return KpiSummary(*materialize_all(self.totals, self.education_shares))

    def report(self) -> DataFrame:
        """Return the unrounded ``value`` for each ``kpi``, ``breakdown`` and ``group_label``."""
        return self._rates().unionByName(self._customers())

    def _rates(self) -> DataFrame:
        labels = {
            "discount_used": F.col("discount_used"),
            "customer_status": F.col("customer_status"),
            "year_month": F.concat_ws("-", as_label("year"), as_label("month")),
        }
        kpi_exprs = {"avg_spend": avg_spend(), "conversion_rate": conversion_rate()}
        breakdown_filters = [
            F.when(F.col("kpi") == kpi, F.col("breakdown").isin(*breakdowns))
            for kpi, breakdowns in REPORTED_BREAKDOWNS.items()
        ]
        return (
            aggregate_breakdowns(self.totals, labels)
            .select("breakdown", "group_label", stack(kpi_exprs, "kpi", "value"))
            .filter(F.coalesce(*breakdown_filters))
            .select("kpi", "breakdown", "group_label", "value")
        )

    def _customers(self) -> DataFrame:
        metrics_df = self.education_shares.selectExpr(
            "IF(grouping_id = 0, 'customer_share', 'total_customers') AS kpi",
            f"IF(grouping_id = 0, 'education', '{OVERALL}') AS breakdown",
            "education AS group_label",
            "IF(grouping_id = 0, pct_of_customers, known) AS value",
        )
        default_df = create_literal_df(
            metrics_df.sparkSession,
            [("total_customers", OVERALL, None, 0.0)],
            metrics_df.schema,
        )
        return (
            union_all([metrics_df, default_df])
            .groupBy("kpi", "breakdown", "group_label")
            .agg(F.max("value").alias("value"))
        )


def kpi_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return spend, conversion and customer metrics with breakdowns, using two fact table scans."""
    return KpiSummary.of(open_tables(spark, source)).report()


def monthly_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return purchases, mean spend and conversion rate per month, in chronological order."""
    totals_df = aggregate_kpi_totals(open_tables(spark, source), ["year", "month"])
    monthly_df = totals_df.select(
        "year", "month", "purchases", avg_spend(), conversion_rate()
    )
    return with_row_numbers(monthly_df, "year", "month")


def yearly_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean spend and conversion rate per year, formatted to two decimals."""
    return aggregate_kpi_totals(open_tables(spark, source), ["year"]).select(
        "year",
        format_ratio("spend_sum", "spend_count").alias("avg_spend"),
        format_ratio(F.col("purchases") * 100, "visits_sum", "%").alias(
            "conversion_rate"
        ),
    )
