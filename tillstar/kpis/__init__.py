"""Spend, conversion and customer share KPIs, with their report and charts."""

from tillstar.kpis.charts import (
    chart_conversion_by_year,
    chart_share_by_education,
    chart_spend_by_discount,
    chart_spend_by_weekday,
)
from tillstar.kpis.conversion import (
    conversion_by_city,
    conversion_by_discount,
    conversion_by_month,
    conversion_in_year,
    conversion_overall,
    years_with_purchases,
)
from tillstar.kpis.cubes import kpi_cube, kpi_rollup_geography
from tillstar.kpis.report import kpi_report, monthly_kpis, yearly_scorecard
from tillstar.kpis.share import (
    customer_education_pairs,
    customer_share_by_age,
    customer_share_by_education,
    customer_share_by_employment,
    customer_share_by_gender,
    customer_share_cube,
    distinct_customers,
    share_by_age_filled,
    share_by_education_filled,
    share_by_known_education,
)
from tillstar.kpis.spend import (
    avg_spend_by_customer_status,
    avg_spend_by_discount,
    avg_spend_overall,
    revenue_per_transaction,
)
from tillstar.kpis.trends import conversion_trend, rolling_daily_kpis

__all__ = [
    "avg_spend_by_customer_status",
    "avg_spend_by_discount",
    "avg_spend_overall",
    "chart_conversion_by_year",
    "chart_share_by_education",
    "chart_spend_by_discount",
    "chart_spend_by_weekday",
    "conversion_by_city",
    "conversion_by_discount",
    "conversion_by_month",
    "conversion_in_year",
    "conversion_overall",
    "conversion_trend",
    "customer_education_pairs",
    "customer_share_by_age",
    "customer_share_by_education",
    "customer_share_by_employment",
    "customer_share_by_gender",
    "customer_share_cube",
    "distinct_customers",
    "kpi_cube",
    "kpi_report",
    "kpi_rollup_geography",
    "monthly_kpis",
    "revenue_per_transaction",
    "rolling_daily_kpis",
    "share_by_age_filled",
    "share_by_education_filled",
    "share_by_known_education",
    "yearly_scorecard",
    "years_with_purchases",
]
