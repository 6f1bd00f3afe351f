"""Analysis jobs that explain the KPIs through spend drivers and customer behaviour over time."""

from tillstar.analysis.categories import category_funnel, top_products_by_category
from tillstar.analysis.customer_value import customer_rfm, revenue_concentration
from tillstar.analysis.loyalty import (
    cohort_retention,
    new_vs_returning_by_month,
    repurchase_gaps,
    spend_by_status_at_purchase,
)
from tillstar.analysis.raking import demographic_raking
from tillstar.analysis.spend_distribution import spend_outliers, spend_percentiles
from tillstar.analysis.spend_effects import (
    discount_effect_by_category,
    spend_change_decomposition,
    spend_drivers,
)

__all__ = [
    "category_funnel",
    "cohort_retention",
    "customer_rfm",
    "demographic_raking",
    "discount_effect_by_category",
    "new_vs_returning_by_month",
    "repurchase_gaps",
    "revenue_concentration",
    "spend_by_status_at_purchase",
    "spend_change_decomposition",
    "spend_drivers",
    "spend_outliers",
    "spend_percentiles",
    "top_products_by_category",
]
