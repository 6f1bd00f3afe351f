"""Predictive models and customer segmentation trained on purchase data."""

from tillstar.models.discounts import (
    campaign_uplift,
    discount_propensity,
    discount_uplift,
)
from tillstar.models.forecast import conversion_forecast
from tillstar.models.imputation import impute_education
from tillstar.models.recommendations import product_recommendations
from tillstar.models.repurchase import repurchase_model
from tillstar.models.segments import customer_segments
from tillstar.models.spend import spend_regression

__all__ = [
    "campaign_uplift",
    "conversion_forecast",
    "customer_segments",
    "discount_propensity",
    "discount_uplift",
    "impute_education",
    "product_recommendations",
    "repurchase_model",
    "spend_regression",
]
