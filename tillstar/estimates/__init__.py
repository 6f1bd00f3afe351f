"""Approximations with known error, for when exact computation is too expensive."""

from tillstar.estimates.distributions import approx_hot_keys, approx_spend_quantiles
from tillstar.estimates.reach import (
    approx_category_overlap,
    approx_customer_reach,
    approx_customer_share,
)
from tillstar.estimates.resampling import conversion_bootstrap, stratified_fact_sample

__all__ = [
    "approx_category_overlap",
    "approx_customer_reach",
    "approx_customer_share",
    "approx_hot_keys",
    "approx_spend_quantiles",
    "conversion_bootstrap",
    "stratified_fact_sample",
]
