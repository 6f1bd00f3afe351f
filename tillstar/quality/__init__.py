"""Data quality jobs that detect and fix issues that would distort the KPIs."""

from tillstar.quality.cleaning import dedupe_facts, validate_facts
from tillstar.quality.conform import conform_star
from tillstar.quality.customers import (
    customer_counter_audit,
    customer_profile_conflicts,
)
from tillstar.quality.keys import dimension_fanout_audit, foreign_key_audit
from tillstar.quality.lateness import late_fact_audit
from tillstar.quality.profile import label_variants, star_column_profile

__all__ = [
    "conform_star",
    "customer_counter_audit",
    "customer_profile_conflicts",
    "dedupe_facts",
    "dimension_fanout_audit",
    "foreign_key_audit",
    "label_variants",
    "late_fact_audit",
    "star_column_profile",
    "validate_facts",
]
