"""Column expressions: KPI measures, display text and time arithmetic."""
