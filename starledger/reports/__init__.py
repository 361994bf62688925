"""Sales dashboard metrics and drill-down reports."""
