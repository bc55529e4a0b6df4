"""Metrics for the dashboard, one-page preview, BI report and ad hoc analysis."""
