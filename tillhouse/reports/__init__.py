"""Operational reports: the dashboard, data quality checks, and load and file audits."""
