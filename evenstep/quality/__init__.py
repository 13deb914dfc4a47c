"""Data quality checks, audits, table repair and parameter tuning."""
