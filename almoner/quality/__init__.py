"""Data quality checks for constraint violations and for anomalies that constraints do not cover."""
