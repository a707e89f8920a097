"""Spark SQL expression builders and small array helpers used inside tasks."""
