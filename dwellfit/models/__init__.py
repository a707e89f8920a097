"""Regressors trained on statistics aggregated across the partitions of a table."""
