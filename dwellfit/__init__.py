"""Regression analytics for dwelling prices, run as Spark jobs."""
