"""Batch jobs over the dwelling tables.

Every job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that
write results also take `output_dir`, which defaults to a new directory in shared storage.
"""
