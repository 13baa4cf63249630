"""Batch jobs and reports. Each takes a SparkSession and the directory containing the input tables."""
