"""Batch jobs and reports, by subject. Each report takes a SparkSession and a source directory."""
