"""Batch jobs and reports. Each entry point takes a SparkSession and the landing zone directory."""
