"""Validation gates, data tests, and reports on keys, coverage and freshness."""
