"""Readers that parse landed feeds into typed DataFrames."""
