"""Ingestion of the market, fundamentals, macro and notice tables."""
