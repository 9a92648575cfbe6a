"""Scoring, prediction logging and dashboard datasets."""
