"""Spark ML tree ensembles, model validation, and loaders for pretrained sentiment models."""
