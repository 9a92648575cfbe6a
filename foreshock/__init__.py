"""Early warning of mass layoffs: features, models and monitoring on Apache Spark."""

__version__ = "0.1.0"
