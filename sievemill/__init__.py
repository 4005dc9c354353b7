"""Spark jobs that turn wide, dirty tables into model-ready data, clusters and predictions."""

__version__ = "0.2.0"
