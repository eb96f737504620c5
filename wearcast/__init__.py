"""Predictive-maintenance analytics on Spark: from raw sensor exports to failure predictions."""

__version__ = "0.1.0"
