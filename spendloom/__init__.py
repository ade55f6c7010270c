"""Advertising delivery data on Spark: load, validate, label, merge and report."""

__version__ = "0.1.0"
