"""Scalar expression helpers that build Spark SQL expressions as strings."""
