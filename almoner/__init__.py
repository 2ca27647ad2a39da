"""Almoner: loading, auditing and reporting for cash-transfer schemes, on Apache Spark."""

__version__ = "0.1.0"
