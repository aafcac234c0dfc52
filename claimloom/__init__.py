"""Reconciliation, worklist, upload and operations jobs for a health-claims back office, on PySpark."""

__version__ = "0.1.0"
