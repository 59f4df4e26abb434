"""Spark jobs for validation, running totals and analytics on an e-commerce event stream."""

__version__ = "0.1.0"
