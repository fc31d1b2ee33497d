"""Threat-intelligence collection, warehousing and analytics on PySpark."""

__version__ = "0.1.0"
