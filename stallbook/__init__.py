"""Stallbook: a PySpark data warehouse and analytics library for an online marketplace."""

__version__ = "0.1.0"
