"""Assayer: audited bronze, silver and gold tables of daily market snapshots, built with PySpark."""

__version__ = "0.1.0"
