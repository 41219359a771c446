"""Inventory reconciliation on Spark: compare book stock with physical stock and report drift."""

__version__ = "0.1.0"
