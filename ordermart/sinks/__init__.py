"""Versioned output tables."""

from ordermart.sinks.table import Staged, Table

__all__ = ["Staged", "Table"]
