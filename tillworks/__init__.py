"""Spark jobs for a web shop's catalog, order ledger and API gateway."""

__version__ = "0.2.0"
