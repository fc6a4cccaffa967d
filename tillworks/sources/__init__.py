"""Readers and writers for tables, ledger files and logs on any Spark-supported file system."""
