"""Batch jobs that take input and output paths and return their output, read back from storage."""
