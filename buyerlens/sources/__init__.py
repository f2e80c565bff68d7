"""Readers and writers. Callers supply the paths, which can be on any Spark-supported file system."""
