"""Readers and writers of the gridded, score and attribution tables."""

from fulgur.sources.tables import Tables, nan_to_null, read_table

__all__ = ["Tables", "nan_to_null", "read_table"]
