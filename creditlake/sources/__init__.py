"""Readers: the stored source tables, any Spark file format, CSV extracts and workbooks."""
