"""Scans, sources and sinks: raw extracts, CSV and JDBC reads, published table sets."""

from emporium.sources.raw import read_extract, read_extracts
from emporium.sources.tables import TableSet

__all__ = ["TableSet", "read_extract", "read_extracts"]
