"""Reading source tables, CSV extracts and staging."""

from tillstar.sources.tables import JdbcSource, ParquetSource, Source

__all__ = ["JdbcSource", "ParquetSource", "Source"]
