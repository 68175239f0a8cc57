"""Writers for text, CSV, JSON, Parquet, catalog tables and JDBC."""

__all__ = [
]
