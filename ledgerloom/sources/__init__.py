"""Data I/O: declared schemas, the table catalog, CSV files and shared storage."""
