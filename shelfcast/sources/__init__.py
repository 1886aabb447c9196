"""I/O for tables, CSV files, published outputs and scratch storage."""
