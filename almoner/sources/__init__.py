"""Table readers and writers for Parquet exports, CSV files, warehouses and scratch storage."""
