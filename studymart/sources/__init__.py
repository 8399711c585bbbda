"""Readers and writers for export files, Parquet tables, the warehouse and the catalog."""
