"""Data quality checks for the staging table and the normalized model."""
