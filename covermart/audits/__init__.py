"""Data quality checks for source tables and derived datasets."""
