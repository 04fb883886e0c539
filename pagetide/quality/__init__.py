"""Data quality checks for files, rows and layers."""
