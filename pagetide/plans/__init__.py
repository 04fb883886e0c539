"""Batch jobs that build the bronze, silver and gold layers and the dashboard datasets."""
