"""Article traffic analytics that complement the dashboard."""
