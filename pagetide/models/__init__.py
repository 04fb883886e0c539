"""Models trained on traffic data: forecasting, classification, clustering and decomposition."""
