"""Data quality checks for source deliveries, each layer's tables and cross-layer consistency."""
