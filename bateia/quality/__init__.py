"""Data quality jobs: metrics, quality gates between layers, and data repair."""
