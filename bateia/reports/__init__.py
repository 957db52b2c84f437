"""Business reports built on the sales model. Each runs against a persisted warehouse or directly on raw extracts."""
