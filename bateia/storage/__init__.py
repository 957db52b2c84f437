"""Output storage: each layer's tables and views in the Spark catalog, backed by directories on shared storage."""
