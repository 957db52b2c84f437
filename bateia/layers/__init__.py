"""DataFrame transformations that define the refined and gold tables without writing to storage."""
