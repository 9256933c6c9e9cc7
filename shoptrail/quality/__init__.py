"""Data quality checks across the layers: constraints, data loss, duplicates and drift."""
