"""Type casting, data quality checks and repairs for the catalog export."""
