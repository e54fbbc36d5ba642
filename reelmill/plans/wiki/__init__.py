"""Transform semi-structured wiki records into one typed row per film, with data quality checks."""
