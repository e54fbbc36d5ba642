"""Spark jobs that turn scraped film pages, a catalog export and user ratings into clean tables."""

__version__ = "0.1.0"
