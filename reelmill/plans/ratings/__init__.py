"""Validate, load, aggregate and compare user ratings, by far the largest source."""
