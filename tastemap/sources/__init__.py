"""Typed readers of the raw inputs, rating-line parsing, and result writers."""
