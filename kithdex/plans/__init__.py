"""Skew-resistant query patterns for data where one key has a large share of the rows."""
