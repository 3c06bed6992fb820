"""Skew-tolerant DataFrame transformations that never need all of a key's rows in one task."""
