"""Yield dashboard data: a view over the star schema and the four panels derived from it."""
