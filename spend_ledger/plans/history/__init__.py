"""Queries on link additions, removals and updates over time."""
