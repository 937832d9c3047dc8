"""Queries that aggregate, store and analyse the cost export."""
