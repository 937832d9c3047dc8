"""Queries for business signals, SQL rules and their digests."""
