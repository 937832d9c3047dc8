"""Queries that update and publish the ledger."""
