"""Queries that validate and reconcile the ledger and the cost export."""
