"""Tests for the spend_ledger library."""
