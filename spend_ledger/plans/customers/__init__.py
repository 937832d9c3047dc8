"""Customer-level reporting queries."""
