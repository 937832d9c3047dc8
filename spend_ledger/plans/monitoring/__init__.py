"""Monitoring queries on job logs."""
