"""Batch jobs that combine operators with validation, logging and atomic publishing."""
