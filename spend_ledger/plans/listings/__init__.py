"""Queries on ingested listings and uploaded snapshots."""
