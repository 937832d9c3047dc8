"""Queries based on approximate sketches or machine learning models."""
