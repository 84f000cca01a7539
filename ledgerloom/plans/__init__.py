"""Pipelines from raw extracts to clean tables, features, reports and models."""
