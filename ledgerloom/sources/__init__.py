"""Readers for the raw bank extracts and the store that publishes clean tables."""
