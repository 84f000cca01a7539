"""Structured Streaming jobs over the transaction ledger."""
