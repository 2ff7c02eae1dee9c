"""Structured Streaming jobs over a drop area and the fetch ledger."""
