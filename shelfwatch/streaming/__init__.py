"""Structured Streaming runs: audit arrivals, and sales versions arriving in any order."""
