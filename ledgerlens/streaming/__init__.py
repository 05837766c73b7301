"""Structured Streaming jobs that keep ledger tables current as extracts land."""
