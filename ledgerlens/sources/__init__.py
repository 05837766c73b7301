"""Readers and writers: raw extracts, budget plans, CSV folders, tables."""
