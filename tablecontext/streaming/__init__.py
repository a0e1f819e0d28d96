"""Structured Streaming queries that score incoming rows and keep monitoring tables up to date."""
