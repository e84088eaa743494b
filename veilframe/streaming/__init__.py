"""Structured Streaming jobs that incrementally update estimates, votes, budgets and releases."""
