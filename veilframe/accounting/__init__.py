"""Rényi privacy accounting over ledgers, vote tables and training settings."""
