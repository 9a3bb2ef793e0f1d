"""Reusable table operators: keys, inserts, references, checks and versioning."""
