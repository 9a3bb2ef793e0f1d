"""Operators that turn raw text, vectors, pages and chats into training data.

Nothing else in the library imports this subpackage.  Operators whose work
runs in Python workers need the library importable on every executor, either
installed there or shipped with `--py-files`.
"""
