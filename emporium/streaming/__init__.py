"""Streaming jobs: tables maintained while extracts arrive as a stream of files."""
