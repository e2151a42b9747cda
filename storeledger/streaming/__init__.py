"""Structured Streaming ingest of extract files as they land in a folder."""
