"""Ingest live feeds and downloaded files into the landing tables."""
