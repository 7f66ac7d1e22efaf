"""Ingest polls, downloads and landed files into the bronze table, typed tables and flat rows."""
