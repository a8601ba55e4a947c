"""Readers of the landed inputs: listings, archives, register files, metadata and fact files."""
