"""Readers and writers for input datasets, raw file folders and stored tables."""
