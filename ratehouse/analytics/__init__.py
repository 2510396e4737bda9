"""Exact metrics for series, pairs and holdings, built on the silver layer."""
