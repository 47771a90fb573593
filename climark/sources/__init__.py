"""Scans: stored tables, delivered daily lines, CSV files and boundary layers."""
