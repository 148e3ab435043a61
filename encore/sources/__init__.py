"""Scans, sources and sinks: stored tables, landed JSON pages and CSV files."""
