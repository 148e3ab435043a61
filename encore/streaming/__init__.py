"""Structured Streaming jobs over landed pages: the hourly load and two live counters."""
