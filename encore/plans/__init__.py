"""Runnable jobs: each reads the stored tables under a warehouse folder and returns a DataFrame."""
