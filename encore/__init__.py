"""encore: listening-history analytics on Spark.

Turns landed play, artist and saved-library pages into de-duplicated tables, builds a local-time,
genre-enriched listening fact table, and computes trends, streaks, heatmaps, discoveries, top-k
reports, playlists, weekly summaries and data-quality checks, all as DataFrame functions.
"""

__version__ = "0.1.0"
