"""Explicit schemas of every stored table and landed payload; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

PLAY_COLUMNS = [
    "played_at_utc",
    "played_date_utc",
    "song_name",
    "artist_name",
    "song_duration_ms",
    "song_link",
    "album_art_link",
    "album_name",
    "album_id",
    "artist_id",
    "track_id",
    "last_updated_datetime_utc",
]

# Columns an incoming play may change on a stored play (the upsert's SET list, in order).
MERGE_COLUMNS = [
    "song_name",
    "artist_name",
    "song_duration_ms",
    "song_link",
    "album_art_link",
    "album_name",
    "album_id",
    "artist_id",
    "track_id",
]

PLAYS = T.StructType(
    [
        T.StructField("listener_id", T.LongType()),
        T.StructField("played_at_utc", T.TimestampNTZType()),
        T.StructField("played_date_utc", T.DateType()),
        T.StructField("song_name", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("song_duration_ms", T.IntegerType()),
        T.StructField("song_link", T.StringType()),
        T.StructField("album_art_link", T.StringType()),
        T.StructField("album_name", T.StringType()),
        T.StructField("album_id", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("last_updated_datetime_utc", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
    ]
)

LISTENERS = T.StructType(
    [
        T.StructField("listener_id", T.LongType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("created_at_utc", T.TimestampNTZType()),
    ]
)

EXCLUDED = T.StructType(
    [
        T.StructField("listener_id", T.LongType()),
        T.StructField("played_at_utc", T.TimestampNTZType()),
        T.StructField("flagged_at_utc", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
    ]
)

GENRES = T.StructType(
    [
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("artist_genre", T.StringType()),
        T.StructField("last_updated_datetime_utc", T.TimestampNTZType()),
    ]
)

PAGES = T.StructType(
    [
        T.StructField("listener_id", T.LongType()),
        T.StructField("fetched_at_utc", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# The archive as text: one row per data line of one CSV file, every field as written.
ARCHIVE_TEXT = T.StructType(
    [
        T.StructField("listener_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
    ]
    + [T.StructField(c, T.StringType()) for c in PLAY_COLUMNS]
)

SAVED_TRACKS = T.StructType(
    [
        T.StructField("listener_id", T.LongType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("song_name", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("album_name", T.StringType()),
        T.StructField("added_at_utc", T.TimestampNTZType()),
        T.StructField("last_updated_datetime_utc", T.TimestampNTZType()),
    ]
)

TABLE_SCHEMAS = {
    "listeners": LISTENERS,
    "play_log": PLAYS,
    "excluded_plays": EXCLUDED,
    "artist_genres": GENRES,
    "play_pages": PAGES,
    "artist_pages": PAGES,
    "saved_pages": PAGES,
    "play_archive": ARCHIVE_TEXT,
}

# Only the fields that are read from a "recently played" page.
PLAYED_ITEM = (
    "played_at string, "
    "track struct<id: string, name: string, duration_ms: bigint, "
    "external_urls: struct<web: string>, "
    "artists: array<struct<id: string>>, "
    "album: struct<id: string, name: string, artists: array<struct<name: string>>, images: array<struct<url: string>>>>"
)
PLAYED_PAGE_BODY = f"items array<struct<{PLAYED_ITEM}>>"

# Only the fields that are read from an artist lookup.
ARTIST_BODY = "id string, name string, genres array<string>"

# Only the fields that are read from a saved-library page.
SAVED_PAGE_BODY = (
    "items array<struct<added_at: string, "
    "track: struct<id: string, name: string, artists: array<struct<name: string>>, album: struct<name: string>>>>"
)
