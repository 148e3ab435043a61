"""Builders for small hand-made tables used by the tests."""

from __future__ import annotations

import datetime as dt

from encore.schemas import EXCLUDED, GENRES, PAGES, PLAYS

_PLAY_DEFAULTS = {
    "listener_id": 1,
    "played_date_utc": None,
    "song_name": "Song",
    "artist_name": "Artist",
    "song_duration_ms": 60000,
    "song_link": "link",
    "album_art_link": "art",
    "album_name": "Album",
    "album_id": "b1",
    "artist_id": "a1",
    "track_id": "t1",
    "last_updated_datetime_utc": None,
    "source": "api",
}


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def plays(spark, rows: list[dict]):
    """Plays with defaults for every column not given; the UTC date follows the play time."""
    out = []
    for r in rows:
        row = {**_PLAY_DEFAULTS, **r}
        if row["played_date_utc"] is None:
            row["played_date_utc"] = row["played_at_utc"].date()
        out.append(tuple(row[f.name] for f in PLAYS.fields))
    return spark.createDataFrame(out, PLAYS)


def genres(spark, rows: list[tuple]):
    return spark.createDataFrame([(*r, None) if len(r) == 3 else r for r in rows], GENRES)


def no_exclusions(spark):
    return spark.createDataFrame([], EXCLUDED)


def pages(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, PAGES)
