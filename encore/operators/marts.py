"""The analytical layer: flagged plays removed, times localized, genres attached.

The fact table is the input of every report. It is built once per run as one logical plan:
an anti join against the (small) exclusion list, a left join against the artist dimension and
row-wise calendar columns, so Catalyst keeps it to one scan of the play table and at most two
joins whose build sides are the small tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.numeric import minutes
from encore.functions.time import DEFAULT_TZ, padded_day_name, sunday_week_number, to_local
from encore.operators import LISTENER

FACT_COLUMNS = [
    "played_at_utc",
    "played_at",
    "played_date",
    "played_at_day_of_week",
    "played_at_year",
    "played_at_month",
    "played_at_day",
    "played_at_week_number",
    "played_at_hour",
    "song_name",
    "artist_name",
    "artist_genre",
    "song_duration_ms",
    "song_duration_mins",
    "song_link",
    "album_art_link",
    "album_name",
    "album_id",
    "artist_id",
    "track_id",
    "last_updated_datetime",
    "source",
]


def exclude_plays(plays: DataFrame, excluded: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Plays whose key is not flagged. Flags are de-duplicated first; the raw table is untouched."""
    flags = excluded.select(*keys, "played_at_utc").dropDuplicates()
    return plays.join(flags, [*keys, "played_at_utc"], "left_anti")


def localize_plays(plays: DataFrame, tz: str = DEFAULT_TZ, keys: Sequence[str] = LISTENER) -> DataFrame:
    """The play dimension in local time: play time, local date and update stamp converted to `tz`."""
    return plays.select(
        *keys,
        "played_at_utc",
        to_local("played_at_utc", tz).alias("played_at_ct"),
        F.to_date(to_local("played_at_utc", tz)).alias("played_date_ct"),
        "song_name",
        "artist_name",
        "song_duration_ms",
        "song_link",
        "album_art_link",
        "album_name",
        "album_id",
        "artist_id",
        "track_id",
        to_local("last_updated_datetime_utc", tz).alias("last_updated_datetime_ct"),
        "source",
    )


def play_dimension_from_fact(fact: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """The local-time play dimension as a projection of the fact (same rows, dimension names)."""
    return fact.select(
        *keys,
        "played_at_utc",
        F.col("played_at").alias("played_at_ct"),
        F.col("played_date").alias("played_date_ct"),
        "song_name",
        "artist_name",
        "song_duration_ms",
        "song_link",
        "album_art_link",
        "album_name",
        "album_id",
        "artist_id",
        "track_id",
        F.col("last_updated_datetime").alias("last_updated_datetime_ct"),
        "source",
    )


def localize_genres(genres: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """The artist dimension with its update stamp in local time."""
    return genres.select(
        "artist_id",
        "artist_name",
        "artist_genre",
        to_local("last_updated_datetime_utc", tz).alias("last_updated_datetime_ct"),
    )


def listening_fact(
    plays: DataFrame,
    excluded: DataFrame,
    genres: DataFrame | None,
    tz: str = DEFAULT_TZ,
    keys: Sequence[str] = LISTENER,
) -> DataFrame:
    """One row per unflagged play with local calendar columns, genre and minutes.

    Reports that use no genre pass None for `genres`, which saves the join; the column is then NULL.

    Two plays may share a local time when clocks fall back; both stay, keyed by their UTC time.
    """
    kept = exclude_plays(plays, excluded, keys)
    if genres is None:
        joined = kept.withColumn("artist_genre", F.lit(None).cast("string"))
    else:
        joined = kept.join(genres.select("artist_id", "artist_genre"), "artist_id", "left")
    local = to_local("played_at_utc", tz)
    staged = joined.withColumn("played_at", local).withColumn("played_date", F.to_date("played_at"))
    return staged.select(
        *keys,
        "played_at_utc",
        "played_at",
        "played_date",
        padded_day_name("played_date").alias("played_at_day_of_week"),
        F.year("played_at").alias("played_at_year"),
        F.month("played_at").alias("played_at_month"),
        F.dayofmonth("played_at").alias("played_at_day"),
        sunday_week_number("played_date").alias("played_at_week_number"),
        F.hour("played_at").alias("played_at_hour"),
        "song_name",
        "artist_name",
        "artist_genre",
        "song_duration_ms",
        minutes(F.col("song_duration_ms")).alias("song_duration_mins"),
        "song_link",
        "album_art_link",
        "album_name",
        "album_id",
        "artist_id",
        "track_id",
        to_local("last_updated_datetime_utc", tz).alias("last_updated_datetime"),
        "source",
    )
