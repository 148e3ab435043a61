"""The artist dimension and the saved-library snapshots.

The artist merge keeps the stored row ("first wins") and only adds artists it has not seen;
saved libraries are replaced per listener by that listener's latest snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.time import parse_instant


def _earliest_fetch(fetched: DataFrame) -> DataFrame:
    """Per artist id, the fetch with the earliest instant, then the lowest listener, then the lowest page.

    A fetch time that does not parse sorts last.
    """
    first = F.min(F.struct(F.col("fetched_at").isNull().alias("no_time"), "fetched_at", "listener_id", "page_no", "artist_name", "artist_genre")).alias("f")
    return fetched.groupBy("artist_id").agg(first).select(
        "artist_id", F.col("f.artist_name").alias("artist_name"), F.col("f.artist_genre").alias("artist_genre")
    )


def _latest_fetch(fetched: DataFrame) -> DataFrame:
    """Per artist id, the fetch with the latest instant, then the lowest listener, then the lowest page."""
    last = F.max(
        F.struct(
            "fetched_at",
            (-F.col("listener_id")).alias("neg_listener"),
            (-F.col("page_no")).alias("neg_page"),
            "artist_name",
            "artist_genre",
        )
    ).alias("f")
    return fetched.groupBy("artist_id").agg(last).select(
        "artist_id",
        F.col("f.artist_name").alias("fetched_name"),
        F.col("f.artist_genre").alias("fetched_genre"),
        F.col("f.fetched_at").alias("fetched_at"),
    )


def merge_artist_genres(current: DataFrame, fetched: DataFrame, now: dt.datetime | str) -> DataFrame:
    """Stored artists keep their name and genre (even a NULL one); new artists take their earliest fetch.

    Every row is restamped with `now`. Running it again on its own output with the same
    fetches gives the same rows.
    """
    stamp = F.lit(str(now)).cast("timestamp_ntz").alias("last_updated_datetime_utc")
    kept = current.select("artist_id", "artist_name", "artist_genre")
    added = _earliest_fetch(fetched).join(kept.select("artist_id"), "artist_id", "left_anti")
    return kept.unionByName(added).select("artist_id", "artist_name", "artist_genre", stamp)


def stale_artist_genres(current: DataFrame, fetched: DataFrame) -> DataFrame:
    """Stored artists whose name or genre differs from their latest lookup (NULL and '' differ)."""
    latest = _latest_fetch(fetched)
    joined = current.join(latest, "artist_id", "inner")
    differs = ~F.col("artist_name").eqNullSafe(F.col("fetched_name")) | ~F.col("artist_genre").eqNullSafe(
        F.col("fetched_genre")
    )
    return joined.filter(differs).select(
        "artist_id",
        F.col("artist_name").alias("stored_name"),
        "fetched_name",
        F.col("artist_genre").alias("stored_genre"),
        "fetched_genre",
        "fetched_at",
    )


def snapshots(saved_pages: DataFrame) -> DataFrame:
    """Each (listener, fetched_at_utc) snapshot once, with its instant."""
    return (
        saved_pages.select("listener_id", "fetched_at_utc")
        .distinct()
        .withColumn("snapshot_at", parse_instant(F.col("fetched_at_utc")))
    )


def snapshot_items(items: DataFrame) -> DataFrame:
    """Saved items with a track id, from page rows taken once each (repeated landings are copies)."""
    return items.filter(F.col("track_id").isNotNull()).dropDuplicates(
        ["listener_id", "fetched_at_utc", "page_no", "item_pos"]
    )


def latest_saved_tracks(saved_pages: DataFrame, items: DataFrame) -> DataFrame:
    """The saved-tracks table from each listener's latest snapshot, one row per track.

    Within the snapshot a track listed twice keeps its entry on the highest page, then the
    highest position. Listeners whose latest snapshot is empty have no rows.
    """
    snaps = snapshots(saved_pages)
    latest = snaps.groupBy("listener_id").agg(
        F.max(F.struct("snapshot_at", "fetched_at_utc")).alias("s")
    ).select("listener_id", F.col("s.fetched_at_utc").alias("fetched_at_utc"), F.col("s.snapshot_at").alias("snapshot_at"))
    chosen = snapshot_items(items).join(latest, ["listener_id", "fetched_at_utc"], "inner")
    best = F.max(F.struct("page_no", "item_pos", "song_name", "artist_name", "album_name", "added_at_utc")).alias("b")
    return chosen.groupBy("listener_id", "track_id", "snapshot_at").agg(best).select(
        "listener_id",
        "track_id",
        F.col("b.song_name").alias("song_name"),
        F.col("b.artist_name").alias("artist_name"),
        F.col("b.album_name").alias("album_name"),
        F.col("b.added_at_utc").alias("added_at_utc"),
        F.col("snapshot_at").alias("last_updated_datetime_utc"),
    )


def saved_library_changes(saved_pages: DataFrame, items: DataFrame) -> DataFrame:
    """Tracks added or removed between each pair of consecutive snapshots of a listener."""
    snaps = snapshots(saved_pages)
    w = Window.partitionBy("listener_id").orderBy("snapshot_at", "fetched_at_utc")
    pairs = snaps.select(
        "listener_id",
        "fetched_at_utc",
        "snapshot_at",
        F.lag("fetched_at_utc").over(w).alias("prev_fetched_at_utc"),
        F.lag("snapshot_at").over(w).alias("previous_at"),
    ).filter(F.col("prev_fetched_at_utc").isNotNull())
    ids = snapshot_items(items).select("listener_id", "fetched_at_utc", "track_id").distinct()
    later = ids.join(pairs, ["listener_id", "fetched_at_utc"], "inner").select(
        "listener_id", "snapshot_at", "previous_at", "track_id", F.lit(True).alias("in_later")
    )
    earlier = ids.withColumnRenamed("fetched_at_utc", "prev_fetched_at_utc").join(
        pairs, ["listener_id", "prev_fetched_at_utc"], "inner"
    ).select("listener_id", "snapshot_at", "previous_at", "track_id", F.lit(True).alias("in_earlier"))
    both = later.join(earlier, ["listener_id", "snapshot_at", "previous_at", "track_id"], "full_outer")
    return both.filter(F.col("in_later").isNull() | F.col("in_earlier").isNull()).select(
        "listener_id",
        "snapshot_at",
        "track_id",
        F.when(F.col("in_later").isNotNull(), "added").otherwise("removed").alias("change"),
        "previous_at",
    )


def saved_track_plays(saved: DataFrame, plays: DataFrame) -> DataFrame:
    """Per saved track: all plays of it by that listener, plays since it was saved, and its last play.

    Plays are inner-joined to the saved tracks (the small side) and reduced to one row per track
    before the counts are attached back to every saved track, so a heavily played track is
    never carried whole through an outer join.
    """
    keys = ["listener_id", "track_id"]
    s = saved.select(*keys, "added_at_utc")
    p = plays.filter(F.col("track_id").isNotNull()).select(*keys, "played_at_utc")
    counted = (
        p.join(s, keys, "inner")
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count_if(F.col("played_at_utc") >= F.col("added_at_utc")).alias("plays_since_added"),
            F.max("played_at_utc").alias("last_played_at"),
        )
    )
    return s.join(counted, keys, "left").select(
        *keys,
        "added_at_utc",
        F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays"),
        F.coalesce("plays_since_added", F.lit(0)).cast("bigint").alias("plays_since_added"),
        "last_played_at",
    )
