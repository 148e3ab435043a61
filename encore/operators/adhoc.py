"""Parameterised questions over the raw stored tables (flagged plays are not removed here).

Date ranges bound `played_date_utc` inclusively, so they prune on a stored column. Top-k ties
break on the grouping columns ascending, NULLs last, text by code point.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.ranking import asc_nulls_last, top_k
from encore.operators import LISTENER


def _in_range(plays: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    return plays.filter(F.col("played_date_utc").between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")))


def _all_listeners(listeners: DataFrame, per_listener: DataFrame) -> DataFrame:
    """Every listener id of the listener table or of an aggregate keyed by listener_id."""
    ids = listeners.select("listener_id").distinct()
    return ids.join(per_listener, "listener_id", "full_outer")


def contains_term(c: str, term: str):
    """Case-insensitive substring match where '%' and '_' in the term act as wildcards; NULL never matches."""
    escaped = term.replace("\\", "\\\\")
    return F.col(c).ilike(f"%{escaped}%")


def date_range(plays: DataFrame, listeners: DataFrame) -> DataFrame:
    """First and last stored play time per listener; NULLs for listeners without plays."""
    spans = plays.groupBy("listener_id").agg(
        F.min("played_at_utc").alias("min_date"), F.max("played_at_utc").alias("max_date")
    )
    return _all_listeners(listeners, spans).select("listener_id", "min_date", "max_date")


def total_listens(plays: DataFrame, listeners: DataFrame, start, end) -> DataFrame:
    """Plays and distinct listening days in a range per listener; zeros when there are none."""
    counts = _in_range(plays, start, end).groupBy("listener_id").agg(
        F.count(F.lit(1)).alias("total_plays"), F.countDistinct("played_date_utc").alias("days_listened")
    )
    return _all_listeners(listeners, counts).select(
        "listener_id",
        F.coalesce("total_plays", F.lit(0)).cast("bigint").alias("total_plays"),
        F.coalesce("days_listened", F.lit(0)).cast("bigint").alias("days_listened"),
    )


def top_artists(plays: DataFrame, start, end, limit: int = 20, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Most played (artist_name, artist_id) per listener with play counts and distinct days."""
    group = ["artist_name", "artist_id"]
    counts = _in_range(plays, start, end).groupBy(*keys, *group).agg(
        F.count(F.lit(1)).alias("play_count"), F.countDistinct("played_date_utc").alias("days_played")
    )
    ranked = top_k(counts, keys, [F.col("play_count").desc(), *asc_nulls_last(group)], limit)
    return ranked.select(*keys, "rank", *group, "play_count", "days_played")


def top_songs(plays: DataFrame, start, end, limit: int = 20, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Most played (song_name, artist_name, track_id) per listener."""
    group = ["song_name", "artist_name", "track_id"]
    counts = _in_range(plays, start, end).groupBy(*keys, *group).agg(F.count(F.lit(1)).alias("play_count"))
    ranked = top_k(counts, keys, [F.col("play_count").desc(), *asc_nulls_last(group)], limit)
    return ranked.select(*keys, "rank", *group, "play_count")


def _with_genre(plays: DataFrame, genres: DataFrame) -> DataFrame:
    """Plays joined to a non-NULL, non-empty genre of their artist; others are dropped."""
    g = genres.select("artist_id", F.col("artist_genre").alias("genre")).filter(
        F.col("genre").isNotNull() & (F.col("genre") != "")
    )
    return plays.join(g, "artist_id", "inner")


def top_genres(plays: DataFrame, genres: DataFrame, start, end, limit: int = 20, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Most played genres per listener via each play's artist genre."""
    counts = _with_genre(_in_range(plays, start, end), genres).groupBy(*keys, "genre").agg(
        F.count(F.lit(1)).alias("play_count")
    )
    ranked = top_k(counts, keys, [F.col("play_count").desc(), F.col("genre").asc_nulls_last()], limit)
    return ranked.select(*keys, "rank", "genre", "play_count")


def plays_by_date(plays: DataFrame, start, end, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Plays per UTC day in a range; days without plays are absent."""
    return (
        _in_range(plays, start, end)
        .groupBy(*keys, F.col("played_date_utc").alias("date"))
        .agg(F.count(F.lit(1)).alias("play_count"))
    )


def recent_tracks(
    plays: DataFrame, start, end, limit: int = 20, term: str | None = None, keys: Sequence[str] = LISTENER
) -> DataFrame:
    """Newest plays per listener in a range, optionally only artists whose name contains `term`."""
    rows = _in_range(plays, start, end)
    if term:
        rows = rows.filter(contains_term("artist_name", term))
    order = [F.col("played_at_utc").desc(), *asc_nulls_last(["song_name", "artist_name"])]
    ranked = top_k(rows, keys, order, limit)
    return ranked.select(*keys, "rank", "played_at_utc", "played_date_utc", "song_name", "artist_name")


def artist_genre_lookup(genres: DataFrame, term: str) -> DataFrame:
    """Artists whose name contains `term` in any case (with % and _ wildcards) or whose id equals it."""
    return genres.filter(contains_term("artist_name", term) | (F.col("artist_id") == F.lit(term))).select(
        "artist_id", "artist_name", "artist_genre"
    )


def global_top_artists(plays: DataFrame, start, end, limit: int = 100) -> DataFrame:
    """Across all listeners: the most played artist ids in a range with plays and distinct listeners."""
    counts = (
        _in_range(plays, start, end)
        .filter(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.countDistinct("listener_id").alias("listeners"),
            F.min("artist_name").alias("artist_name"),
        )
    )
    ranked = top_k(counts, [], [F.col("plays").desc(), F.col("artist_id").asc()], limit)
    return ranked.select("rank", "artist_id", "artist_name", "plays", "listeners")


def artist_reach(plays: DataFrame) -> DataFrame:
    """Exact plays, distinct listeners and first and last play per artist id over all history."""
    return (
        plays.filter(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.countDistinct("listener_id").alias("listeners"),
            F.min("played_at_utc").alias("first_played_at"),
            F.max("played_at_utc").alias("last_played_at"),
        )
    )


def approx_artist_reach(plays: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact plays and HyperLogLog++ distinct listeners per artist id (relative error about `rsd`)."""
    return (
        plays.filter(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.approx_count_distinct("listener_id", rsd).cast("bigint").alias("listeners_approx"),
        )
    )


def approx_distinct_tracks(plays: DataFrame, rsd: float = 0.01, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Per listener and UTC year: exact plays and an approximate count of distinct tracks."""
    return plays.groupBy(*keys, F.year("played_date_utc").alias("year")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.approx_count_distinct("track_id", rsd).cast("bigint").alias("tracks_approx"),
    )


def global_genre_share(plays: DataFrame, genres: DataFrame) -> DataFrame:
    """Per UTC month and genre: plays, distinct listeners and the genre's share of the month's plays."""
    per_genre = (
        _with_genre(plays, genres)
        .groupBy(F.trunc("played_date_utc", "month").alias("month_start"), "genre")
        .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("listener_id").alias("listeners"))
    )
    month_total = F.sum("plays").over(Window.partitionBy("month_start"))
    return per_genre.select(
        "month_start", "genre", "plays", "listeners", (F.col("plays") / month_total).cast("double").alias("share")
    )


def summary_week_start(as_of) -> dt.date:
    """The Monday of the week before that of `as_of`."""
    day = dt.date.fromisoformat(str(as_of)[:10])
    return day - dt.timedelta(days=day.weekday() + 7)


def weekly_summary(plays: DataFrame, genres: DataFrame, as_of, limit: int = 20, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Figures for the Monday-to-Sunday week before the week of `as_of`, one row per figure.

    Sections: 'total' (plays, days), 'artist', 'song', 'genre' (top `limit` each) and 'day'
    (plays per date). These are the numbers a weekly digest is written from.
    """
    week_start = F.lit(summary_week_start(as_of))
    week = plays.filter(F.col("played_date_utc").between(week_start, F.date_add(week_start, 6)))
    names = ["artist_name", "artist_id", "song_name", "track_id"]
    counts = week.groupBy(*keys, "played_date_utc", *names).agg(F.count(F.lit(1)).alias("n"))
    genre = F.when(F.col("artist_genre") != "", F.col("artist_genre")).alias("genre")
    known = counts.join(genres.select("artist_id", genre), "artist_id", "left")

    def item(section: str, label: Column, *ties: str) -> Column:
        """What a play counts towards; `ties` tell items with the same label apart and order them."""
        more = [F.col(c) for c in ties] + [F.lit(None).cast("string")] * (2 - len(ties))
        return F.struct(F.lit(section).alias("section"), label.alias("label"), more[0].alias("tie1"), more[1].alias("tie2"))

    date = F.date_format("played_date_utc", "yyyy-MM-dd")
    items = F.array(
        item("total", F.lit("plays")),
        item("artist", F.col("artist_name"), "artist_id"),
        item("song", F.col("song_name"), "artist_name", "track_id"),
        item("genre", F.col("genre")),
        item("day", date),
    )
    found = known.select(*keys, "n", F.inline(items)).filter((F.col("section") != "genre") | F.col("label").isNotNull())
    sums = found.groupBy(*keys, "section", "label", "tie1", "tie2").agg(F.sum("n").alias("value"))
    # Days keep their order and all count; the other sections list the most played first.
    most_played = F.when(F.col("section") != "day", -F.col("value"))
    order = Window.partitionBy(*keys, "section").orderBy(most_played, *asc_nulls_last(["label", "tie1", "tie2"]))
    ranked = sums.withColumn("rank", F.row_number().over(order)).filter((F.col("rank") <= limit) | F.col("section").isin("total", "day"))
    # The last day's rank is the number of days.
    days = F.struct(F.lit("total").alias("section"), F.lit(2).alias("rank"), F.lit("days").alias("label"), F.col("rank").cast("bigint").alias("value"))
    own = F.struct("section", "rank", "label", "value")
    last_day = (F.col("section") == "day") & (F.col("rank") == F.max("rank").over(Window.partitionBy(*keys, "section")))
    rows = ranked.withColumn("last_day", last_day).select(*keys, F.inline(F.when(F.col("last_day"), F.array(own, days)).otherwise(F.array(own))))
    return rows.select(*keys, week_start.alias("week_start"), "section", "rank", "label", "value")


def missing_genre_artists(plays: DataFrame, genres: DataFrame) -> DataFrame:
    """Artist ids heard in stored plays that the artist dimension lacks, with plays and listeners.

    Plays are reduced per artist before the anti join, so only one row per artist is compared.
    """
    per_artist = (
        plays.filter(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(
            F.min("artist_name").alias("artist_name"),
            F.count(F.lit(1)).alias("plays"),
            F.countDistinct("listener_id").alias("listeners"),
            F.max("played_at_utc").alias("last_played_at"),
        )
    )
    return per_artist.join(genres.select("artist_id"), "artist_id", "left_anti").select(
        "artist_id", "artist_name", "plays", "listeners", "last_played_at"
    )


def listener_activity_summary(plays: DataFrame, listeners: DataFrame) -> DataFrame:
    """One overview row per listener over the raw play table; zeros for listeners without plays."""
    stats = plays.groupBy("listener_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.min("played_at_utc").alias("first_played_at"),
        F.max("played_at_utc").alias("last_played_at"),
        F.countDistinct("played_date_utc").alias("active_days"),
        F.countDistinct("track_id").alias("distinct_tracks"),
        F.countDistinct("artist_id").alias("distinct_artists"),
        F.count_if(F.col("song_duration_ms").isNull()).alias("null_duration_plays"),
    )

    def zero(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return _all_listeners(listeners, stats).select(
        "listener_id",
        zero("plays"),
        "first_played_at",
        "last_played_at",
        zero("active_days"),
        zero("distinct_tracks"),
        zero("distinct_artists"),
        zero("null_duration_plays"),
    )


def artist_name_variants(plays: DataFrame) -> DataFrame:
    """Artist ids stored under two or more distinct names (a play names its album's artist)."""
    pairs = plays.filter(F.col("artist_id").isNotNull()).groupBy("artist_id", "artist_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        pairs.groupBy("artist_id")
        .agg(F.array_sort(F.collect_list("artist_name")).alias("names"), F.sum("n").cast("bigint").alias("plays"))
        .filter(F.size("names") >= 2)
    )


def genre_coverage(plays_kept: DataFrame, genres: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Per listener: plays without an artist row, with a NULL genre, an empty genre, or a genre."""
    g = genres.select("artist_id", "artist_genre", F.lit(True).alias("has_row"))
    joined = plays_kept.select(*keys, "artist_id").join(g, "artist_id", "left")
    has_row = F.col("has_row").isNotNull()
    return joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(~has_row).alias("no_artist_row"),
        F.count_if(has_row & F.col("artist_genre").isNull()).alias("null_genre"),
        F.count_if(has_row & (F.col("artist_genre") == "")).alias("empty_genre"),
        F.count_if(has_row & (F.col("artist_genre") != "")).alias("with_genre"),
    )


def excluded_play_audit(excluded: DataFrame, plays: DataFrame) -> DataFrame:
    """Per distinct flagged key: number of flags, whether it names a stored play, first flag time.

    The play table is only semi-joined against the flagged keys (the small side), so it is
    scanned for its key columns and never shuffled whole when the flags fit a broadcast.
    """
    keys = ["listener_id", "played_at_utc"]
    flags = excluded.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("flags"), F.min("flagged_at_utc").alias("first_flagged_at")
    )
    matched = plays.select(*keys).join(flags.select(*keys), keys, "left_semi").distinct()
    return flags.join(matched.withColumn("matched", F.lit(True)), keys, "left").select(
        *keys, "flags", F.coalesce("matched", F.lit(False)).alias("matched"), "first_flagged_at"
    )
