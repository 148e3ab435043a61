"""Reports over the listening fact table.

Every per-listener window here runs over rows already reduced to one per listener and day (or
per listener and track), so the sorted partitions stay small however skewed play volume is.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.numeric import MS_PER_MINUTE, minutes, round_div
from encore.functions.time import day_label, midnight, monday_of
from encore.operators import LISTENER


def daily_totals(fact: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Per key and local date: exact total milliseconds (NULL when every duration is NULL) and plays."""
    return fact.groupBy(*keys, "played_date").agg(
        F.sum("song_duration_ms").cast("bigint").alias("total_ms"),
        F.count(F.lit(1)).alias("plays"),
    )


def listening_trends(fact: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Daily minutes and the 7-active-day rolling mean, each with change and % change.

    'Previous' is the previous active date (no calendar fill). The rolling mean averages the
    non-NULL daily totals of this and up to 6 previous active dates and is rounded to hundredths
    before it is compared with the previous one. All rounding is half away from zero on exact
    integer quotients.
    """
    return trends_from_daily(daily_totals(fact, keys), keys)


def trends_from_daily(days: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """`listening_trends` from per-day totals (`keys`, played_date, total_ms)."""
    w = Window.partitionBy(*keys).orderBy("played_date")
    w7 = w.rowsBetween(-6, 0)
    hundredths = round_div(
        F.sum("total_ms").over(w7) * F.lit(100), F.count("total_ms").over(w7) * F.lit(MS_PER_MINUTE)
    )
    base = days.select(
        *keys,
        "played_date",
        "total_ms",
        F.lag("total_ms").over(w).alias("prev_ms"),
        hundredths.alias("avg_h"),
    ).withColumn("prev_avg_h", F.lag("avg_h").over(w))

    def pct(curr: Column, prev: Column) -> Column:
        return round_div((curr - prev) * F.lit(10000), prev).cast("double") / F.lit(100.0)

    daily = F.struct(
        F.lit("daily").alias("granularity"),
        minutes(F.col("total_ms")).alias("total_listening_mins"),
        minutes(F.col("total_ms") - F.col("prev_ms")).alias("change_in_mins"),
        pct(F.col("total_ms"), F.col("prev_ms")).alias("pct_change"),
    )
    rolling = F.struct(
        F.lit("rolling_7day").alias("granularity"),
        (F.col("avg_h").cast("double") / F.lit(100.0)).alias("total_listening_mins"),
        ((F.col("avg_h") - F.col("prev_avg_h")).cast("double") / F.lit(100.0)).alias("change_in_mins"),
        pct(F.col("avg_h"), F.col("prev_avg_h")).alias("pct_change"),
    )
    # Both series come from one pass over the per-day rows: two output rows per active date.
    return base.select(*keys, F.col("played_date").alias("period_start_date"), F.inline(F.array(daily, rolling))).select(
        *keys, "granularity", "period_start_date", "total_listening_mins", "change_in_mins", "pct_change"
    )


def _minutes_sum() -> Column:
    return minutes(F.sum("song_duration_ms").cast("bigint"))


def hour_of_week(fact: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Listening minutes per local weekday and hour; cells without plays are absent."""
    return (
        fact.groupBy(*keys, "played_at_day_of_week", "played_at_hour")
        .agg(_minutes_sum().alias("song_duration_mins"))
        .select(
            *keys,
            "played_at_day_of_week",
            day_label("played_at_day_of_week").alias("day_num"),
            "played_at_hour",
            "song_duration_mins",
        )
    )


def global_hour_of_week(fact: DataFrame) -> DataFrame:
    """All listeners together: plays, distinct listeners and minutes per local weekday and hour."""
    return (
        fact.groupBy(day_label("played_at_day_of_week").alias("day_num"), "played_at_hour")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.countDistinct("listener_id").alias("listeners"),
            _minutes_sum().alias("song_duration_mins"),
        )
    )


def all_streaks(fact: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Every maximal run of consecutive listening dates, numbered from 1, with the latest flagged.

    Gaps and islands: over distinct dates, date minus its ordinal is constant within a run.
    """
    dates = fact.select(*keys, "played_date").distinct()
    w = Window.partitionBy(*keys).orderBy("played_date")
    islands = dates.withColumn("island", F.date_sub("played_date", F.row_number().over(w).cast("int")))
    runs = islands.groupBy(*keys, "island").agg(
        F.min("played_date").alias("streak_start"),
        F.max("played_date").alias("streak_end"),
        F.count(F.lit(1)).alias("streak_length"),
    )
    wr = Window.partitionBy(*keys).orderBy("streak_start")
    wk = Window.partitionBy(*keys)
    return runs.select(
        *keys,
        F.row_number().over(wr).cast("bigint").alias("streak_group"),
        "streak_start",
        "streak_end",
        "streak_length",
        (F.col("streak_end") == F.max("streak_end").over(wk)).alias("is_latest"),
    )


def latest_streak(fact: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """The run holding each listener's latest listening date, however old it is."""
    return all_streaks(fact, keys).filter("is_latest").drop("is_latest")


def most_listened(fact: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Per song (name, artist name, link): plays, last date, least album and genre, and its artist's plays.

    The song's artist is its greatest artist_id; songs whose ids are all NULL are left out. Each
    aggregate may come from a different row. Plays are read once and reduced to one row per song
    and artist id, from which both counts follow.
    """
    song = ["song_name", "artist_name", "song_link"]
    per_id = fact.groupBy(*keys, *song, "artist_id").agg(
        F.min("album_name").alias("album_name"),
        F.min("artist_genre").alias("artist_genre"),
        F.count(F.lit(1)).alias("plays"),
        F.max("played_date").alias("last_date"),
    )
    of_artist = F.sum("plays").over(Window.partitionBy(*keys, "artist_id"))
    songs = per_id.withColumn("artist", F.struct("artist_id", of_artist.alias("plays"))).groupBy(*keys, *song).agg(
        F.min("album_name").alias("album_name"),
        F.min("artist_genre").alias("artist_genre"),
        F.sum("plays").alias("times_song_listened"),
        F.max("last_date").alias("song_last_listened_date"),
        F.max("artist").alias("artist"),
    )
    return songs.filter("artist.artist_id IS NOT NULL").select(
        *keys,
        "song_name",
        "artist_name",
        "album_name",
        "artist_genre",
        "song_link",
        "times_song_listened",
        F.col("artist.plays").alias("times_artist_listened"),
        "song_last_listened_date",
    )


def new_discoveries(fact: DataFrame, as_of: dt.date | str, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Artists first heard in the local calendar month of `as_of`, with plays, last play and a week bucket.

    Earlier history counts as the past, however old. A NULL artist id always looks new, with a
    count of 0. The bucket is the last play time when it falls in as_of's Monday-to-Sunday week,
    else 00:00 on the Sunday that ends the week of the last play. Plays are read once and reduced
    to one row per artist id and name.
    """
    as_of_col = F.lit(str(as_of)).cast("date")
    month_start = F.trunc(as_of_col, "month")
    this_month = F.col("played_date") >= month_start
    names = fact.filter(F.col("played_date") <= F.last_day(as_of_col)).groupBy(*keys, "artist_id", "artist_name").agg(
        F.min("played_date").alias("first_date"),
        F.count(F.when(this_month, F.col("artist_id"))).alias("plays"),
        F.max("played_date").alias("last_date"),
        F.max(F.when(this_month, F.col("played_at"))).alias("last_time"),
    )
    artist = Window.partitionBy(*keys, "artist_id")
    totals = names.select(
        *keys,
        "artist_id",
        "artist_name",
        "last_date",
        F.min("first_date").over(artist).alias("first_date"),
        F.sum("plays").over(artist).alias("times_listened"),
        F.max("last_time").over(artist).alias("last_listened_time"),
    )
    is_new = F.col("artist_id").isNull() | (F.col("first_date") >= month_start)
    this_monday = midnight(monday_of(as_of_col))
    last = F.col("last_listened_time")
    week_end_sunday = F.date_add(monday_of(F.to_date(last)), 6)
    return totals.filter(is_new & (F.col("last_date") >= month_start)).select(
        *keys,
        "artist_name",
        "artist_id",
        "times_listened",
        "last_listened_time",
        F.when(last >= this_monday, last).otherwise(midnight(week_end_sunday)).alias("current_week"),
    )


def recently_listened(fact: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Plain projection of the fact table for the recent-plays report (no filter, order or limit)."""
    return fact.select(
        *keys,
        "played_at_utc",
        "played_at",
        "song_name",
        "artist_name",
        "album_name",
        "artist_genre",
        "song_duration_mins",
        "song_link",
        "played_date",
        "last_updated_datetime",
    )


def monthly_listening(fact: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Per listener and local month: plays, minutes, active days, distinct tracks and artists, first-heard artists."""
    month = F.trunc("played_date", "month")
    by_month = fact.groupBy(*keys, month.alias("month_start")).agg(
        F.count(F.lit(1)).alias("plays"),
        _minutes_sum().alias("minutes"),
        F.countDistinct("played_date").alias("active_days"),
        F.countDistinct("track_id").alias("distinct_tracks"),
        F.countDistinct("artist_id").alias("active_artists"),
    )
    firsts = (
        fact.filter(F.col("artist_id").isNotNull())
        .groupBy(*keys, "artist_id")
        .agg(F.min("played_date").alias("first_date"))
        .groupBy(*keys, F.trunc("first_date", "month").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("new_artists"))
    )
    return by_month.join(firsts, [*keys, "month_start"], "left").select(
        *keys,
        "month_start",
        "plays",
        "minutes",
        "active_days",
        "distinct_tracks",
        "active_artists",
        F.coalesce("new_artists", F.lit(0)).cast("bigint").alias("new_artists"),
    )


def _longest_run(dates: Column) -> Column:
    """Length of the longest run of consecutive days in an array of distinct dates."""
    none = F.struct(F.lit(None).cast("date").alias("day"), F.lit(0).cast("bigint").alias("run"), F.lit(0).cast("bigint").alias("best"))

    def extend(so_far: Column, day: Column) -> Column:
        run = F.when(so_far["day"] == F.date_sub(day, 1), so_far["run"] + 1).otherwise(F.lit(1).cast("bigint"))
        return F.struct(day.alias("day"), run.alias("run"), F.greatest(so_far["best"], run).alias("best"))

    return F.aggregate(F.array_sort(dates), none, extend, lambda last: last["best"])


def yearly_recap(fact: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Per listener and local year: totals, top artist, song and genre, and the longest daily streak.

    Every play counts towards four items: its artist, song, genre and day. So the fact is read once, and a year is put
    together from one row per item. Only the days of a year, at most 366, are gathered in a list.
    """
    yk = [*keys, "played_at_year"]
    groups = {"artist": ["artist_name", "artist_id"], "song": ["song_name", "artist_name", "track_id"], "genre": ["artist_genre"], "day": []}

    def item(section: str, names: list[str]) -> Column:
        texts = [F.col(c) for c in names] + [F.lit(None).cast("string")] * (3 - len(names))
        day = F.when(F.lit(section == "day"), F.col("played_date"))
        return F.struct(F.lit(section).alias("section"), day.alias("day"), *[t.alias(f"name{i}") for i, t in enumerate(texts)])

    items = fact.select(*yk, "song_duration_ms", F.inline(F.array(*[item(*g) for g in groups.items()])))
    items = items.filter((F.col("section") != "genre") | (F.col("name0") != ""))
    names = ["name0", "name1", "name2"]
    counts = items.groupBy(*yk, "section", "day", *names).agg(F.count(F.lit(1)).alias("n"), F.sum("song_duration_ms").alias("ms"))
    # Most plays first, then names in order, missing ones last.
    order = F.struct(-F.col("n"), *[c for name in names for c in (F.col(name).isNull(), F.col(name))])

    def of(section: str, value: Column) -> Column:
        return F.when(F.col("section") == section, value)

    return counts.groupBy(*yk).agg(
        F.sum(of("day", F.col("n"))).alias("plays"),
        minutes(F.sum(of("day", F.col("ms")))).alias("minutes"),
        F.count("day").alias("active_days"),
        *[F.min_by("name0", of(section, order)).alias(f"top_{section}") for section in ("artist", "song", "genre")],
        _longest_run(F.collect_list("day")).alias("longest_streak"),
    )


def yearly_tracks(fact: DataFrame, years: Sequence[int], keys: Sequence[str] = LISTENER) -> DataFrame:
    """Per listener and local year, each distinct track with its first play, in first-play order.

    One grouped job covers every year. Ties on the first play break on track_id.
    """
    yk = [*keys, "played_at_year"]
    firsts = (
        fact.filter(F.col("track_id").isNotNull() & F.col("played_at_year").isin(list(years)))
        .groupBy(*yk, "track_id")
        .agg(
            F.min("played_at").alias("first_played_at"),
            F.max("song_name").alias("song_name"),
            F.max("artist_name").alias("artist_name"),
        )
    )
    w = Window.partitionBy(*yk).orderBy("first_played_at", "track_id")
    return firsts.select(
        *yk,
        F.row_number().over(w).cast("int").alias("position"),
        "track_id",
        "first_played_at",
        "song_name",
        "artist_name",
    )


def playlist_batches(
    tracks: DataFrame, size: int = 100, uri_prefix: str = "catalog:track:", keys: Sequence[str] = LISTENER
) -> DataFrame:
    """Cuts each yearly list into ordered batches of `size` track URIs, comma-joined.

    A batch holds at most `size` tracks, so collecting one batch's URIs is bounded.
    """
    yk = [*keys, "played_at_year"]
    batch_no = (F.floor((F.col("position") - 1) / F.lit(size)) + 1).cast("int")
    ordered = F.array_sort(F.collect_list(F.struct("position", "track_id")))
    return (
        tracks.withColumn("batch_no", batch_no)
        .groupBy(*yk, "batch_no")
        .agg(F.count(F.lit(1)).cast("int").alias("n_tracks"), ordered.alias("items"))
        .select(
            *yk,
            "batch_no",
            "n_tracks",
            F.array_join(F.transform("items", lambda x: F.concat(F.lit(uri_prefix), x["track_id"])), ",").alias("uris"),
        )
    )
