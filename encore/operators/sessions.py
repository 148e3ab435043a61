"""Sittings of uninterrupted listening.

Plays are sorted only within one listener's UTC day. How the days of a listener join up follows from one row per
day, so no sort ever holds a listener's whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.numeric import minutes
from encore.operators import LISTENER

GAP_MINUTES = 30


def _within(earlier, later, gap_minutes: float):
    return F.timestamp_diff("MICROSECOND", earlier, later) <= F.lit(round(gap_minutes * 60_000_000))


def number_sessions(plays: DataFrame, gap_minutes: float = GAP_MINUTES, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Each play with its `session_no`, from 1 in time order for every listener.

    A play belongs to the session of the play before it if it comes at most `gap_minutes` later.
    """
    day = [*keys, "utc_day"]
    dated = plays.withColumn("utc_day", F.to_date("played_at_utc"))
    in_day = Window.partitionBy(*day).orderBy("played_at_utc")
    before = F.lag("played_at_utc").over(in_day)
    opens = F.when(before.isNotNull() & ~_within(before, F.col("played_at_utc"), gap_minutes), 1).otherwise(0)
    # Sessions opened earlier the same day, not counting the one that the day begins with.
    placed = dated.withColumn("opens", opens).withColumn("opened", F.sum("opens").over(in_day))

    days = placed.groupBy(*day).agg(
        F.min("played_at_utc").alias("first"), F.max("played_at_utc").alias("last"), F.max("opened").alias("opened_in_day")
    )
    by_day = Window.partitionBy(*keys).orderBy("utc_day")
    joins = F.coalesce(_within(F.lag("last").over(by_day), F.col("first"), gap_minutes), F.lit(False))
    days = days.withColumn("begins", F.when(joins, 0).otherwise(1))
    total = F.sum(F.col("begins") + F.col("opened_in_day")).over(by_day)
    days = days.select(*day, (total - F.col("opened_in_day")).alias("first_session"))
    return placed.join(days, day).withColumn("session_no", F.col("first_session") + F.col("opened")).drop(
        "utc_day", "opens", "opened", "first_session"
    )


def listening_sessions(fact: DataFrame, gap_minutes: float = GAP_MINUTES, keys: Sequence[str] = LISTENER) -> DataFrame:
    """One row per session: first and last play, plays, minutes (NULL if no play has a duration), distinct tracks and artists."""
    plays = fact.select(*keys, "played_at_utc", "song_duration_ms", "track_id", "artist_id")
    return (
        number_sessions(plays, gap_minutes, keys)
        .groupBy(*keys, "session_no")
        .agg(
            F.min("played_at_utc").alias("started_at_utc"),
            F.max("played_at_utc").alias("ended_at_utc"),
            F.count(F.lit(1)).alias("plays"),
            minutes(F.sum("song_duration_ms")).alias("minutes"),
            F.countDistinct("track_id").alias("tracks"),
            F.countDistinct("artist_id").alias("artists"),
        )
    )
