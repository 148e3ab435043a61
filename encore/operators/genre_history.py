"""Artists' genres over time, from dated lookups, and the genre that a play's artist had when it was played.

A play is matched to the latest lookup before it without comparing all pairs: within one artist's UTC day, plays and lookups
are sorted together, and what earlier days leave over is carried by one row per artist and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dated_lookups(fetched: DataFrame) -> DataFrame:
    """Usable artist lookups, one per artist and instant: that of the lowest listener, then the lowest page."""
    first = F.min(F.struct("listener_id", "page_no", "artist_genre")).alias("first")
    dated = fetched.filter(F.col("fetched_at").isNotNull()).groupBy("artist_id", "fetched_at").agg(first)
    return dated.select("artist_id", "fetched_at", F.col("first.artist_genre").alias("artist_genre"))


def genre_periods(lookups: DataFrame) -> DataFrame:
    """Periods of unchanged genre: `artist_id, artist_genre, valid_from, valid_to`, the end exclusive, NULL for the latest."""
    by_time = Window.partitionBy("artist_id").orderBy("fetched_at")
    # Days without a change leave one row each, so an artist looked up all the time is not sorted as a whole.
    day = [F.col("artist_id"), F.to_date("fetched_at").alias("day")]
    in_day = Window.partitionBy("artist_id", F.to_date("fetched_at")).orderBy("fetched_at")
    genre, before = F.struct("artist_genre"), F.lag(F.struct("artist_genre")).over(in_day)
    turns = lookups.withColumn("turn", before.isNull() | ~genre.eqNullSafe(before)).filter("turn").select(*day, "fetched_at", "artist_genre")
    before = F.lag(F.struct("artist_genre")).over(by_time)
    starts = turns.withColumn("turn", before.isNull() | ~genre.eqNullSafe(before)).filter("turn")
    return starts.select("artist_id", "artist_genre", F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(by_time).alias("valid_to"))


def genre_at_play(fact: DataFrame, lookups: DataFrame, genres: DataFrame) -> DataFrame:
    """Each play with the genre its artist had then, and the time of the lookup that says so.

    The latest lookup at or before the play counts, else the stored artist row (without a time), else the earliest later lookup.
    The source found first decides, even if its genre is NULL or empty.
    """
    play = ["listener_id", "played_at_utc", "artist_id"]
    no_lookup = F.lit(None).cast("struct<fetched_at: timestamp_ntz, artist_genre: string>")
    looked_up = lookups.select(
        F.lit(None).cast("bigint").alias("listener_id"), F.col("fetched_at").alias("played_at_utc"), "artist_id",
        F.struct("fetched_at", "artist_genre").alias("lookup"),
    )
    events = fact.select(*play, no_lookup.alias("lookup")).unionByName(looked_up).withColumn("day", F.to_date("played_at_utc"))
    # At one instant, lookups (without a listener) come first.
    in_day = Window.partitionBy("artist_id", "day").orderBy("played_at_utc", F.col("listener_id").isNotNull())
    same_day = events.withColumn("found", F.last("lookup", ignorenulls=True).over(in_day)).filter(F.col("listener_id").isNotNull())

    days = events.groupBy("artist_id", "day").agg(F.max("lookup").alias("last"))
    earlier = Window.partitionBy("artist_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("artist_id", "day", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    first = lookups.groupBy("artist_id").agg(F.min(F.struct("fetched_at", "artist_genre")).alias("first"))
    stored = genres.select("artist_id", F.struct(F.lit(None).cast("timestamp_ntz").alias("fetched_at"), "artist_genre").alias("stored"))

    found = same_day.join(carried.filter("carried IS NOT NULL"), ["artist_id", "day"], "left")
    found = found.join(stored, "artist_id", "left").join(first, "artist_id", "left")
    source = F.coalesce("found", "carried", "stored", "first")
    return found.select(*play, source["artist_genre"].alias("artist_genre"), source["fetched_at"].alias("genre_fetched_at"))
