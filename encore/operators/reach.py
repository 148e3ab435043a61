"""Listeners per artist for any range of dates, from stored summaries.

A summary row holds an artist's plays on one UTC date and a sketch of who played it. Sketches of several days merge into one
for the whole range, so no question about a range needs the plays again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A sketch of 2**14 slots is off by 0.8 % on average; small ones are nearly exact and small in size.
SKETCH_BITS = 14
WINDOW_DAYS = 28


def artist_day_summaries(plays: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Plays and a sketch of listeners for every artist and UTC date; plays without either are left out."""
    usable = plays.filter(F.col("artist_id").isNotNull() & F.col("played_date_utc").isNotNull())
    return usable.groupBy("artist_id", "played_date_utc").agg(
        F.count(F.lit(1)).alias("plays"), F.hll_sketch_agg("listener_id", F.lit(sketch_bits)).alias("listeners")
    )


def merge_summaries(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """Summary rows with equal keys as one."""
    return summaries.groupBy(*keys).agg(F.sum("plays").alias("plays"), F.hll_union_agg("listeners").alias("listeners"))


def listeners_between(summaries: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Per artist, plays and about how many listeners from `start` to `end`, both included."""
    dates = F.col("played_date_utc").between(*[F.lit(str(d)).cast("date") for d in (start, end)])
    return _counted(merge_summaries(summaries.filter(dates), ["artist_id"]), ["artist_id"])


def artist_monthly_listeners(summaries: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Per artist and Sunday, plays and about how many listeners in the `days` dates that end on it.

    Each summary row counts towards every Sunday whose window holds its date.
    """
    date = F.col("played_date_utc")
    first = F.date_add(date, F.pmod(F.lit(8) - F.dayofweek(date), F.lit(7)))
    last = F.date_add(date, days - 1)
    sundays = F.when(first <= last, F.sequence(first, last, F.expr("interval 7 days")))
    windows = summaries.withColumn("period_end", F.explode(sundays))
    keys = ["artist_id", "period_end"]
    return _counted(merge_summaries(windows, keys), keys)


def _counted(merged: DataFrame, keys: list[str]) -> DataFrame:
    return merged.select(*keys, "plays", F.hll_sketch_estimate("listeners").alias("listeners_approx"))
