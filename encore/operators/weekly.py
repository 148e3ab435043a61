"""Week-over-week changes per listener, and the weekly chart of all listeners.

Weeks run from Monday to Sunday on the UTC date of the play.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.ranking import top_k
from encore.functions.time import monday_of
from encore.operators import LISTENER
from encore.operators.adhoc import summary_week_start

CHART_SIZE = 100
WEEK = 7


def weekly_changes(plays: DataFrame, genres: DataFrame, as_of, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Plays of each artist, song and genre in the week before that of `as_of`, beside those of the week before.

    One row per listener, section and item heard in either week, and two totals: plays and days with plays. Plays are
    scanned once and counted per artist and track before each count is handed to its sections. Days are kept as one bit per
    date, so they need no distinct count.
    """
    week_start = F.lit(summary_week_start(as_of))
    day = F.datediff("played_date_utc", F.date_sub(week_start, WEEK))
    both = plays.filter(F.col("played_date_utc").between(F.date_sub(week_start, WEEK), F.date_add(week_start, WEEK - 1)))
    counts = both.groupBy(*keys, "artist_id", "track_id").agg(
        F.count_if(day >= WEEK).alias("value"),
        F.count_if(day < WEEK).alias("previous_value"),
        F.bit_or(F.call_function("shiftleft", F.lit(1), day)).alias("dates"),
        F.min("artist_name").alias("artist_name"),
        F.min("song_name").alias("song_name"),
    )
    genre = F.when(F.col("artist_genre") != "", F.col("artist_genre"))
    known = counts.join(genres.select("artist_id", genre.alias("genre")), "artist_id", "left")

    def item(section: str, value: Column, label: Column) -> Column:
        return F.struct(F.lit(section).alias("section"), value.alias("item"), label.alias("name"))

    items = F.array(
        item("total", F.lit("plays"), F.lit("plays")),
        item("total", F.lit("days"), F.lit("days")),
        item("artist", F.col("artist_id"), F.col("artist_name")),
        item("song", F.col("track_id"), F.col("song_name")),
        item("genre", F.col("genre"), F.col("genre")),
    )
    found = known.select(*keys, "value", "previous_value", "dates", F.inline(items)).filter(F.col("item").isNotNull())
    sums = found.groupBy(*keys, "section", "item").agg(
        F.min("name").alias("label"), F.sum("value").alias("plays"), F.sum("previous_value").alias("before"), F.bit_or("dates").alias("dates")
    )
    days = (F.col("section") == "total") & (F.col("item") == "days")
    this_week = F.bit_count(F.call_function("shiftright", F.col("dates"), F.lit(WEEK)))
    value = F.when(days, this_week).otherwise(F.col("plays")).cast("bigint")
    previous = F.when(days, F.bit_count("dates") - this_week).otherwise(F.col("before")).cast("bigint")
    return sums.select(
        *keys, week_start.alias("week_start"), "section", "item", "label",
        value.alias("value"), previous.alias("previous_value"), (value - previous).alias("change"),
    )


def weekly_charts(plays: DataFrame, limit: int = CHART_SIZE) -> DataFrame:
    """The `limit` most played tracks of every week, with last week's rank, best rank and weeks on the chart so far.

    Only `limit` rows a week go on to the comparison between weeks.
    """
    heard = plays.filter(F.col("track_id").isNotNull() & F.col("played_date_utc").isNotNull())
    per_week = heard.groupBy(monday_of("played_date_utc").alias("week_start"), "track_id").agg(
        F.min("song_name").alias("song_name"),
        F.min("artist_name").alias("artist_name"),
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("listener_id").alias("listeners"),
    )
    chart = top_k(per_week, ["week_start"], [F.col("plays").desc(), F.col("track_id").asc()], limit)
    by_week = Window.partitionBy("track_id").orderBy("week_start")
    so_far = by_week.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    follows = F.lag("week_start").over(by_week) == F.date_sub("week_start", WEEK)
    return chart.select(
        "week_start", "rank", "track_id", "song_name", "artist_name", "plays", "listeners",
        F.when(follows, F.lag("rank").over(by_week)).alias("previous_rank"),
        F.min("rank").over(so_far).alias("peak_rank"),
        F.count(F.lit(1)).over(so_far).alias("weeks_on_chart"),
    )
