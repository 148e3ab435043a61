"""Materialising the marts: the fact table, its dimensions, daily totals, trends and report views.

The fact and the play dimension are stored by UTC day of the play (`play_day`), like the play
table, so a load that touched a few days rewrites only those days of the marts. Daily totals
(one row per listener and local date, by local month) are what the trends are computed from,
so refreshing trends never rescans the fact. A full build writes everything; an incremental
refresh after a batch rewrites only what the batch can have changed. Reports are views over
the stored fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.numeric import minutes
from encore.functions.time import DEFAULT_TZ, to_local
from encore.operators import marts, reports
from encore.plans import stores
from encore.session import few_listing_tasks, staged
from encore.sources import storage
from encore.sources.layout import FILE_OPTIONS, cluster_by_day

DAY = "play_day"
MONTH = "month"
# Flags and artists up to so many rows are sent to every task when the fact is built, so that plays stay where they are.
SMALL_ROWS = 1_000_000

REPORT_VIEWS = (
    "rpt_hour_of_week",
    "rpt_listening_streaks",
    "rpt_most_listened",
    "rpt_new_discovers",
    "rpt_recently_listened",
)


def _write_by_day(df: DataFrame, path: str, dynamic: bool, clustered: bool = True) -> None:
    """Write rows by UTC day. Those of a stored table by day lie together already (`clustered`) and are not shuffled."""
    staged = df.withColumn(DAY, F.date_format("played_at_utc", "yyyy-MM-dd"))
    writer = (staged if clustered else cluster_by_day(staged, DAY)).write.options(**FILE_OPTIONS).partitionBy(DAY)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.mode("overwrite").parquet(path)


def _write_fact(
    plays: DataFrame, excluded: DataFrame, genres: DataFrame, base: str, tz: str, dynamic: bool = False, clustered: bool = True
) -> None:
    """Write the fact of some plays by UTC day; `clustered` plays come from a table that is stored by day.

    Others are clustered before the fact's further columns are added. Only with many flags or artists do the joins deal
    out the plays anew, so then they are clustered last.
    """
    flags, artists = excluded.select("listener_id", "played_at_utc").distinct(), genres.select("artist_id", "artist_genre")
    small = all(df.count() <= SMALL_ROWS for df in (excluded, genres))
    if small:
        flags, artists = F.broadcast(flags), F.broadcast(artists)
        plays = plays if clustered else cluster_by_day(plays.withColumn(DAY, F.to_date("played_at_utc")), DAY)
    _write_by_day(marts.listening_fact(plays, flags, artists, tz), f"{base}/fct_listening_activity", dynamic, clustered=small)


def _write_daily(totals: DataFrame, path: str, dynamic: bool) -> None:
    staged = totals.withColumn(MONTH, F.date_format("played_date", "yyyy-MM"))
    writer = staged.hint("rebalance", F.col(MONTH)).write.partitionBy(MONTH)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.mode("overwrite").parquet(path)


def _write_trends(spark: SparkSession, base: str) -> None:
    daily = spark.read.parquet(f"{base}/daily_totals").drop(MONTH)
    reports.trends_from_daily(daily).write.mode("overwrite").parquet(f"{base}/fct_listening_activity_trends")


def _views(spark: SparkSession, base: str, as_of) -> dict[str, DataFrame]:
    stored_fact = read_fact(spark, base)
    with few_listing_tasks(spark):
        songs = spark.read.parquet(f"{base}/dim_songs").drop(DAY)
    result = {
        "dim_songs": songs,
        "dim_genres": spark.read.parquet(f"{base}/dim_genres"),
        "fct_listening_activity": stored_fact,
        "fct_listening_activity_trends": spark.read.parquet(f"{base}/fct_listening_activity_trends"),
        "rpt_hour_of_week": reports.hour_of_week(stored_fact),
        "rpt_listening_streaks": reports.latest_streak(stored_fact),
        "rpt_most_listened": reports.most_listened(stored_fact),
        "rpt_new_discovers": reports.new_discoveries(stored_fact, as_of),
        "rpt_recently_listened": reports.recently_listened(stored_fact),
    }
    for name in REPORT_VIEWS:
        result[name].createOrReplaceTempView(name)
    return result


def build_marts(
    spark: SparkSession,
    plays: DataFrame,
    excluded: DataFrame,
    genres: DataFrame,
    out: str,
    as_of,
    tz: str = DEFAULT_TZ,
    clustered: bool = False,
) -> dict[str, DataFrame]:
    """Write dim_songs, dim_genres, the fact, daily totals and trends under `out`, in full.

    Say `clustered` if `plays` come from the play table, which is stored by day; they are then not shuffled.

    Returns every mart by name: the tables read back from storage and the five report views
    over the stored fact, which are also registered as temporary views.
    """
    base = out.rstrip("/")
    _write_fact(plays, excluded, genres, base, tz, clustered=clustered)
    stored_fact = read_fact(spark, base)
    _write_by_day(marts.play_dimension_from_fact(stored_fact), f"{base}/dim_songs", dynamic=False)
    marts.localize_genres(genres, tz).write.mode("overwrite").parquet(f"{base}/dim_genres")
    _write_daily(reports.daily_totals(stored_fact), f"{base}/daily_totals", dynamic=False)
    _write_trends(spark, base)
    return _views(spark, base, as_of)


def _read_partitions(spark: SparkSession, path: str, column: str, values: list[str]) -> DataFrame | None:
    folders = [f"{path}/{column}={v}" for v in sorted(set(values))]
    present = [f for f in folders if storage.exists(f)]
    if not present:
        return None
    return spark.read.option("basePath", path).parquet(*present)


def refresh_marts(
    spark: SparkSession,
    store: str,
    days: list[str],
    new_artists: DataFrame,
    excluded: DataFrame,
    genres: DataFrame,
    out: str,
    as_of,
    tz: str = DEFAULT_TZ,
) -> dict[str, DataFrame]:
    """Bring marts built by `build_marts` up to date after a load that touched `days` (UTC days).

    Rewritten: the fact and play dimension for those days and for every day holding a play of
    an artist the load added to the dimension (its genre is new); the daily totals of the
    local dates those rows fall on; the trends (from daily totals); the artist dimension.
    Changes to the exclusion list are applied by `refresh_exclusions`.
    """
    base = out.rstrip("/")
    # Most loads add no artist; only then is the play table's artist column scanned.
    extra = [] if new_artists.isEmpty() else stores.days_with_artists(spark, store, new_artists)
    affected = sorted(set(days) | set(extra))
    plays = stores.read_days(spark, store, affected).select(*stores.STORED)
    _write_fact(plays, excluded, genres, base, tz, dynamic=True)
    written = _read_partitions(spark, f"{base}/fct_listening_activity", DAY, affected)
    if written is None:
        return _views(spark, base, as_of)
    written = written.select("listener_id", *marts.FACT_COLUMNS)
    _write_by_day(marts.play_dimension_from_fact(written), f"{base}/dim_songs", dynamic=True)
    marts.localize_genres(genres, tz).write.mode("overwrite").parquet(f"{base}/dim_genres")
    _refresh_totals(spark, base, {str(r[0]) for r in written.select("played_date").distinct().collect()})
    return _views(spark, base, as_of)


def _around(spark: SparkSession, base: str, local_dates: set[str]) -> DataFrame | None:
    """Stored fact rows of the given local dates, read from the UTC days that can hold them."""
    span = {(dt.date.fromisoformat(d) + dt.timedelta(days=k)).isoformat() for d in local_dates for k in (-1, 0, 1)}
    rows = _read_partitions(spark, f"{base}/fct_listening_activity", DAY, sorted(span))
    wanted = F.col("played_date").isin([dt.date.fromisoformat(d) for d in local_dates])
    return rows if rows is None else rows.filter(wanted).select("listener_id", *marts.FACT_COLUMNS)


def _refresh_totals(spark: SparkSession, base: str, local_dates: set[str]) -> None:
    """Recompute the daily totals of some local dates from the stored fact, and the trends from all totals."""
    if not local_dates:
        return
    fresh = reports.daily_totals(_around(spark, base, local_dates))
    months = sorted({d[:7] for d in local_dates})
    old = _read_partitions(spark, f"{base}/daily_totals", MONTH, months)
    others = ~F.col("played_date").isin([dt.date.fromisoformat(d) for d in local_dates])
    merged = staged(fresh if old is None else old.drop(MONTH).filter(others).unionByName(fresh), "daily-totals")
    _write_daily(merged, f"{base}/daily_totals", dynamic=True)
    left = {r[0] for r in merged.select(F.date_format("played_date", "yyyy-MM")).distinct().collect()}
    _empty_partitions(spark, f"{base}/daily_totals", MONTH, set(months) - left)
    _write_trends(spark, base)


def _empty_partitions(spark: SparkSession, path: str, column: str, values: set[str]) -> None:
    """Replace stored partitions by empty ones; a dynamic overwrite leaves partitions without new rows as they were."""
    for value in sorted(values):
        folder = f"{path}/{column}={value}"
        if storage.exists(folder):
            stored = spark.read.parquet(folder)
            spark.createDataFrame([], stored.schema).write.mode("overwrite").parquet(folder)


def refresh_exclusions(
    spark: SparkSession, store: str, applied: DataFrame, excluded: DataFrame, genres: DataFrame, out: str, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Bring marts built with the flags in `applied` in line with those in `excluded`; the play table stays as it is.

    Only the UTC days of plays whose flag is new or gone are rewritten in the fact and the play dimension. Their local
    dates' totals follow, and the trends from them, later days included. Returns a row per listener and local date with a
    play hidden or shown again: visible plays and minutes before and after.
    """
    base, key = out.rstrip("/"), ["listener_id", "played_at_utc"]
    old, new = (flags.select(*key).distinct() for flags in (applied, excluded))
    changed = staged(old.join(new, key, "left_anti").unionByName(new.join(old, key, "left_anti")), "changed-flags")
    days = stores.days_of(changed)
    plays = stores.read_days(spark, store, days).select(*stores.STORED)
    local = F.to_date(to_local("played_at_utc", tz)).alias("played_date")
    touched = staged(plays.join(changed, key, "left_semi").select("listener_id", "played_at_utc", local), "changed-plays")
    date = ["listener_id", "played_date"]
    dates = {str(r[0]) for r in touched.select("played_date").distinct().collect()}

    def totals(name: str) -> DataFrame:
        """What is visible on the changed dates now, written down before the next step changes it."""
        rows = _around(spark, base, dates) if dates else None
        rows = read_fact(spark, base).limit(0) if rows is None else rows
        per_date = reports.daily_totals(rows.join(touched.select(*date).distinct(), date, "left_semi"))
        return staged(per_date.select(*date, F.col("plays").alias(f"plays_{name}"), minutes(F.col("total_ms")).alias(f"minutes_{name}")), name)

    before = totals("before")
    if dates:
        affected = stores.days_of(touched)
        plays = stores.read_days(spark, store, affected).select(*stores.STORED)
        shown = stores.days_of(marts.exclude_plays(plays, excluded))
        _write_fact(plays, excluded, genres, base, tz, dynamic=True)
        visible = _read_partitions(spark, f"{base}/fct_listening_activity", DAY, shown)
        if visible is not None:
            _write_by_day(marts.play_dimension_from_fact(visible), f"{base}/dim_songs", dynamic=True)
        for table in ("fct_listening_activity", "dim_songs"):
            _empty_partitions(spark, f"{base}/{table}", DAY, set(affected) - set(shown))
        _refresh_totals(spark, base, dates)
    found = touched.select(*date).distinct().join(before, date, "left").join(totals("after"), date, "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("plays_before", "plays_after")]
    return found.select(*date, *counts, "minutes_before", "minutes_after")


def marts_for_checks(
    spark: SparkSession, plays: DataFrame, excluded: DataFrame, genres: DataFrame, scratch: str, as_of, tz: str = DEFAULT_TZ
) -> dict[str, DataFrame]:
    """Every mart by name for checking, with the fact written once (unpartitioned) to `scratch`.

    The other marts are derived from the stored fact or the inputs without being written.
    """
    marts.listening_fact(plays, excluded, genres, tz).write.parquet(f"{scratch}/fact")
    stored_fact = spark.read.parquet(f"{scratch}/fact")
    return {
        "dim_songs": marts.play_dimension_from_fact(stored_fact),
        "dim_genres": marts.localize_genres(genres, tz),
        "fct_listening_activity": stored_fact,
        "fct_listening_activity_trends": reports.listening_trends(stored_fact),
        "rpt_hour_of_week": reports.hour_of_week(stored_fact),
        "rpt_listening_streaks": reports.latest_streak(stored_fact),
        "rpt_most_listened": reports.most_listened(stored_fact),
        "rpt_new_discovers": reports.new_discoveries(stored_fact, as_of),
        "rpt_recently_listened": reports.recently_listened(stored_fact),
    }


def read_marts(spark: SparkSession, out: str, as_of) -> dict[str, DataFrame]:
    """Every mart by name from a folder written by `build_marts` (reports as views over the fact)."""
    return _views(spark, out.rstrip("/"), as_of)


def read_fact(spark: SparkSession, out: str) -> DataFrame:
    """The stored fact table with its columns in their declared order."""
    with few_listing_tasks(spark):
        df = spark.read.parquet(f"{out.rstrip('/')}/fct_listening_activity")
    return df.select("listener_id", *marts.FACT_COLUMNS)
