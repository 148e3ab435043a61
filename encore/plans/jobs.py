"""One job per report or load, each a function of (spark, warehouse) returning a DataFrame.

`warehouse` is the folder holding the stored tables (`<name>.parquet`). Parameters default to
the values a scheduled run uses; pass others by keyword.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.time import DEFAULT_TZ
from encore.operators import (
    adhoc, affinity, archive, dimensions, genre_history, ingest, marts, quality, reach, reconciliation, reports, sessions, songs, weekly,
)
from encore.plans import build
from encore.session import scratch_path, staged
from encore.sources import csv_files, pages, storage
from encore.sources.tables import read_table

START = "2024-11-01"
END = "2024-11-30"
AS_OF = "2024-12-18"
NOW = "2024-12-20 00:00:00"
TRAIN_UNTIL = "2024-07-01 00:00:00"
YEARS = (2022, 2023, 2024)
TOP_K = 20
GLOBAL_TOP_K = 100
RECENT_TERM = "vel"
LOOKUP_TERM = "velmaro"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def fact(spark: SparkSession, root: str, tz: str = DEFAULT_TZ, marts_dir: str | None = None, with_genres: bool = True) -> DataFrame:
    """The listening fact: read from marts written by `listening_fact_build` when `marts_dir` is
    given, else computed from the stored tables (not written)."""
    if marts_dir:
        return build.read_fact(spark, marts_dir)
    return marts.listening_fact(
        _t(spark, root, "play_log"), _t(spark, root, "excluded_plays"), _t(spark, root, "artist_genres") if with_genres else None, tz
    )


# Marts and reports over the fact -------------------------------------------------------------


def listening_fact_build(spark: SparkSession, root: str, tz: str = DEFAULT_TZ, out: str | None = None) -> DataFrame:
    """Write every mart under `out` (a fresh shared folder by default) and return the stored fact."""
    target = out or scratch_path(spark, "marts")
    built = build.build_marts(
        spark,
        _t(spark, root, "play_log"),
        _t(spark, root, "excluded_plays"),
        _t(spark, root, "artist_genres"),
        target,
        AS_OF,
        tz,
    )
    return built["fct_listening_activity"]


def listening_trends(spark: SparkSession, root: str, marts_dir: str | None = None) -> DataFrame:
    return reports.listening_trends(fact(spark, root, marts_dir=marts_dir, with_genres=False))


def hour_of_week(spark: SparkSession, root: str, marts_dir: str | None = None) -> DataFrame:
    return reports.hour_of_week(fact(spark, root, marts_dir=marts_dir, with_genres=False))


def global_hour_of_week(spark: SparkSession, root: str, marts_dir: str | None = None) -> DataFrame:
    return reports.global_hour_of_week(fact(spark, root, marts_dir=marts_dir, with_genres=False))


def latest_streak(spark: SparkSession, root: str, marts_dir: str | None = None) -> DataFrame:
    return reports.latest_streak(fact(spark, root, marts_dir=marts_dir, with_genres=False))


def all_streaks(spark: SparkSession, root: str, marts_dir: str | None = None) -> DataFrame:
    return reports.all_streaks(fact(spark, root, marts_dir=marts_dir, with_genres=False))


def most_listened(spark: SparkSession, root: str, marts_dir: str | None = None) -> DataFrame:
    return reports.most_listened(fact(spark, root, marts_dir=marts_dir))


def new_discoveries(spark: SparkSession, root: str, as_of: str = AS_OF, marts_dir: str | None = None) -> DataFrame:
    return reports.new_discoveries(fact(spark, root, marts_dir=marts_dir, with_genres=False), as_of)


def recently_listened(spark: SparkSession, root: str, marts_dir: str | None = None) -> DataFrame:
    return reports.recently_listened(fact(spark, root, marts_dir=marts_dir))


def monthly_listening(spark: SparkSession, root: str, marts_dir: str | None = None) -> DataFrame:
    return reports.monthly_listening(fact(spark, root, marts_dir=marts_dir, with_genres=False))


def yearly_recap(spark: SparkSession, root: str, marts_dir: str | None = None) -> DataFrame:
    return reports.yearly_recap(fact(spark, root, marts_dir=marts_dir))


def yearly_tracks(spark: SparkSession, root: str, years=YEARS, marts_dir: str | None = None) -> DataFrame:
    return reports.yearly_tracks(fact(spark, root, marts_dir=marts_dir, with_genres=False), years)


def yearly_playlists(
    spark: SparkSession, root: str, years=YEARS, size: int = 100, marts_dir: str | None = None
) -> DataFrame:
    return reports.playlist_batches(reports.yearly_tracks(fact(spark, root, marts_dir=marts_dir, with_genres=False), years), size)


def listening_sessions(
    spark: SparkSession, root: str, gap_minutes: float = sessions.GAP_MINUTES, marts_dir: str | None = None
) -> DataFrame:
    return sessions.listening_sessions(fact(spark, root, marts_dir=marts_dir, with_genres=False), gap_minutes)


def related_artists(spark: SparkSession, root: str, min_days: int = affinity.MIN_DAYS, marts_dir: str | None = None) -> DataFrame:
    days = staged(affinity.artist_days(fact(spark, root, marts_dir=marts_dir, with_genres=False)), "artist-days")
    return affinity.related_artists(affinity.artist_similarity(days, min_days), _t(spark, root, "artist_genres"))


def track_recommendations(
    spark: SparkSession, root: str, train_until: str = TRAIN_UNTIL, limit: int = TOP_K, marts_dir: str | None = None
) -> DataFrame:
    """Learn from the plays before `train_until`; `affinity.hit_shares` measures the result on those after it."""
    plays = fact(spark, root, marts_dir=marts_dir, with_genres=False).filter(F.col("track_id").isNotNull())
    columns = ["listener_id", "played_date", "track_id", "artist_id", "song_name", "artist_name"]
    past = staged(plays.filter(F.col("played_at_utc") < F.lit(train_until).cast("timestamp_ntz")).select(*columns), "past-plays")
    return affinity.track_recommendations(past, staged(affinity.artist_days(past), "artist-days"), limit)


def genre_at_play(spark: SparkSession, root: str, periods_path: str | None = None, marts_dir: str | None = None) -> DataFrame:
    """Each play with its artist's genre at that time; the genre history itself is written to `periods_path`."""
    lookups = staged(genre_history.dated_lookups(fetched_artists(spark, root)), "artist-lookups")
    genre_history.genre_periods(lookups).write.mode("overwrite").parquet(periods_path or scratch_path(spark, "genre-periods"))
    return genre_history.genre_at_play(fact(spark, root, marts_dir=marts_dir, with_genres=False), lookups, _t(spark, root, "artist_genres"))


def approx_daily_minutes_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per listener: active days with a total, and approximate median and 90th percentile of daily minutes."""
    days = reports.daily_totals(fact(spark, root, with_genres=False)).filter(F.col("total_ms").isNotNull())
    q = F.percentile_approx("total_ms", [0.5, 0.9], accuracy)
    return days.groupBy("listener_id").agg(F.count(F.lit(1)).alias("active_days"), q.alias("q")).select(
        "listener_id",
        "active_days",
        (F.col("q")[0] / F.lit(60000.0)).alias("p50_mins"),
        (F.col("q")[1] / F.lit(60000.0)).alias("p90_mins"),
    )


# Checks ----------------------------------------------------------------------------------------


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.fact_unique_local_time(fact(spark, root, with_genres=False))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.fact_not_null(fact(spark, root, with_genres=False))


def check_not_future(spark: SparkSession, root: str, now: str = NOW, tz: str = DEFAULT_TZ) -> DataFrame:
    return quality.check_not_future(fact(spark, root, tz, with_genres=False), now, tz)


def check_positive_duration(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_positive_duration(fact(spark, root, with_genres=False))


def quality_gate(
    spark: SparkSession, root: str, now: str = NOW, tz: str = DEFAULT_TZ, marts_dir: str | None = None
) -> DataFrame:
    """The 24 checks, one pass/fail row each, over the marts in `marts_dir` (as `build_marts`
    writes them) or, by default, over marts computed from the stored tables."""
    if marts_dir:
        built = build.read_marts(spark, marts_dir, AS_OF)
    else:
        built = build.marts_for_checks(
            spark,
            _t(spark, root, "play_log"),
            _t(spark, root, "excluded_plays"),
            _t(spark, root, "artist_genres"),
            scratch_path(spark, "checks"),
            AS_OF,
            tz,
        )
    return quality.quality_report(built, now, tz)


def genre_coverage(spark: SparkSession, root: str) -> DataFrame:
    kept = marts.exclude_plays(_t(spark, root, "play_log"), _t(spark, root, "excluded_plays"))
    return adhoc.genre_coverage(kept, _t(spark, root, "artist_genres"))


# Ad-hoc questions over the raw tables ---------------------------------------------------------


def date_range(spark: SparkSession, root: str) -> DataFrame:
    return adhoc.date_range(_t(spark, root, "play_log"), _t(spark, root, "listeners"))


def total_listens(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    return adhoc.total_listens(_t(spark, root, "play_log"), _t(spark, root, "listeners"), start, end)


def top_artists(spark: SparkSession, root: str, start: str = START, end: str = END, limit: int = TOP_K) -> DataFrame:
    return adhoc.top_artists(_t(spark, root, "play_log"), start, end, limit)


def top_songs(spark: SparkSession, root: str, start: str = START, end: str = END, limit: int = TOP_K) -> DataFrame:
    return adhoc.top_songs(_t(spark, root, "play_log"), start, end, limit)


def top_genres(spark: SparkSession, root: str, start: str = START, end: str = END, limit: int = TOP_K) -> DataFrame:
    return adhoc.top_genres(_t(spark, root, "play_log"), _t(spark, root, "artist_genres"), start, end, limit)


def plays_by_date(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    return adhoc.plays_by_date(_t(spark, root, "play_log"), start, end)


def recent_tracks(
    spark: SparkSession, root: str, start: str = START, end: str = END, limit: int = TOP_K, term: str = RECENT_TERM
) -> DataFrame:
    return adhoc.recent_tracks(_t(spark, root, "play_log"), start, end, limit, term)


def artist_genre_lookup(spark: SparkSession, root: str, term: str = LOOKUP_TERM) -> DataFrame:
    return adhoc.artist_genre_lookup(_t(spark, root, "artist_genres"), term)


def global_top_artists(
    spark: SparkSession, root: str, start: str = START, end: str = END, limit: int = GLOBAL_TOP_K
) -> DataFrame:
    return adhoc.global_top_artists(_t(spark, root, "play_log"), start, end, limit)


def artist_reach(spark: SparkSession, root: str) -> DataFrame:
    return adhoc.artist_reach(_t(spark, root, "play_log"))


def approx_artist_reach(spark: SparkSession, root: str) -> DataFrame:
    return adhoc.approx_artist_reach(_t(spark, root, "play_log"))


def approx_distinct_tracks(spark: SparkSession, root: str) -> DataFrame:
    return adhoc.approx_distinct_tracks(_t(spark, root, "play_log"))


def global_genre_share(spark: SparkSession, root: str) -> DataFrame:
    return adhoc.global_genre_share(_t(spark, root, "play_log"), _t(spark, root, "artist_genres"))


def weekly_summary(spark: SparkSession, root: str, as_of: str = AS_OF, limit: int = TOP_K) -> DataFrame:
    return adhoc.weekly_summary(_t(spark, root, "play_log"), _t(spark, root, "artist_genres"), as_of, limit)


def weekly_changes(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return weekly.weekly_changes(_t(spark, root, "play_log"), _t(spark, root, "artist_genres"), as_of)


def weekly_charts(spark: SparkSession, root: str, limit: int = weekly.CHART_SIZE) -> DataFrame:
    return weekly.weekly_charts(_t(spark, root, "play_log"), limit)


def song_versions(spark: SparkSession, root: str) -> DataFrame:
    return songs.song_versions(staged(songs.track_listeners(_t(spark, root, "play_log")), "track-listeners"))


def weekly_summary_release(
    spark: SparkSession, root: str, as_of: str = AS_OF, now: str = NOW, published: str | None = None
) -> DataFrame:
    """Publish the weekly summary for listeners whose data passes all checks; one row per listener says who does."""
    from encore.plans import release

    tables = [_t(spark, root, name) for name in ("play_log", "excluded_plays", "artist_genres")]
    return release.release_weekly_summary(spark, *tables, published or scratch_path(spark, "published-summary"), as_of, now)


def artist_monthly_listeners(spark: SparkSession, root: str, days: int = reach.WINDOW_DAYS, summaries_path: str | None = None) -> DataFrame:
    """Count the plays into stored summaries per artist and date, and answer from those alone."""
    from encore.plans import summaries

    path = summaries_path or scratch_path(spark, "artist-summaries")
    if not storage.exists(path):
        summaries.add_plays(spark, path, _t(spark, root, "play_log"))
    return reach.artist_monthly_listeners(summaries.read_summaries(spark, path), days)


def missing_genre_artists(spark: SparkSession, root: str) -> DataFrame:
    return adhoc.missing_genre_artists(_t(spark, root, "play_log"), _t(spark, root, "artist_genres"))


def listener_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return adhoc.listener_activity_summary(_t(spark, root, "play_log"), _t(spark, root, "listeners"))


def artist_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return adhoc.artist_name_variants(_t(spark, root, "play_log"))


def excluded_play_audit(spark: SparkSession, root: str) -> DataFrame:
    return adhoc.excluded_play_audit(_t(spark, root, "excluded_plays"), _t(spark, root, "play_log"))


# Landed pages ----------------------------------------------------------------------------------


def flatten_plays(spark: SparkSession, root: str) -> DataFrame:
    return pages.flatten_plays(_t(spark, root, "play_pages"))


def quarantine_bad_pages(spark: SparkSession, root: str) -> DataFrame:
    return pages.quarantine_bad_pages(
        _t(spark, root, "play_pages"), _t(spark, root, "artist_pages"), _t(spark, root, "saved_pages")
    )


def sync_cursor(spark: SparkSession, root: str, now: str = NOW) -> DataFrame:
    return ingest.sync_cursor(_t(spark, root, "play_log"), _t(spark, root, "listeners"), now)


def select_new_plays(spark: SparkSession, root: str, now: str = NOW) -> DataFrame:
    return ingest.select_new_plays(flatten_plays(spark, root), sync_cursor(spark, root, now))


def distinct_artists(spark: SparkSession, root: str) -> DataFrame:
    return ingest.distinct_artists(flatten_plays(spark, root), _t(spark, root, "artist_genres"))


def winning_plays(spark: SparkSession, root: str) -> DataFrame:
    return ingest.winning_plays(flatten_plays(spark, root))


def play_merge_audit(spark: SparkSession, root: str) -> DataFrame:
    return ingest.play_merge_audit(_t(spark, root, "play_log"), winning_plays(spark, root))


def late_page_items(spark: SparkSession, root: str) -> DataFrame:
    return ingest.late_page_items(flatten_plays(spark, root), _t(spark, root, "play_log"))


def fetched_artists(spark: SparkSession, root: str) -> DataFrame:
    return pages.flatten_artists(_t(spark, root, "artist_pages"))


def stale_artist_genres(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.stale_artist_genres(_t(spark, root, "artist_genres"), fetched_artists(spark, root))


def saved_tracks(spark: SparkSession, root: str) -> DataFrame:
    saved = _t(spark, root, "saved_pages")
    return dimensions.latest_saved_tracks(saved, pages.flatten_saved_items(saved))


def saved_library_changes(spark: SparkSession, root: str) -> DataFrame:
    saved = _t(spark, root, "saved_pages")
    return dimensions.saved_library_changes(saved, pages.flatten_saved_items(saved))


def saved_track_plays(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.saved_track_plays(saved_tracks(spark, root), _t(spark, root, "play_log"))


# The replay archive ----------------------------------------------------------------------------


def archive_rows(spark: SparkSession, root: str) -> DataFrame:
    """The stored archive text rows as typed plays (the lenient archive read)."""
    return csv_files.type_archive_rows(_t(spark, root, "play_archive"))


def play_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Days on which the play table lacks plays that were landed or archived."""
    return reconciliation.play_reconciliation(_t(spark, root, "play_log"), flatten_plays(spark, root), archive_rows(spark, root))


def archive_misfiled_rows(spark: SparkSession, root: str) -> DataFrame:
    return archive.archive_misfiled_rows(archive_rows(spark, root))


# Jobs that write ------------------------------------------------------------------------------


def artist_genre_refresh(spark: SparkSession, root: str, now: str = NOW, target: str | None = None) -> DataFrame:
    """Merge the landed artist lookups into the artist dimension and replace it at `target`."""
    from encore.plans import stores

    return stores.refresh_artist_genres(
        spark,
        _t(spark, root, "artist_genres"),
        pages.flatten_artists(_t(spark, root, "artist_pages")),
        now,
        target or scratch_path(spark, "artist_genres"),
    ).select("artist_id", "artist_name", "artist_genre", "last_updated_datetime_utc")


def saved_tracks_refresh(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build the saved-tracks table from each listener's latest snapshot and write it to `target`."""
    from encore.plans import stores

    previous = spark.read.parquet(target) if target and storage.exists(target) else None
    return stores.refresh_saved_tracks(
        spark, previous, _t(spark, root, "saved_pages"), target or scratch_path(spark, "saved_tracks")
    ).select("listener_id", "track_id", "song_name", "artist_name", "album_name", "added_at_utc", "last_updated_datetime_utc")


def listener_erasure(spark: SparkSession, root: str, listener_ids=None, out: str | None = None) -> DataFrame:
    """Store everything anew under `out` without the given listeners (by default the one with the least id), and count."""
    from encore.plans import erasure

    tables = {name: _t(spark, root, name) for name in erasure.PERSONAL_TABLES}
    if listener_ids is None:
        least = tables["listeners"].agg(F.min("listener_id")).first()[0]
        listener_ids = [] if least is None else [least]
    target = out or scratch_path(spark, "without-listeners")
    return erasure.erase_listeners(spark, tables, _t(spark, root, "artist_genres"), listener_ids, target, AS_OF)


def play_archive_write(spark: SparkSession, root: str, archive_root: str | None = None) -> DataFrame:
    """Append the winning landed plays to a CSV archive split by UTC day and read it back."""
    target = archive_root or scratch_path(spark, "play-archive")
    csv_files.write_play_archive(winning_plays(spark, root), target)
    return csv_files.read_written_archive(spark, target)


# Streams over the landed pages ----------------------------------------------------------------


def stream_daily_plays(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Run the live per-day distinct play counter over the landed play pages and return the final counts."""
    from encore.streaming import ingest as streams

    base = work or scratch_path(spark, "daily-plays")
    landed = streams.read_landed_table(spark, root, "play_pages")
    q = streams.start_daily_play_counts(landed, f"{base}/counts", f"{base}/checkpoint")
    q.awaitTermination()
    return streams.latest_counts(spark, f"{base}/counts")


def stream_play_quarantine(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Read the landed play pages as a stream and return those that cannot be loaded, with reason and batch."""
    from encore.streaming import ingest as streams

    base = work or scratch_path(spark, "page-quarantine")
    landed = streams.read_landed_table(spark, root, "play_pages")
    streams.start_page_quarantine(landed, f"{base}/quarantine", f"{base}/checkpoint").awaitTermination()
    return streams.read_quarantine(spark, f"{base}/quarantine")


def stream_artist_lookups(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Run the live queue of artists missing from the dimension and return its final summary."""
    from encore.streaming import ingest as streams

    base = work or scratch_path(spark, "artist-queue")
    landed = streams.read_landed_table(spark, root, "play_pages")
    q = streams.start_artist_lookup_queue(
        spark, landed, _t(spark, root, "artist_genres"), f"{base}/seen", f"{base}/queue", f"{base}/checkpoint"
    )
    q.awaitTermination()
    return streams.artist_lookup_summary(spark, f"{base}/seen")
