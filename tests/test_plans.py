"""Physical plans keep the properties that matter at scale: filters and column pruning reach the
Parquet scan, no Python runs in report plans, no cartesian or nested-loop joins, and top-k
queries limit each group before the shuffle."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from encore.plans import jobs

REPORTS = [
    "listening_trends", "hour_of_week", "latest_streak", "all_streaks", "most_listened", "new_discoveries",
    "monthly_listening", "yearly_recap", "top_artists", "top_songs", "top_genres", "recent_tracks",
    "weekly_summary", "global_top_artists", "artist_reach", "global_genre_share", "excluded_play_audit",
    "listener_activity_summary", "flatten_plays", "winning_plays", "play_merge_audit", "late_page_items",
    "saved_library_changes", "stale_artist_genres", "yearly_playlists", "weekly_changes", "weekly_charts",
    "play_reconciliation",
]


def _plan(df) -> str:
    """The physical plan as `explain()` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_no_cartesian_joins(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_date_range_filters_reach_the_scan_with_pruned_columns(spark, sf001):
    plan = _plan(jobs.top_artists(spark, sf001))
    assert "PushedFilters: [IsNotNull(played_date_utc), GreaterThanOrEqual(played_date_utc,2024-11-01)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<listener_id:bigint,played_date_utc:date,artist_name:string,artist_id:string>" in scan


def test_top_k_limits_groups_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.top_songs(spark, sf001))
    window_exchange = re.search(r"Exchange hashpartitioning\(listener_id#\d+L, \d+\)", plan)
    assert window_exchange is not None
    # A partial group limit sits below (before) the shuffle that feeds the ranking window.
    assert "WindowGroupLimit" in plan[window_exchange.end():]


def test_fact_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.hour_of_week(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "play_log" in line][0]
    assert "song_name" not in scan and "album_art_link" not in scan


@pytest.mark.parametrize("name", ["most_listened", "new_discoveries", "weekly_summary", "weekly_changes", "weekly_charts", "play_reconciliation", "yearly_recap"])
def test_plays_are_read_once(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert len([line for line in plan.splitlines() if "FileScan parquet" in line and "play_log" in line]) == 1
