"""The incremental mart refresh after a load leaves the same marts as a full rebuild."""

from __future__ import annotations

from encore.operators import ingest
from encore.plans import build, stores
from encore.sources import pages as page_src
from encore.sources.tables import read_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_refresh_equals_full_build(spark, data_dir, tmp_dir):
    small = str(data_dir / "sf0.001")
    plays = read_table(spark, small, "play_log")
    excluded = read_table(spark, small, "excluded_plays")
    genres_all = read_table(spark, small, "artist_genres")
    # Hold back some artists that have plays, so the refresh has to re-genre their old days.
    held = plays.select("artist_id").distinct().join(genres_all.select("artist_id"), "artist_id").limit(3)
    genres_before = genres_all.join(held, "artist_id", "left_anti")
    store = f"{tmp_dir}/plays"
    stores.init_play_store(plays, store)
    build.build_marts(spark, stores.read_play_store(spark, store), excluded, genres_before, f"{tmp_dir}/inc", "2024-12-18")

    winners = ingest.winning_plays(page_src.flatten_plays(read_table(spark, small, "play_pages")))
    stores.upsert_play_store(spark, store, winners)
    build.refresh_marts(
        spark, store, stores.days_of(winners), held, excluded, genres_all, f"{tmp_dir}/inc", "2024-12-18"
    )
    build.build_marts(spark, stores.read_play_store(spark, store), excluded, genres_all, f"{tmp_dir}/full", "2024-12-18")

    inc = build.read_marts(spark, f"{tmp_dir}/inc", "2024-12-18")
    full = build.read_marts(spark, f"{tmp_dir}/full", "2024-12-18")
    for name in ("fct_listening_activity", "dim_songs", "dim_genres", "fct_listening_activity_trends", "rpt_most_listened"):
        assert _same(inc[name], full[name]), name
    daily_inc = spark.read.parquet(f"{tmp_dir}/inc/daily_totals")
    daily_full = spark.read.parquet(f"{tmp_dir}/full/daily_totals")
    assert _same(daily_inc, daily_full)


def test_reports_read_from_stored_marts_equal_computed_ones(spark, sf001, tmp_dir):
    from encore.plans import jobs

    jobs.listening_fact_build(spark, sf001, out=f"{tmp_dir}/marts")
    for name in ("listening_trends", "most_listened", "yearly_playlists", "new_discoveries"):
        stored = getattr(jobs, name)(spark, sf001, marts_dir=f"{tmp_dir}/marts")
        computed = getattr(jobs, name)(spark, sf001)
        assert _same(stored, computed), name
