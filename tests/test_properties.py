"""Laws the jobs keep: per-listener results do not depend on other listeners or on partitioning,
and merges, backfills and refreshes change nothing when run again on their own output."""

from __future__ import annotations

from pyspark.sql import functions as F

from encore.operators import adhoc, dimensions, ingest, marts, reports
from encore.plans import stores
from encore.sources import archive_files, csv_files
from encore.sources import pages as page_src
from encore.sources.tables import read_table


def _rows(df):
    """Rows in a total order that tolerates NULLs."""
    return sorted(df.collect(), key=lambda r: tuple((v is None, v if v is not None else 0) for v in r))


def _fact(spark, folder, plays=None):
    p = plays if plays is not None else read_table(spark, folder, "play_log")
    return marts.listening_fact(p, read_table(spark, folder, "excluded_plays"), read_table(spark, folder, "artist_genres"))


def test_keyed_run_equals_one_run_per_listener(spark, sf001):
    plays = read_table(spark, sf001, "play_log")
    everyone = reports.listening_trends(_fact(spark, sf001))
    ids = [r.listener_id for r in plays.select("listener_id").distinct().collect()]
    for lid in ids:
        alone = reports.listening_trends(_fact(spark, sf001, plays.filter(F.col("listener_id") == lid)).drop("listener_id"), keys=())
        mine = everyone.filter(F.col("listener_id") == lid).drop("listener_id")
        assert _rows(alone) == _rows(mine)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    plays = read_table(spark, sf001, "play_log")
    for build in (
        lambda p: reports.most_listened(_fact(spark, sf001, p)),
        lambda p: reports.all_streaks(_fact(spark, sf001, p)),
        lambda p: adhoc.top_songs(p, "2024-11-01", "2024-11-30", 20),
    ):
        one = _rows(build(plays.coalesce(1)))
        many = _rows(build(plays.repartition(7, "played_at_utc")))
        assert one == many


def test_winning_play_does_not_depend_on_page_row_order(spark, sf001):
    pages = read_table(spark, sf001, "play_pages")
    a = ingest.winning_plays(page_src.flatten_plays(pages.orderBy("fetched_at_utc")))
    b = ingest.winning_plays(page_src.flatten_plays(pages.orderBy(F.desc("fetched_at_utc")).repartition(5)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_artist_refresh_is_idempotent(spark, sf001, tmp_dir):
    current = read_table(spark, sf001, "artist_genres")
    lookups = page_src.flatten_artists(read_table(spark, sf001, "artist_pages"))
    first = stores.refresh_artist_genres(spark, current, lookups, "2024-12-20 00:00:00", f"{tmp_dir}/dim")
    rows = _rows(first)
    again = stores.refresh_artist_genres(spark, spark.read.parquet(f"{tmp_dir}/dim"), lookups, "2024-12-20 00:00:00", f"{tmp_dir}/dim")
    assert _rows(again) == rows
    assert len(rows) == len({r.artist_id for r in rows})


def test_saved_tracks_refresh_keeps_listeners_without_a_snapshot(spark, sf001, tmp_dir):
    saved_pages = read_table(spark, sf001, "saved_pages")
    fresh = dimensions.latest_saved_tracks(saved_pages, page_src.flatten_saved_items(saved_pages))
    previous = fresh.select(
        F.lit(999).cast("bigint").alias("listener_id"), "track_id", "song_name", "artist_name", "album_name",
        "added_at_utc", "last_updated_datetime_utc").limit(3)
    got = stores.refresh_saved_tracks(spark, previous, saved_pages, f"{tmp_dir}/saved")
    assert got.filter("listener_id = 999").count() == previous.count()
    assert got.filter("listener_id <> 999").count() == fresh.count()


def test_backfill_twice_inserts_nothing_the_second_time(spark, sf001, tmp_dir):
    store, root = f"{tmp_dir}/plays", f"{tmp_dir}/archive"
    stores.init_play_store(read_table(spark, sf001, "play_log"), store)
    archive_files.write_archive_files(read_table(spark, sf001, "play_archive"), root).collect()
    first = stores.backfill_play_store(spark, store, root).count()
    assert first > 0
    assert stores.backfill_play_store(spark, store, root).count() == 0
    table = stores.read_play_store(spark, store)
    assert table.count() == table.select("listener_id", "played_at_utc").distinct().count()


def test_archive_scan_round_trips_the_archive_table(spark, sf001, tmp_dir):
    text = read_table(spark, sf001, "play_archive")
    archive_files.write_archive_files(text, tmp_dir).collect()
    back = csv_files.scan_archive(spark, tmp_dir)
    assert back.exceptAll(text).count() == 0 and text.exceptAll(back).count() == 0


def test_play_store_spreads_a_day_over_several_files_without_changing_rows(spark, data_dir, tmp_dir):
    import glob

    small = str(data_dir / "sf0.001")
    plays = read_table(spark, small, "play_log")
    stores.init_play_store(plays, f"{tmp_dir}/plays", files_per_day=3)
    back = stores.read_play_store(spark, f"{tmp_dir}/plays")
    assert back.exceptAll(plays).count() == 0 and plays.exceptAll(back).count() == 0
    per_day = [len(glob.glob(f"{d}/*.parquet")) for d in glob.glob(f"{tmp_dir}/plays/play_day=*")]
    assert max(per_day) <= 3 and max(per_day) > 1
