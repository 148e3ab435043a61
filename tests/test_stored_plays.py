"""Restoring lost plays, hiding flagged ones in stored marts, and releasing summaries, on small made-up tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from encore.plans import build, erasure, release, repair, stores
from encore.schemas import EXCLUDED
from encore.sources import csv_files
from tests.helpers import genres, no_exclusions, plays, ts

TABLES = ("fct_listening_activity", "dim_songs", "fct_listening_activity_trends", "daily_totals")


def _flags(spark, rows: list[tuple]):
    return spark.createDataFrame([(listener, ts(at), None, None) for listener, at in rows], EXCLUDED)


def test_lost_plays_come_back_from_the_archive_once(spark, tmp_dir):
    odd = {"song_name": 'a "b",\nc ', "artist_name": " x", "album_name": "", "last_updated_datetime_utc": ts("2024-01-05 00:00:00.000001")}
    rows = [{"played_at_utc": ts(f"2024-01-0{d} 10:00:00.123456"), **odd} for d in (1, 2, 3)]
    log = plays(spark, rows)
    stores.init_play_store(log.filter("played_date_utc = '2024-01-02'"), f"{tmp_dir}/plays")
    csv_files.write_play_archive(log, f"{tmp_dir}/archive")
    # The same play was archived again after a later fetch that knew another name.
    again = {**rows[0], "song_name": "later", "last_updated_datetime_utc": ts("2024-01-06 00:00:00")}
    csv_files.write_play_archive(plays(spark, [again]), f"{tmp_dir}/archive")
    back = stores.restore_play_store(spark, f"{tmp_dir}/plays", f"{tmp_dir}/archive").orderBy("played_at_utc").collect()
    assert [(r.song_name, r.artist_name, r.album_name, r.last_updated_datetime_utc, r.source) for r in back] == [
        ("later", " x", None, None, "api"), (odd["song_name"], " x", None, None, "api")]
    assert [r.played_at_utc for r in back] == [rows[0]["played_at_utc"], rows[2]["played_at_utc"]]
    assert stores.restore_play_store(spark, f"{tmp_dir}/plays", f"{tmp_dir}/archive").isEmpty()
    assert stores.read_play_store(spark, f"{tmp_dir}/plays").count() == 3


def test_archive_files_with_other_columns_are_refused(spark, tmp_dir):
    log = plays(spark, [{"played_at_utc": ts("2024-01-01 10:00:00")}])
    stores.init_play_store(log.limit(0), f"{tmp_dir}/plays")
    csv_files.write_play_archive(log, f"{tmp_dir}/archive")
    folder = f"{tmp_dir}/archive/year=2024/month=1/day=2"
    os.makedirs(folder)
    with open(f"{folder}/other.csv", "w") as f:
        f.write(",".join(csv_files.PLAY_COLUMNS) + "\n" + "," * (len(csv_files.PLAY_COLUMNS) - 1) + "\n")
    with pytest.raises(Exception, match="(?i)header"):
        stores.restore_play_store(spark, f"{tmp_dir}/plays", f"{tmp_dir}/archive")
    assert stores.read_play_store(spark, f"{tmp_dir}/plays").count() == 0


def test_changed_flags_leave_the_marts_of_a_fresh_build(spark, tmp_dir):
    # Among them: the only play of a UTC day, the only play of a local month, a listener's first day, and a play shown again.
    times = ["2024-01-03 12:00:00", "2024-01-05 02:00:00", "2024-01-05 12:00:00", "2024-02-01 03:00:00", "2024-03-07 12:00:00", "2024-03-08 12:00:00"]
    log = plays(spark, [{"listener_id": k, "played_at_utc": ts(t), "song_duration_ms": None if k == 2 else 60_000 * (i + 1)} for k in (1, 2) for i, t in enumerate(times)])
    artists = genres(spark, [("a1", "Artist", "rock")])
    old = _flags(spark, [(1, times[5]), (1, times[5]), (2, times[2])])
    new = _flags(spark, [(k, times[i]) for k, i in ((1, 0), (2, 0), (1, 1), (1, 4), (2, 4), (2, 2), (2, 2), (1, 3), (2, 3))] + [(9, times[0]), (1, "2030-01-01 00:00:00")])
    stores.init_play_store(log, f"{tmp_dir}/plays")
    build.build_marts(spark, log, old, artists, f"{tmp_dir}/marts", "2024-03-10")
    build.build_marts(spark, log, new, artists, f"{tmp_dir}/fresh", "2024-03-10")
    changes = build.refresh_exclusions(spark, f"{tmp_dir}/plays", old, new, artists, f"{tmp_dir}/marts")
    got = {(r.listener_id, str(r.played_date)): tuple(r)[2:] for r in changes.collect()}
    assert len(got) == 8 and got[1, "2024-01-04"] == (1, 0, 2.0, None) and got[2, "2024-01-03"] == (1, 0, None, None) and got[1, "2024-03-08"] == (0, 1, None, 6.0)
    for table in TABLES:
        a, b = (sorted(map(repr, spark.read.parquet(f"{tmp_dir}/{x}/{table}").collect())) for x in ("marts", "fresh"))
        assert a == b, table
    assert build.refresh_exclusions(spark, f"{tmp_dir}/plays", new, new, artists, f"{tmp_dir}/marts").isEmpty()
    assert stores.read_play_store(spark, f"{tmp_dir}/plays").count() == log.count()


def test_only_listeners_with_sound_data_are_published(spark, tmp_dir):
    good = [{"listener_id": k, "played_at_utc": ts(f"2024-12-1{k} 12:00:00"), "song_link": f"s{k}"} for k in range(5)]
    bad = [
        {"listener_id": 1, "played_at_utc": ts("2023-01-01 12:00:00"), "song_duration_ms": 0},
        {"listener_id": 2, "played_at_utc": ts("2023-01-01 12:00:00"), "song_name": None},
        {"listener_id": 3, "played_at_utc": ts("2025-01-01 12:00:00")},
        {"listener_id": 9, "played_at_utc": ts("2023-01-01 12:00:00"), "song_duration_ms": 0},
    ]
    args = (no_exclusions(spark), genres(spark, [("a1", "Artist", "rock")]), f"{tmp_dir}/out", "2024-12-18", "2024-12-20 00:00:00")
    got = {r.listener_id: (r.failed_checks, r.released) for r in release.release_weekly_summary(spark, plays(spark, good + bad), *args).collect()}
    assert got == {
        0: ([], True), 1: (["check_positive_duration"], False), 2: (["check_not_null", "most_listened"], False), 3: (["check_not_future"], False), 4: ([], True)}
    sections = release.read_published(spark, f"{tmp_dir}/out")
    assert {r.listener_id for r in sections.collect()} == {0, 4}
    # Releasing the week again replaces it, also if nobody passes any more.
    release.release_weekly_summary(spark, plays(spark, good[:1] + [{**bad[0], "listener_id": 0}]), *args)
    assert release.read_published(spark, f"{tmp_dir}/out").isEmpty()


def test_missing_details_come_from_other_plays_of_the_song(spark, tmp_dir, monkeypatch):
    def play(day: int, **values):
        return {"played_at_utc": ts(f"2024-01-{day:02d} 12:00:00"), **values}

    lacking = {"song_name": None, "artist_name": None, "song_duration_ms": None, "artist_id": None, "track_id": None}
    log = plays(spark, [
        play(1, **lacking), play(2, song_name="B", song_duration_ms=0), play(3, song_name="A", artist_id="a2"), play(4, song_name="", artist_id="a2"),
        play(5, song_link="", **lacking), play(6, song_link=None, **lacking), play(7, song_link="LINK", **lacking),
    ])
    artists, flags = genres(spark, [("a1", "Artist", "rock"), ("a2", "Artist", "pop")]), no_exclusions(spark)
    stores.init_play_store(log, f"{tmp_dir}/plays")
    build.build_marts(spark, log, flags, artists, f"{tmp_dir}/marts", "2024-03-10")

    def run():
        return repair.repair_play_details(spark, f"{tmp_dir}/plays", flags, artists, f"{tmp_dir}/marts", "2024-03-10")

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="stopped"):
        m.setattr(build, "refresh_marts", stop)
        run()
    assert run() == ["2024-01-01"] and run() == []
    got = stores.read_play_store(spark, f"{tmp_dir}/plays")
    first = got.orderBy("played_at_utc").first()
    assert (first.song_name, first.artist_name, first.song_duration_ms, first.artist_id, first.track_id) == ("A", "Artist", 60000, "a2", "t1")
    others = "played_date_utc > '2024-01-01'"
    assert sorted(map(repr, got.filter(others).collect())) == sorted(map(repr, log.filter(others).collect()))
    build.build_marts(spark, got, flags, artists, f"{tmp_dir}/fresh", "2024-03-10")
    for table in TABLES:
        old, new = (spark.read.parquet(f"{tmp_dir}/{k}/{table}") for k in ("marts", "fresh"))
        assert sorted(map(repr, old.collect())) == sorted(map(repr, new.select(*old.columns).collect()))


def test_erased_listeners_are_in_no_new_table_or_file(spark, data_dir, tmp_dir):
    from encore.plans import jobs
    from encore.sources.tables import read_table

    small = str(data_dir / "sf0.001")
    gone = [read_table(spark, small, "play_log").agg(F.max("listener_id")).first()[0]]
    found = jobs.listener_erasure(spark, small, [*gone, -5], f"{tmp_dir}/new").collect()
    assert {r.table_name for r in found} == set(erasure.PERSONAL_TABLES)
    assert all(r.rows_before == r.rows_removed + r.rows_after for r in found) and any(r.rows_removed for r in found)
    again = jobs.listener_erasure(spark, small, gone, f"{tmp_dir}/again")
    assert sorted(again.collect()) == sorted(found)
    files = [os.path.join(d, f) for d, _, names in os.walk(f"{tmp_dir}/new/files") for f in names]
    assert files and not [f for f in files if any(f"/archive/{k}/" in f for k in gone)]
    before = jobs.fact(spark, small).filter(~F.col("listener_id").isin(gone))
    after = build.read_fact(spark, f"{tmp_dir}/new/marts")
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()


def _week(spark):
    """A play a day; that of the first day lacks its name."""
    rows = [{"played_at_utc": ts(f"2024-01-0{day} 12:00:00"), "song_name": None if day == 1 else "Song"} for day in range(1, 8)]
    return plays(spark, rows), genres(spark, [("a1", "Artist", "rock")])


def _clustered(monkeypatch, module) -> list[int]:
    """The numbers of rows that `module` deals out by day from now on."""
    counts, cluster = [], module.cluster_by_day
    monkeypatch.setattr(module, "cluster_by_day", lambda df, *a, **k: counts.append(df.count()) or cluster(df, *a, **k))
    return counts


def test_marts_deal_out_plays_by_day_once_and_stored_ones_never(spark, tmp_dir, monkeypatch):
    log, artists = _week(spark)
    stores.init_play_store(log, f"{tmp_dir}/plays")
    old, new = _flags(spark, []), _flags(spark, [(1, "2024-01-02 12:00:00")])
    dealt = _clustered(monkeypatch, build)
    build.build_marts(spark, log, new, artists, f"{tmp_dir}/fresh", "2024-03-10")
    assert dealt == [7]
    build.build_marts(spark, stores.read_play_store(spark, f"{tmp_dir}/plays"), old, artists, f"{tmp_dir}/marts", "2024-03-10", clustered=True)
    build.refresh_exclusions(spark, f"{tmp_dir}/plays", old, new, artists, f"{tmp_dir}/marts")
    assert dealt == [7]
    monkeypatch.setattr(build, "SMALL_ROWS", 0)  # stands for more flags and artists than every task should get
    build.build_marts(spark, log, new, artists, f"{tmp_dir}/many", "2024-03-10")
    for table in TABLES:
        fresh, *others = (sorted(map(repr, spark.read.parquet(f"{tmp_dir}/{x}/{table}").collect())) for x in ("fresh", "marts", "many"))
        assert others == [fresh, fresh], table


def test_a_repair_deals_out_only_incomplete_plays(spark, tmp_dir, monkeypatch):
    log, artists = _week(spark)
    log = log.unionByName(log.withColumn("listener_id", F.lit(2).cast("bigint")).withColumn("song_name", F.lit("Song")))
    stores.init_play_store(log, f"{tmp_dir}/plays")
    build.build_marts(spark, log, no_exclusions(spark), artists, f"{tmp_dir}/marts", "2024-03-10")
    dealt = _clustered(monkeypatch, stores)
    assert repair.repair_play_details(spark, f"{tmp_dir}/plays", no_exclusions(spark), artists, f"{tmp_dir}/marts", "2024-03-10") == ["2024-01-01"]
    assert dealt == [1]
    names = stores.read_play_store(spark, f"{tmp_dir}/plays").select("song_name").collect()
    assert [r[0] for r in names] == ["Song"] * 14
