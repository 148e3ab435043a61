"""Hand-worked cases for the rules that are easy to get wrong (time zones, weeks, rounding, ties)."""

from __future__ import annotations

import datetime as dt
import json


from encore.operators import adhoc, dimensions, ingest, marts, quality, reports
from encore.sources import csv_files
from encore.sources import pages as page_src
from tests.helpers import genres, no_exclusions, pages, plays, ts


def _fact(spark, rows, genre_rows=(("a1", "Artist", "pop"),)):
    return marts.listening_fact(plays(spark, rows), no_exclusions(spark), genres(spark, list(genre_rows)))


def test_cursor_is_floored_to_the_second(spark):
    p = plays(spark, [{"played_at_utc": ts("2022-12-22 01:40:05.724")}])
    listeners = spark.createDataFrame([(1, None, ts("2020-01-01 00:00:00")), (2, None, ts("2020-01-01 00:00:00"))],
                                      "listener_id bigint, display_name string, created_at_utc timestamp_ntz")
    got = {r.listener_id: r for r in ingest.sync_cursor(p, listeners, "2024-12-20 00:00:00").collect()}
    assert got[1].cursor_ms == 1671673205000
    assert got[1].cursor_ts == ts("2022-12-22 01:40:05.724")
    assert got[2].cursor_ts == ts("2024-09-21 00:00:00")


def test_new_plays_drop_only_the_redelivered_boundary_play(spark):
    stored = plays(spark, [{"played_at_utc": ts("2024-01-01 10:00:00")}, {"played_at_utc": ts("2024-01-01 11:00:00")}])
    listeners = spark.createDataFrame([], "listener_id bigint, display_name string, created_at_utc timestamp_ntz")
    cursors = ingest.sync_cursor(stored, listeners, "2024-01-02 00:00:00")
    batch = plays(spark, [{"played_at_utc": ts("2024-01-01 11:00:00")}, {"played_at_utc": ts("2024-01-01 12:00:00")},
                          {"played_at_utc": ts("2024-01-01 12:00:00")}, {"listener_id": 9, "played_at_utc": ts("2020-01-01 00:00:00")}])
    kept = ingest.select_new_plays(batch.drop("source"), cursors).collect()
    assert sorted((r.listener_id, r.played_at_utc) for r in kept) == [
        (1, ts("2024-01-01 12:00:00")), (1, ts("2024-01-01 12:00:00")), (9, ts("2020-01-01 00:00:00"))]


def test_sunday_based_week_numbers_and_padded_day_names(spark):
    # Local noon on each date (Chicago is UTC-6 in winter).
    rows = [{"played_at_utc": ts(f"{d} 18:00:00")} for d in ["2023-01-01", "2023-01-08", "2024-01-01", "2024-01-07"]]
    got = _fact(spark, rows).orderBy("played_at").select("played_at_week_number", "played_at_day_of_week").collect()
    assert [r.played_at_week_number for r in got] == [52, 1, 52, 1]
    assert all(len(r.played_at_day_of_week) == 9 for r in got)
    assert got[0].played_at_day_of_week == "Sunday   "


def test_fall_back_hour_keeps_both_plays_and_is_reported(spark):
    rows = [{"played_at_utc": ts("2023-11-05 06:30:00")}, {"played_at_utc": ts("2023-11-05 07:30:00")}]
    fact = _fact(spark, rows)
    assert [r.played_at for r in fact.collect()] == [ts("2023-11-05 01:30:00")] * 2
    dup = quality.fact_unique_local_time(fact).collect()
    assert [(r.played_at, r.n) for r in dup] == [(ts("2023-11-05 01:30:00"), 2)]


def test_trends_count_active_days_and_round_half_away_from_zero(spark):
    rows = [
        {"played_at_utc": ts("2024-03-01 18:00:00"), "song_duration_ms": 600000},
        {"played_at_utc": ts("2024-03-02 18:00:00"), "song_duration_ms": 0},
        {"played_at_utc": ts("2024-03-09 18:00:00"), "song_duration_ms": 1800000},
    ]
    out = reports.listening_trends(_fact(spark, rows)).orderBy("granularity", "period_start_date").collect()
    daily = [r for r in out if r.granularity == "daily"]
    rolling = [r for r in out if r.granularity == "rolling_7day"]
    assert [r.total_listening_mins for r in daily] == [10.0, 0.0, 30.0]
    assert [r.pct_change for r in daily] == [None, -100.0, None]
    assert [r.total_listening_mins for r in rolling] == [10.0, 5.0, 13.33]
    assert [r.pct_change for r in rolling] == [None, -50.0, 166.6]


def test_day_with_only_null_durations_has_null_total_and_change(spark):
    rows = [
        {"played_at_utc": ts("2024-03-01 18:00:00"), "song_duration_ms": 60000},
        {"played_at_utc": ts("2024-03-02 18:00:00"), "song_duration_ms": None},
        {"played_at_utc": ts("2024-03-03 18:00:00"), "song_duration_ms": 120000},
    ]
    daily = (reports.listening_trends(_fact(spark, rows)).filter("granularity = 'daily'")
             .orderBy("period_start_date").collect())
    assert [r.total_listening_mins for r in daily] == [1.0, None, 2.0]
    assert [r.change_in_mins for r in daily] == [None, None, None]


def test_latest_streak_is_the_last_run(spark):
    rows = [{"played_at_utc": ts(f"2024-05-0{d} 18:00:00")} for d in (1, 2, 3, 5, 6)]
    got = reports.latest_streak(_fact(spark, rows)).collect()
    assert [(r.streak_group, r.streak_start, r.streak_end, r.streak_length) for r in got] == [
        (2, dt.date(2024, 5, 5), dt.date(2024, 5, 6), 2)]


def test_most_listened_drops_songs_without_any_artist_id(spark):
    rows = [{"played_at_utc": ts("2024-05-01 18:00:00"), "song_name": "Lost", "artist_id": None},
            {"played_at_utc": ts("2024-05-01 19:00:00"), "song_name": "Kept"}]
    got = reports.most_listened(_fact(spark, rows)).collect()
    assert [r.song_name for r in got] == ["Kept"]


def test_new_discoveries_week_bucket(spark):
    rows = [
        {"played_at_utc": ts("2024-01-10 18:00:00"), "artist_id": "x1", "artist_name": "X1"},
        {"played_at_utc": ts("2024-01-23 18:00:00"), "artist_id": "x2", "artist_name": "X2"},
        {"played_at_utc": ts("2022-06-01 18:00:00"), "artist_id": "x3", "artist_name": "X3"},
        {"played_at_utc": ts("2024-01-05 18:00:00"), "artist_id": "x3", "artist_name": "X3"},
    ]
    got = {r.artist_id: r for r in reports.new_discoveries(_fact(spark, rows), "2024-01-25").collect()}
    assert set(got) == {"x1", "x2"}
    assert got["x1"].current_week == ts("2024-01-14 00:00:00")
    assert got["x2"].current_week == ts("2024-01-23 12:00:00")


def test_search_term_wildcards_and_tie_order(spark):
    rows = [{"played_at_utc": ts("2024-11-02 10:00:00"), "artist_name": "B.I", "artist_id": "b"},
            {"played_at_utc": ts("2024-11-02 11:00:00"), "artist_name": "Bxi", "artist_id": "c"},
            {"played_at_utc": ts("2024-11-02 12:00:00"), "artist_name": "Other", "artist_id": "d"}]
    p = plays(spark, rows)
    found = adhoc.recent_tracks(p, "2024-11-01", "2024-11-30", 20, "b_i").collect()
    assert sorted(r.artist_name for r in found) == ["B.I", "Bxi"]
    top = adhoc.top_artists(p, "2024-11-01", "2024-11-30", 2).orderBy("rank").collect()
    assert [r.artist_name for r in top] == ["B.I", "Bxi"]


def test_exclusions_are_counted_by_adhoc_queries_but_not_the_fact(spark):
    p = plays(spark, [{"played_at_utc": ts("2024-11-02 10:00:00")}, {"played_at_utc": ts("2024-11-03 10:00:00")}])
    excluded = spark.createDataFrame([(1, ts("2024-11-02 10:00:00"), None, None)] * 2, no_exclusions(spark).schema)
    listeners = spark.createDataFrame([], "listener_id bigint, display_name string, created_at_utc timestamp_ntz")
    assert adhoc.total_listens(p, listeners, "2024-11-01", "2024-11-30").first().total_plays == 2
    assert marts.listening_fact(p, excluded, genres(spark, [])).count() == 1


def test_archive_durations_round_half_away_from_zero(spark):
    text = spark.createDataFrame(
        [(1, "archive/1/2024/01/2024-01-01.csv", i + 1, "2024-01-01 10:00:0%d" % i, "", "s", "a", d, "", "", "", "", "", "", "junk")
         for i, d in enumerate(["161584.0", "161584.5", "", "nan"])],
        "listener_id bigint, file_path string, line_no int, played_at_utc string, played_date_utc string, song_name string,"
        " artist_name string, song_duration_ms string, song_link string, album_art_link string, album_name string,"
        " album_id string, artist_id string, track_id string, last_updated_datetime_utc string",
    )
    got = csv_files.type_archive_rows(text).orderBy("line_no").collect()
    assert [r.song_duration_ms for r in got] == [161584, 161585, None, None]
    assert all(r.last_updated_datetime_utc is None and r.song_link is None for r in got)


def test_artist_merge_keeps_stored_rows_and_restamps(spark):
    current = genres(spark, [("a1", "Stored", None), ("a2", "Two", "rock")])
    fetched = spark.createDataFrame(
        [(1, 1, "2024-01-01T00:00:00Z", ts("2024-01-01 00:00:00"), "a1", "Fetched", "pop"),
         (1, 2, "2024-01-01T00:00:00Z", ts("2024-01-01 00:00:00"), "a3", "Late", "jazz"),
         (2, 1, "2023-12-31T00:00:00Z", ts("2023-12-31 00:00:00"), "a3", "Early", "funk")],
        "listener_id bigint, page_no int, fetched_at_utc string, fetched_at timestamp_ntz, artist_id string,"
        " artist_name string, artist_genre string",
    )
    merged = dimensions.merge_artist_genres(current, fetched, "2024-02-01 00:00:00")
    got = {r.artist_id: r for r in merged.collect()}
    assert (got["a1"].artist_name, got["a1"].artist_genre) == ("Stored", None)
    assert (got["a3"].artist_name, got["a3"].artist_genre) == ("Early", "funk")
    assert {r.last_updated_datetime_utc for r in got.values()} == {ts("2024-02-01 00:00:00")}
    again = dimensions.merge_artist_genres(merged, fetched, "2024-02-01 00:00:00")
    assert sorted(again.collect()) == sorted(merged.collect())


def test_upsert_takes_incoming_nulls_and_keeps_source(spark):
    stored = plays(spark, [{"played_at_utc": ts("2024-01-01 10:00:00"), "source": "manual", "song_duration_ms": 5}])
    incoming = plays(spark, [{"played_at_utc": ts("2024-01-01 10:00:00"), "song_duration_ms": None, "song_name": "New",
                              "played_date_utc": dt.date(1999, 1, 1)},
                             {"played_at_utc": ts("2024-01-02 10:00:00")}]).drop("source")
    got = {r.played_at_utc: r for r in ingest.upsert_plays(stored, incoming).collect()}
    old = got[ts("2024-01-01 10:00:00")]
    assert (old.song_duration_ms, old.song_name, old.source, old.played_date_utc) == (None, "New", "manual", dt.date(2024, 1, 1))
    assert got[ts("2024-01-02 10:00:00")].source == "api"
    twice = ingest.upsert_plays(ingest.upsert_plays(stored, incoming), incoming)
    assert sorted(twice.collect()) == sorted(got.values())


def test_merge_audit_names_changed_columns(spark):
    stored = plays(spark, [{"played_at_utc": ts("2024-01-01 10:00:00")}, {"played_at_utc": ts("2024-01-01 11:00:00")}])
    incoming = plays(spark, [{"played_at_utc": ts("2024-01-01 10:00:00"), "song_name": "Renamed", "track_id": None},
                             {"played_at_utc": ts("2024-01-01 11:00:00")},
                             {"played_at_utc": ts("2024-01-01 12:00:00")}]).drop("source")
    got = {r.played_at_utc.hour: (r.action, r.changed_columns) for r in ingest.play_merge_audit(stored, incoming).collect()}
    assert got == {10: ("update", ["song_name", "track_id"]), 11: ("same", []), 12: ("insert", [])}


def _played_page(items):
    return json.dumps({"items": items, "next": None})


def _item(played_at, name="S", images=2, album_artist="Album Artist", track_artist="t-art"):
    return {"played_at": played_at, "track": {
        "id": "t1", "name": name, "duration_ms": 1000, "external_urls": {"web": "w"},
        "artists": [{"id": track_artist, "name": "Track Artist"}],
        "album": {"id": "al", "name": "A", "artists": [{"name": album_artist}],
                  "images": [{"url": f"img{i}"} for i in range(images)]}}}


def test_flatten_uses_album_artist_name_track_artist_id_and_second_image(spark):
    # Pages made up for the test; the third page row is deliberately truncated JSON.
    body = _played_page([_item("2024-01-01T10:00:00.123Z", images=1), _item("2024-01-01T09:00:00Z"),
                         {"played_at": "2024-01-01T08:00:00Z", "track": None}, _item("not a time")])
    rows = page_src.flatten_plays(pages(spark, [(1, "2024-01-01T11:00:00Z", 1, body), (1, "2024-01-01T11:00:00Z", 1, body),
                                                (1, "2024-01-01T11:00:00Z", 2, '{"items": [')])).collect()
    assert len(rows) == 4
    first = [r for r in rows if r.item_pos == 0][0]
    assert (first.artist_name, first.artist_id, first.album_art_link) == ("Album Artist", "t-art", None)
    assert first.played_at_utc == ts("2024-01-01 10:00:00.123")
    assert [r.album_art_link for r in rows if r.item_pos == 1] == ["img1", "img1"]


def test_quarantine_reasons(spark):
    # Made-up page bodies: truncated JSON, a rate-limit error object, and bodies missing fields.
    bad = pages(spark, [(1, "t", 1, '{"items": ['), (1, "t", 2, '{"error": {"status": 429}}'), (1, "t", 3, '{"next": null}'),
                        (1, "t", 4, '{"items": []}')])
    artists = pages(spark, [(1, "t", 1, '{"name": "no id"}'), (1, "t", 2, '{"id": "a"}')])
    got = page_src.quarantine_bad_pages(bad, artists, pages(spark, [])).collect()
    assert sorted((r.table_name, r.page_no, r.reason) for r in got) == [
        ("artist_pages", 1, "missing_field"), ("play_pages", 1, "unparseable"), ("play_pages", 2, "error"),
        ("play_pages", 3, "missing_field")]


def test_saved_snapshot_keeps_the_highest_page_and_empty_snapshot_empties(spark):
    def page(items):
        return json.dumps({"items": [{"added_at": "2024-01-01T00:00:00Z", "track": {"id": t, "name": n, "artists": [{"name": "A"}],
                                                                                     "album": {"name": "B"}}} for t, n in items]})
    rows = [(1, "2024-02-01T00:00:00Z", 1, page([("t1", "first"), ("t2", "x")])), (1, "2024-02-01T00:00:00Z", 2, page([("t1", "second")])),
            (2, "2024-02-01T00:00:00Z", 1, page([("t9", "y")])), (2, "2024-03-01T00:00:00Z", 1, page([]))]
    saved = pages(spark, rows)
    got = dimensions.latest_saved_tracks(saved, page_src.flatten_saved_items(saved)).collect()
    assert sorted((r.listener_id, r.track_id, r.song_name) for r in got) == [(1, "t1", "second"), (1, "t2", "x")]
    changes = dimensions.saved_library_changes(saved, page_src.flatten_saved_items(saved)).collect()
    assert [(r.listener_id, r.track_id, r.change) for r in changes] == [(2, "t9", "removed")]


def test_check_not_future_compares_in_the_same_zone(spark):
    fact = _fact(spark, [{"played_at_utc": ts("2024-01-20 01:00:00")}, {"played_at_utc": ts("2024-01-19 23:00:00")}])
    got = quality.check_not_future(fact, "2024-01-20 00:00:00").collect()
    assert [r.played_at_utc for r in got] == [ts("2024-01-20 01:00:00")]


def test_not_null_check_requires_duration_only_for_polled_plays(spark):
    fact = _fact(spark, [{"played_at_utc": ts("2024-01-01 10:00:00"), "song_duration_ms": None, "source": "backfill"},
                         {"played_at_utc": ts("2024-01-01 11:00:00"), "song_duration_ms": None, "song_name": None}])
    got = sorted((r.played_at_utc.hour, r.failed_column) for r in quality.fact_not_null(fact).collect())
    assert got == [(11, "song_duration_mins"), (11, "song_name")]


def test_playlist_batches_are_ordered_and_cut_at_the_size(spark):
    rows = [{"played_at_utc": ts("2024-02-01 12:00:00") + dt.timedelta(minutes=i), "track_id": f"t{i:03d}"} for i in range(5)]
    tracks = reports.yearly_tracks(_fact(spark, rows), [2024])
    got = reports.playlist_batches(tracks, size=2, uri_prefix="u:").orderBy("batch_no").collect()
    assert [(r.batch_no, r.n_tracks, r.uris) for r in got] == [(1, 2, "u:t000,u:t001"), (2, 2, "u:t002,u:t003"), (3, 1, "u:t004")]


def test_global_reports_count_distinct_listeners(spark):
    p = plays(spark, [{"listener_id": i % 2, "played_at_utc": ts("2024-11-02 10:00:00") + dt.timedelta(hours=i)} for i in range(5)])
    got = adhoc.artist_reach(p).first()
    assert (got.plays, got.listeners) == (5, 2)
    assert adhoc.global_top_artists(p, "2024-11-01", "2024-11-30").first().listeners == 2


def test_quality_report_counts_planted_violations(spark, tmp_dir):
    from encore.plans import build

    rows = [
        {"played_at_utc": ts("2023-11-05 06:30:00")},
        {"played_at_utc": ts("2023-11-05 07:30:00")},
        {"played_at_utc": ts("2024-01-02 10:00:00"), "song_name": None},
        {"played_at_utc": ts("2024-01-03 10:00:00"), "song_duration_ms": 0},
        {"played_at_utc": ts("2024-01-04 10:00:00"), "song_duration_ms": None},
        {"played_at_utc": ts("2024-01-20 01:00:00")},
    ]
    built = build.marts_for_checks(spark, plays(spark, rows), no_exclusions(spark), genres(spark, [("a1", "Artist", "pop")]),
                                   tmp_dir, "2024-01-25")
    report = {(r.model, r.check, r.columns): r.violations for r in quality.quality_report(built, "2024-01-20 00:00:00").collect()}
    assert len(report) == 24
    assert report[("fct_listening_activity", "unique", "listener_id, played_at")] == 1
    assert report[("dim_songs", "unique", "listener_id, played_at_ct")] == 1
    assert report[("fct_listening_activity", "not_null", "song_name")] == 1
    assert report[("fct_listening_activity", "not_null_where_api", "song_duration_mins")] == 1
    assert report[("fct_listening_activity", "positive_duration", "song_duration_mins")] == 1
    assert report[("fct_listening_activity", "not_future", "played_at")] == 1
    assert report[("dim_genres", "unique", "artist_id")] == 0
    # The repeated local hour also repeats in dim_songs and rpt_recently_listened; the NULL song
    # name also shows in dim_songs and rpt_most_listened.
    assert report[("rpt_recently_listened", "unique", "listener_id, played_at")] == 1
    assert report[("rpt_most_listened", "not_null", "artist_name, song_name, song_link")] == 1
    assert sum(report.values()) == 9
