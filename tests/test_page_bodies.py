"""Landed bodies and search terms that a lenient parser would misread; all values here are made up for the tests."""

from __future__ import annotations

import json

import pytest

from encore.operators import adhoc
from encore.schemas import ARCHIVE_TEXT, PLAY_COLUMNS
from encore.sources import pages
from encore.sources.csv_files import type_archive_rows

PAGE = {"items": [{"played_at": "2024-11-20T10:00:00.1234567Z", "track": {"id": "t1", "name": "A"}}]}


def _page(spark, body):
    return spark.createDataFrame([(1, "2024-11-20T11:00:02Z", 0, body)], "listener_id long, fetched_at_utc string, page_no int, body string")


def test_a_fraction_beyond_microseconds_is_cut_not_dropped(spark):
    row = pages.flatten_plays(_page(spark, json.dumps(PAGE))).first()
    assert row.played_at_utc.microsecond == 123456


@pytest.mark.parametrize("tail", [" junk", "{}", ",{}", "]"])
def test_a_body_with_more_than_one_object_is_quarantined(spark, tail):
    page = _page(spark, json.dumps(PAGE) + tail)
    assert pages.flatten_plays(page).count() == 0
    assert page.select(pages.page_problem(page.body, "items")).first()[0] == "unparseable"


def test_a_backslash_in_a_search_term_is_a_plain_character(spark):
    names = spark.createDataFrame([("AC\\DC",), ("ACDC",)], "name string")
    assert [r.name for r in names.filter(adhoc.contains_term("name", "c\\d")).collect()] == ["AC\\DC"]


def test_one_bad_item_does_not_lose_the_others(spark):
    good = '{"played_at": "2024-12-01T10:00:0%d.5Z", "track": {"id": "t%d", "name": "s"}}'
    items = [good % (1, 1), "7", '"text"', "[1]", "null", '{"played_at": 5, "track": 6}', good % (2, 2)]
    body = '{"items": [' + ", ".join(items) + "]}"
    landed = _page(spark, body)
    assert [(r.track_id, r.item_pos) for r in pages.flatten_plays(landed).orderBy("item_pos").collect()] == [("t1", 0), ("t2", 6)]
    assert landed.select(pages.page_problem(landed.body, "items")).first()[0] is None


def test_archived_fractions_and_durations_are_read_exactly(spark):
    times = {"2024-01-01 00:00:00.123456": True, "2024-01-01 00:00:00.1234567": False, "2024-01-01T00:00:00.1234567Z": False, "2024-01-01T00:00:00.1Z": True}
    row = dict.fromkeys(PLAY_COLUMNS, "")
    durations = ["161584.4999999", "161584.5", "-0.5", ""]
    rows = [(1, "f", k, *{**row, "played_at_utc": t, "song_duration_ms": d}.values()) for k, (t, d) in enumerate(zip(times, durations, strict=True))]
    got = type_archive_rows(spark.createDataFrame(rows, ARCHIVE_TEXT)).orderBy("line_no").collect()
    assert [r.played_at_utc is not None for r in got] == list(times.values())
    assert [r.song_duration_ms for r in got] == [161584, 161585, -1, None]
