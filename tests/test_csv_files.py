"""CSV batches and the replay archive: exact round trips and strict failures."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from encore.operators import archive
from encore.schemas import PLAY_COLUMNS
from encore.sources import archive_files, csv_files
from tests.helpers import plays, ts

# Made-up song and artist names chosen to stress quoting, newlines, blanks and non-ASCII text.
AWKWARD = ['comma, inside', 'double "quote"', "line\nbreak", "日本語のタイトル", "NA", "  padded  ", "x" * 230]


def _awkward_plays(spark):
    rows = []
    for i, name in enumerate(AWKWARD):
        rows.append({"listener_id": 7, "played_at_utc": ts("2024-03-10 07:59:59.123456") + dt.timedelta(hours=i * 7),
                     "song_name": name, "artist_name": AWKWARD[-1 - i], "song_duration_ms": None if i == 2 else 1000 + i,
                     "last_updated_datetime_utc": ts("2024-03-11 00:00:00.000001"), "track_id": None if i == 3 else f"t{i}"})
    return plays(spark, rows)


def test_csv_batch_round_trip_is_exact(spark, tmp_dir):
    df = _awkward_plays(spark)
    path = f"{tmp_dir}/batch"
    csv_files.write_plays_csv(df, path)
    back = csv_files.read_load_csv(spark, path)
    assert sorted(back.collect()) == sorted(df.collect())


def _write_text(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


HEADER = ("listener_id,played_at_utc,played_date_utc,song_name,artist_name,song_duration_ms,song_link,album_art_link,"
          "album_name,album_id,artist_id,track_id,last_updated_datetime_utc,source\n")
GOOD = "1,2024-01-01 10:00:00.000000,2024-01-01,s,a,1000,l,i,al,b,a1,t1,2024-01-01 11:00:00.000000,api\n"


# Made-up CSV batches, each deliberately broken in one way.
@pytest.mark.parametrize(
    "content",
    [
        HEADER.replace("song_name", "title") + GOOD,
        HEADER + GOOD.replace(",api", ""),
        HEADER + GOOD.replace(",1000,", ",lots,"),
        HEADER + GOOD.replace("2024-01-01 10:00:00.000000", "yesterday"),
    ],
    ids=["wrong-header", "missing-field", "bad-integer", "bad-timestamp"],
)
def test_strict_load_fails_on_any_bad_row(spark, tmp_dir, content):
    _write_text(f"{tmp_dir}/part.csv", content)
    with pytest.raises((PySparkException, Py4JJavaError)):
        csv_files.read_load_csv(spark, tmp_dir).collect()


def test_strict_load_accepts_a_good_batch(spark, tmp_dir):
    _write_text(f"{tmp_dir}/part.csv", HEADER + GOOD)
    row = csv_files.read_load_csv(spark, tmp_dir).first()
    assert (row.played_at_utc, row.song_duration_ms, row.source) == (ts("2024-01-01 10:00:00"), 1000, "api")


def test_partitioned_archive_write_round_trip(spark, tmp_dir):
    df = _awkward_plays(spark).drop("source")
    csv_files.write_play_archive(df, f"{tmp_dir}/arch")
    csv_files.write_play_archive(df.limit(0), f"{tmp_dir}/arch")
    back = csv_files.read_written_archive(spark, f"{tmp_dir}/arch")
    assert sorted(back.drop("year", "month", "day").collect()) == sorted(df.collect())
    for r in back.collect():
        assert (r.year, r.month, r.day) == (r.played_at_utc.year, r.played_at_utc.month, r.played_at_utc.day)


def _archive_text(spark, rows):
    cols = ("listener_id bigint, file_path string, line_no int, played_at_utc string, played_date_utc string, song_name string,"
            " artist_name string, song_duration_ms string, song_link string, album_art_link string, album_name string,"
            " album_id string, artist_id string, track_id string, last_updated_datetime_utc string")
    return spark.createDataFrame(rows, cols)


def _line(lid, path, no, played, name="s", dur="1000"):
    return (lid, path, no, played, played[:10], name, "a", dur, "l", "", "al", "b", "a1", "t1", "nan")


def test_archive_files_scan_back_with_paths_and_line_numbers(spark, tmp_dir):
    rows = [
        _line(1, "archive/1/2024/01/2024-01-01.csv", 1, "2024-01-01 10:00:00.000001", name='x, "y"\nz'),
        _line(1, "archive/1/2024/01/2024-01-01.csv", 2, "2024-01-01T11:00:00Z", name=""),
        _line(1, "archive/1/2024/01/2024-01-01.csv", 3, "2024-01-02 00:30:00"),
        _line(1, "archive/1/2024/01/2024-01-02.csv", 1, "2024-01-02 00:30:00"),
        _line(1, "archive/1/2024/01/2024-01-02.csv", 2, "2024-01-02 00:30:00"),
    ]
    text = _archive_text(spark, rows)
    archive_files.write_archive_files(text, tmp_dir).collect()
    scanned = csv_files.scan_archive(spark, tmp_dir)
    assert sorted(scanned.collect()) == sorted(text.collect())
    audit = archive.archive_misfiled_rows(csv_files.type_archive_rows(scanned)).collect()
    assert sorted((r.file_path[-14:], r.line_no, r.reason) for r in audit) == [
        ("2024-01-01.csv", 3, "misfiled"), ("2024-01-02.csv", 1, "repeated"), ("2024-01-02.csv", 2, "repeated")]


def test_compaction_keeps_each_play_once_in_its_own_day(spark, tmp_dir):
    rows = [
        _line(1, "archive/1/2024/01/2024-01-01.csv", 1, "2024-01-01 10:00:00"),
        _line(1, "archive/1/2024/01/2024-01-01.csv", 2, "2024-01-02 00:30:00", name="misfiled copy"),
        _line(1, "archive/1/2024/01/2024-01-02.csv", 1, "2024-01-02 00:30:00", name="own-day copy"),
        _line(1, "archive/1/2024/01/2024-01-02.csv", 2, "2024-01-02 00:10:00"),
        _line(1, "archive/1/2024/01/2024-01-02.csv", 3, "bad time"),
    ]
    text = _archive_text(spark, rows)
    got = archive.archive_compaction(text).collect()
    assert sorted((r.file_path, r.line_no, r.played_at_utc, r.song_name) for r in got) == [
        ("archive/1/2024/01/2024-01-01.csv", 1, "2024-01-01 10:00:00", "s"),
        ("archive/1/2024/01/2024-01-02.csv", 1, "2024-01-02 00:10:00", "s"),
        ("archive/1/2024/01/2024-01-02.csv", 2, "2024-01-02 00:30:00", "misfiled copy"),
    ]


def test_csv_batches_are_written_in_files_of_a_limited_size(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 10)
    log = plays(spark, [{"played_at_utc": ts(f"2024-01-{day:02d} 12:00:00"), "song_name": "two\nlines"} for day in range(1, 26)]).coalesce(1)
    csv_files.write_plays_csv(log, f"{tmp_dir}/batch")
    assert len(list(Path(tmp_dir, "batch").glob("part-*.csv"))) == 3
    assert sorted(csv_files.read_load_csv(spark, f"{tmp_dir}/batch").collect()) == sorted(log.collect())


def test_archive_files_are_written_without_a_pandas_group_each(spark, tmp_dir, capsys):
    rows = [(f"archive/1/2024/01/2024-01-0{k % 3 + 1}.csv", k + 1, *[None if k == 4 else f"{c} {k}" for c in PLAY_COLUMNS]) for k in range(9)]
    text = spark.createDataFrame(rows, f"file_path string, line_no int, {', '.join(f'{c} string' for c in PLAY_COLUMNS)}")
    written = archive_files.write_archive_files(text, f"{tmp_dir}/files")
    written.explain()
    assert "FlatMapGroupsInPandas" not in capsys.readouterr().out
    assert sorted(r.lines for r in written.collect()) == [3, 3, 3]
    lines = Path(tmp_dir, "files/archive/1/2024/01/2024-01-02.csv").read_text().splitlines()
    assert [line.split(",")[0] for line in lines] == [PLAY_COLUMNS[0], *(f"{PLAY_COLUMNS[0]} {k}" if k != 4 else "" for k in (1, 4, 7))]
