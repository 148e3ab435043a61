"""Sessions, related artists, recommendations, genre history and audience sketches against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from encore.operators import affinity, genre_history, marts, reach, sessions
from encore.plans import jobs, summaries
from encore.sources.tables import read_table
from tests.helpers import no_exclusions, plays, ts

MINUTE = dt.timedelta(minutes=1)


def fact(spark, rows: list[dict]):
    return marts.listening_fact(plays(spark, rows), no_exclusions(spark), None)


def test_sessions_equal_a_walk_over_the_plays(spark):
    rng = random.Random(1)
    rows, want = [], []
    for listener in range(4):
        at, number, last = ts("2024-10-31 22:00:00"), 0, None
        for k in range(150):
            at += rng.choice([MINUTE, 29 * MINUTE, 30 * MINUTE, 30 * MINUTE + dt.timedelta(microseconds=1), 26 * 60 * MINUTE])
            ms, track = rng.choice([None, 0, 90_000]), rng.choice([None, "t", "T", "u"])
            rows.append({"listener_id": listener, "played_at_utc": at, "song_duration_ms": ms, "track_id": track})
            if last is None or at - last > 30 * MINUTE:
                number += 1
                want.append([listener, number, at, at, 0, None, set()])
            last = at
            row = want[-1]
            row[3], row[4], row[6] = at, row[4] + 1, row[6] | ({track} - {None})
            row[5] = row[5] if ms is None else (row[5] or 0) + ms / 60000
    got = sorted(map(tuple, sessions.listening_sessions(fact(spark, rows)).drop("artists").collect()))
    assert got == [(*r[:6], len(r[6])) for r in want]
    assert sessions.listening_sessions(fact(spark, rows[:0])).count() == 0


def test_days_with_many_artists_are_split_without_losing_a_pair(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(3), dt.date(2024, 1, 1 + rng.randrange(6)), f"a{rng.randrange(25):02}") for _ in range(400)]
    days = spark.createDataFrame(sorted(set(rows)), "listener_id int, played_date date, artist_id string")
    heard = defaultdict(set)
    for listener, date, artist in rows:
        heard[artist].add((listener, date))
    want = []
    for a in heard:
        near = [(len(heard[a] & heard[b]), len(heard[a] | heard[b]), b) for b in heard if b != a and len(heard[a] & heard[b]) > 1]
        near.sort(key=lambda r: (-r[0] / r[1], -r[0], r[2]))
        want += [(a, k + 1, b, both, both / either) for k, (both, either, b) in enumerate(near[:5])]
    for block in (3, 256):
        got = affinity.artist_similarity(days, limit=5, block_artists=block)
        assert sorted(map(tuple, got.select("artist_id", "rank", "related_artist_id", "days_together", "similarity").collect())) == sorted(want)


def test_best_tracks_are_the_best_of_all_candidates(spark):
    rng = random.Random(3)
    names = {f"t{k:02}": (f"a{k % 7}", f"song {k}", "x") for k in range(60)}
    heard = sorted({(u, f"t{min(int(rng.expovariate(0.06)), 59):02}") for u in range(12) for _ in range(5 + 8 * u)})
    taste = {(u, f"a{k}"): round(rng.random(), 3) for u in range(12) for k in rng.sample(range(7), 3)}
    reached = Counter(t for _, t in heard)
    table = spark.createDataFrame(heard, "listener_id long, track_id string")
    tracks = affinity.ordered_tracks(table, spark.createDataFrame([(t, *n) for t, n in names.items()], "track_id string, artist_id string, song_name string, artist_name string"))
    assert sorted(r.place for r in tracks.collect()) == list(range(1, len(reached) + 1))
    liked = spark.createDataFrame([(*k, s) for k, s in taste.items()], "listener_id long, artist_id string, share double")
    got = affinity.recommend_tracks(table, tracks, liked, 8).select("listener_id", "rank", "track_id").collect()
    want = []
    for u in range(12):
        score = {t: n * (1 + affinity.TASTE_WEIGHT * taste.get((u, names[t][0]), 0.0)) for t, n in reached.items() if (u, t) not in heard}
        want += [(u, k + 1, t) for k, t in enumerate(sorted(score, key=lambda t: (-score[t], t))[:8])]
    assert sorted(map(tuple, got)) == want


def test_recommended_tracks_are_played_later_far_more_often_than_others(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    found = jobs.staged(jobs.track_recommendations(spark, folder), "recommended")
    listened = jobs.fact(spark, folder, with_genres=False).filter("track_id IS NOT NULL")
    early = F.col("played_at_utc") < F.lit(jobs.TRAIN_UNTIL).cast("timestamp_ntz")
    shares = affinity.hit_shares(found, listened.filter(early), listened.filter(~early)).first()
    assert shares.listeners >= 20 and shares.recommended > 5 * shares.candidates > 0
    assert found.join(listened.filter(early), ["listener_id", "track_id"], "left_semi").isEmpty()


def test_genre_periods_join_equal_lookups_and_keep_null_apart_from_empty(spark):
    genres = [("01 10", "rock"), ("01 12", "rock"), ("02 09", "rock"), ("02 10", None), ("03 10", None), ("03 11", ""), ("04 10", "rock")]
    rows = [("a", ts(f"2024-01-{at}:00:00"), g) for at, g in genres] + [("b", ts("2024-01-01 00:00:00"), None)]
    found = genre_history.genre_periods(spark.createDataFrame(rows, "artist_id string, fetched_at timestamp_ntz, artist_genre string"))
    got = [(r.artist_genre, r.valid_from.strftime("%d %H"), r.valid_to and r.valid_to.strftime("%d %H")) for r in found.filter("artist_id = 'a'").orderBy("valid_from").collect()]
    assert got == [("rock", "01 10", "02 10"), (None, "02 10", "03 11"), ("", "03 11", "04 10"), ("rock", "04 10", None)]
    assert [r.valid_to for r in found.filter("artist_id = 'b'").collect()] == [None]


def test_audiences_from_sketches_stay_close_to_exact_counts(spark, tmp_dir):
    # 20,000 made-up listeners of one artist over three months, loaded in three portions of mixed dates, and a small artist.
    rows = spark.range(60_000).select(
        (F.col("id") % 20_000).alias("listener_id"),
        F.when(F.col("id") % 50 == 0, "small").otherwise("big").alias("artist_id"),
        F.date_add(F.lit("2024-01-30").cast("date"), F.pmod(F.xxhash64("id"), F.lit(60)).cast("int")).alias("played_date_utc"),
    )
    path = f"{tmp_dir}/summaries"
    for part in range(3):
        summaries.add_plays(spark, path, rows.filter(F.pmod(F.xxhash64("listener_id", "played_date_utc"), F.lit(3)) == part))
    stored = summaries.read_summaries(spark, path)
    assert stored.count() == stored.select("artist_id", "played_date_utc").distinct().count()
    exact = {}
    for r in rows.distinct().collect():
        sunday = r.played_date_utc + dt.timedelta(days=(6 - r.played_date_utc.weekday()) % 7)
        while sunday < r.played_date_utc + dt.timedelta(days=28):
            exact.setdefault((r.artist_id, sunday), set()).add(r.listener_id)
            sunday += dt.timedelta(days=7)
    got = {(r.artist_id, r.period_end): r.listeners_approx for r in reach.artist_monthly_listeners(stored).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(n - len(exact[k])) <= 0.05 * len(exact[k]) + 1 for k, n in got.items())
    march = reach.listeners_between(stored, "2024-03-01", "2024-03-10").collect()
    inside = rows.filter("played_date_utc BETWEEN '2024-03-01' AND '2024-03-10'")
    want = {r.artist_id: (r.plays, r.n) for r in inside.groupBy("artist_id").agg(F.count("*").alias("plays"), F.countDistinct("listener_id").alias("n")).collect()}
    assert {r.artist_id: r.plays for r in march} == {k: v[0] for k, v in want.items()}
    assert all(abs(r.listeners_approx - want[r.artist_id][1]) <= 0.05 * want[r.artist_id][1] + 1 for r in march)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_listeners_of_stored_plays(spark, data_dir, folder):
    log = read_table(spark, str(data_dir / folder), "play_log").filter("artist_id IS NOT NULL")
    got = jobs.artist_monthly_listeners(spark, str(data_dir / folder))
    exact = got.select("artist_id", "period_end").join(log, "artist_id").filter("played_date_utc BETWEEN period_end - 27 AND period_end")
    exact = exact.groupBy("artist_id", "period_end").agg(F.count("*").alias("n"), F.countDistinct("listener_id").alias("listeners"))
    both = got.join(exact, ["artist_id", "period_end"], "left")
    assert both.filter("n IS NULL OR n <> plays OR abs(listeners - listeners_approx) > 0.05 * listeners + 1").isEmpty()
