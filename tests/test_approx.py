"""Approximate aggregates stay within their stated error against exact brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from encore.operators import adhoc, reports
from encore.plans import jobs
from encore.sources.tables import read_table


def test_approx_artist_reach_within_five_percent(spark, sf001):
    plays = read_table(spark, sf001, "play_log")
    exact = {r.artist_id: r for r in adhoc.artist_reach(plays).collect()}
    approx = {r.artist_id: r for r in adhoc.approx_artist_reach(plays).collect()}
    assert set(exact) == set(approx)
    for k, e in exact.items():
        assert approx[k].plays == e.plays
        assert abs(approx[k].listeners_approx - e.listeners) <= 0.05 * e.listeners + 1


def test_approx_distinct_tracks_within_five_percent(spark, sf001):
    plays = read_table(spark, sf001, "play_log")
    exact = plays.groupBy("listener_id", F.year("played_date_utc").alias("year")).agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("track_id").alias("tracks"))
    got = {(r.listener_id, r.year): r for r in adhoc.approx_distinct_tracks(plays).collect()}
    for e in exact.collect():
        a = got[(e.listener_id, e.year)]
        assert a.plays == e.plays
        assert abs(a.tracks_approx - e.tracks) <= 0.05 * e.tracks + 1


def test_daily_minute_quantiles_are_members_with_a_close_rank(spark, sf001):
    days = reports.daily_totals(jobs.fact(spark, sf001)).filter(F.col("total_ms").isNotNull())
    values: dict[int, list[float]] = {}
    for r in days.collect():
        values.setdefault(r.listener_id, []).append(r.total_ms / 60000.0)
    got = jobs.approx_daily_minutes_quantiles(spark, sf001).collect()
    assert {r.listener_id for r in got} == set(values)
    for r in got:
        vals = sorted(values[r.listener_id])
        n = len(vals)
        assert r.active_days == n
        for q, v in ((0.5, r.p50_mins), (0.9, r.p90_mins)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
