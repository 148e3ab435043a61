"""Results do not depend on the session time zone or on ANSI mode (the caller owns the session)."""

from __future__ import annotations

import pytest

from encore.plans import jobs

NAMES = ["listening_trends", "new_discoveries", "flatten_plays", "sync_cursor", "check_not_future", "stale_artist_genres"]


@pytest.fixture()
def other_session_settings(spark):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
    yield lambda: (spark.conf.set("spark.sql.session.timeZone", "America/New_York"), spark.conf.set("spark.sql.ansi.enabled", "false"))
    for k, v in saved.items():
        spark.conf.set(k, v)


def test_same_rows_under_another_zone_and_without_ansi(spark, sf001, other_session_settings):
    before = {n: sorted(map(repr, getattr(jobs, n)(spark, sf001).collect())) for n in NAMES}
    other_session_settings()
    for n in NAMES:
        assert sorted(map(repr, getattr(jobs, n)(spark, sf001).collect())) == before[n], n
