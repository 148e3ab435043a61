"""Data checks over the marts. Each check returns its violating rows; no rows means a pass."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.time import DEFAULT_TZ, to_local
from encore.operators import LISTENER


def check_unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-NULL keys that occur more than once, with their count `n`."""
    present = df
    for c in cols:
        present = present.filter(F.col(c).isNotNull())
    return present.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


def check_not_null(df: DataFrame, cols: Sequence[str], where=None) -> DataFrame:
    """Rows with a NULL in any of `cols` (only rows matching `where`, when given)."""
    rows = df if where is None else df.filter(where)
    cond = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else (cond | F.col(c).isNull())
    return rows.filter(cond)


def fact_not_null(fact: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """One row per fact row and failing column; duration is required only for polled plays."""
    checks = [
        ("played_at", F.col("played_at").isNull()),
        ("song_name", F.col("song_name").isNull()),
        ("artist_name", F.col("artist_name").isNull()),
        ("song_duration_mins", F.col("song_duration_mins").isNull() & (F.col("source") == "api")),
    ]
    failed = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    return fact.select(*keys, "played_at_utc", F.explode(failed).alias("failed_column"))


def check_not_future(fact: DataFrame, now: dt.datetime | str, tz: str = DEFAULT_TZ, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Plays whose local time is later than `now` (a UTC instant) converted to the same zone."""
    local_now = to_local(F.lit(str(now)).cast("timestamp_ntz"), tz)
    return fact.filter(F.col("played_at") > local_now).select(*keys, "played_at_utc", "played_at")


def check_positive_duration(fact: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Plays with a duration of zero or less; NULL passes."""
    return fact.filter(F.col("song_duration_mins") <= 0).select(*keys, "played_at_utc", "song_duration_ms")


def fact_unique_local_time(fact: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Local play times seen more than once per listener (e.g. the repeated hour when clocks fall back)."""
    return check_unique(fact, [*keys, "played_at"])


def _model_checks(
    model: str, df: DataFrame, key: Sequence[str] | None, checks: list[tuple[str, list[str], object]]
) -> DataFrame:
    """All checks of one model in one pass: uniqueness of `key` (if given) and row-level checks.

    With a key, rows are grouped by it once (one shuffle, combined map-side); duplicate keys
    and row-level violations are counted from the same groups.
    """
    if key:
        key_present = F.lit(True)
        for c in key:
            key_present = key_present & F.col(c).isNotNull()
        groups = df.groupBy(*key).agg(
            F.count(F.lit(1)).alias("n"), *[F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)]
        )
        counts = groups.agg(
            F.count_if((F.col("n") > 1) & key_present).alias("u"),
            *[F.coalesce(F.sum(f"c{i}"), F.lit(0)).cast("bigint").alias(f"c{i}") for i in range(len(checks))],
        )
        named = [("unique", list(key), "u")]
    else:
        counts = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)])
        named = []
    named += [(check, cols, f"c{i}") for i, (check, cols, _) in enumerate(checks)]
    rows = F.array(
        *[
            F.struct(
                F.lit(model).alias("model"),
                F.lit(check).alias("check"),
                F.lit(", ".join(cols)).alias("columns"),
                F.col(col).cast("bigint").alias("violations"),
            )
            for check, cols, col in named
        ]
    )
    return counts.select(F.inline(rows)).withColumn("passed", F.col("violations") == 0)


def _any_null(cols: Sequence[str]):
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def quality_report(marts: dict[str, DataFrame], now, tz: str = DEFAULT_TZ, keys: Sequence[str] = LISTENER) -> DataFrame:
    """All 24 checks over the marts, one row each: model, check, columns, violations, passed.

    `marts` maps model names to DataFrames: dim_songs, dim_genres, fct_listening_activity,
    fct_listening_activity_trends, rpt_most_listened, rpt_recently_listened, rpt_new_discovers,
    rpt_hour_of_week, rpt_listening_streaks. Keys are per listener, so uniqueness is checked
    within a listener. Row-level checks of one model share one pass over it.
    """
    k = list(keys)
    local_now = to_local(F.lit(str(now)).cast("timestamp_ntz"), tz)
    unique = [
        ("dim_songs", [*k, "played_at_ct"]),
        ("dim_genres", ["artist_id"]),
        ("fct_listening_activity", [*k, "played_at"]),
        ("fct_listening_activity_trends", [*k, "granularity", "period_start_date"]),
        ("rpt_most_listened", [*k, "artist_name", "song_name", "song_link"]),
        ("rpt_recently_listened", [*k, "played_at"]),
        ("rpt_hour_of_week", [*k, "played_at_day_of_week", "played_at_hour"]),
        ("rpt_listening_streaks", [*k, "streak_group"]),
    ]
    not_null = {
        "dim_songs": [["played_at_ct"], ["song_name"], ["artist_name"]],
        "dim_genres": [["artist_id"]],
        "fct_listening_activity": [["played_at"], ["song_name"], ["artist_name"]],
        "fct_listening_activity_trends": [["granularity", "period_start_date"]],
        "rpt_most_listened": [["artist_name", "song_name", "song_link"]],
        "rpt_recently_listened": [["played_at"]],
        "rpt_new_discovers": [["artist_id", "current_week"]],
        "rpt_hour_of_week": [["played_at_day_of_week", "played_at_hour"]],
        "rpt_listening_streaks": [["streak_group"]],
    }
    fact_extra = [
        ("not_null_where_api", ["song_duration_mins"], F.col("song_duration_mins").isNull() & (F.col("source") == "api")),
        ("not_future", ["played_at"], F.col("played_at") > local_now),
        ("positive_duration", ["song_duration_mins"], F.col("song_duration_mins") <= 0),
    ]
    unique_key = dict(unique)
    parts = []
    for model, groups in not_null.items():
        checks = [("not_null", cols, _any_null(cols)) for cols in groups]
        if model == "fct_listening_activity":
            checks += fact_extra
        parts.append(_model_checks(model, marts[model], unique_key.get(model), checks))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
