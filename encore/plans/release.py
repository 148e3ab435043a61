"""Publishing the weekly summary, listener by listener, only where the data behind it is sound."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.time import DEFAULT_TZ
from encore.operators import adhoc, marts, quality, reports
from encore.session import staged


def failed_checks(fact: DataFrame, now, as_of, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each listener with rows that fail a check, and the names of those checks in alphabetical order."""

    def lacks(rows: DataFrame, *cols: str) -> DataFrame:
        return quality.check_not_null(rows, cols)

    found = {
        "check_not_future": quality.check_not_future(fact, now, tz),
        "check_not_null": quality.fact_not_null(fact),
        "check_positive_duration": quality.check_positive_duration(fact),
        "check_unique": quality.fact_unique_local_time(fact),
        "most_listened": lacks(reports.most_listened(fact), "song_name", "artist_name", "song_link"),
        "new_discoveries": lacks(reports.new_discoveries(fact, as_of), "artist_id"),
    }
    failed = [rows.select("listener_id", F.lit(name).alias("name")).distinct() for name, rows in found.items()]
    return reduce(DataFrame.unionByName, failed).groupBy("listener_id").agg(F.array_sort(F.collect_set("name")).alias("failed_checks"))


def release_weekly_summary(
    spark: SparkSession, plays: DataFrame, excluded: DataFrame, genres: DataFrame, published: str, as_of, now, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Write the weekly summary of every listener who passes all checks to `published`, and return who was released.

    The summary and the outcome of all checks are complete before anything is written there, so a reader never sees figures
    that a later check rejects. The week's earlier release is replaced as a whole; other weeks stay.
    """
    fact = staged(marts.listening_fact(plays, excluded, genres, tz), "fact-to-check")
    summary = staged(adhoc.weekly_summary(plays, genres, as_of), "weekly-summary")
    totals = summary.filter("section = 'total' AND label = 'plays'").select("listener_id", "week_start", F.col("value").alias("plays"))
    checks = F.coalesce("failed_checks", F.array().cast("array<string>"))
    verdict = totals.join(failed_checks(fact, now, as_of, tz), "listener_id", "left").withColumn("failed_checks", checks)
    verdict = staged(verdict.withColumn("released", F.size("failed_checks") == 0), "release")

    released = summary.join(verdict.filter("released").select("listener_id"), "listener_id", "left_semi")
    week = adhoc.summary_week_start(as_of)
    released.write.mode("overwrite").parquet(f"{published.rstrip('/')}/week={week}")
    return verdict


def read_published(spark: SparkSession, published: str) -> DataFrame:
    """All released summaries."""
    return spark.read.parquet(published).drop("week")
