"""Filling details that stored plays lack, above all imported ones, and bringing the marts in line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.functions.time import DEFAULT_TZ
from encore.operators import songs
from encore.plans import build, stores
from encore.session import staged
from encore.sources import storage


def repair_play_details(
    spark: SparkSession, store: str, excluded: DataFrame, genres: DataFrame, marts_dir: str, as_of, tz: str = DEFAULT_TZ
) -> list[str]:
    """Fill missing names, durations and ids from other plays of the same song, in the play table and its marts.

    Only UTC days with a play that gains a detail are rewritten; returns them. A second run finds none. The days are noted
    beside the marts until these are done, so a run after a stopped one still brings them up to date.
    """
    plays = spark.read.schema(stores.STORE_SCHEMA).parquet(store)
    usual = staged(songs.usual_details(plays), "usual-details")
    found = songs.repairable(plays, usual).select(stores.PLAY_DAY).distinct().collect()
    note = f"{marts_dir.rstrip('/')}/_days_to_repair"
    days = sorted({r[0] for r in found} | set((storage.read_text(note) or "").split()))
    if days:
        storage.write_text(note, "\n".join(days))
        stores.repair_days(spark, store, days, usual)
        build.refresh_marts(spark, store, days, genres.limit(0), excluded, genres, marts_dir, as_of, tz)
        storage.write_text(note, "")
    return days
