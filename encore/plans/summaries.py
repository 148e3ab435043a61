"""Stored summaries per artist and UTC date, kept up to date with loaded plays (see `encore.operators.reach`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import reach
from encore.plans import stores
from encore.session import scratch_path, staged
from encore.sources import storage

_KEYS = ["artist_id", "played_date_utc"]
_SCHEMA = "artist_id string, played_date_utc date, plays long, listeners binary, month string"


def _by_month(plays: DataFrame) -> DataFrame:
    return reach.artist_day_summaries(plays).withColumn("month", F.date_format("played_date_utc", "yyyy-MM"))


def _publish(summaries: DataFrame, path: str) -> None:
    """Write whole months in place of the stored ones."""
    writer = summaries.hint("rebalance", F.col("month")).write.partitionBy("month").option("partitionOverwriteMode", "dynamic")
    writer.mode("overwrite").parquet(path)


def add_plays(spark: SparkSession, path: str, plays: DataFrame) -> None:
    """Add plays that the summaries at `path` do not count yet; only the months they fall in are rewritten.

    Portions may come in any order and size. The first one creates the table.
    """
    fresh = staged(_by_month(plays), "artist-days")
    if storage.exists(path):
        months = [r[0] for r in fresh.select("month").distinct().collect()]  # partition values
        stored = spark.read.schema(_SCHEMA).parquet(path).filter(F.col("month").isin(months))
        fresh = staged(reach.merge_summaries(stored.unionByName(fresh), [*_KEYS, "month"]), "artist-days")
    _publish(fresh, path)


def refresh_days(spark: SparkSession, path: str, store: str, days: list[str], staging: str | None = None) -> None:
    """Count the play table's plays of some UTC days anew, whether they were added, corrected or counted before.

    Summaries that do not exist yet are made from the whole play table. A load that may be stopped and run again names its
    own `staging` folder: the new months are computed there once, and a second run only publishes them.
    """
    staging = staging or scratch_path(spark, "artist-days")
    if not storage.exists(f"{staging}/_SUCCESS"):
        if storage.exists(f"{path}/_SUCCESS"):
            in_days = F.date_format("played_date_utc", "yyyy-MM-dd").isin(days)
            others = read_summaries(spark, path).filter(F.col("month").isin(sorted({d[:7] for d in days})) & ~in_days)
            fresh = others.unionByName(_by_month(stores.read_days(spark, store, days)))
        else:
            fresh = _by_month(stores.read_play_store(spark, store))
        fresh.write.mode("overwrite").parquet(staging)
    _publish(spark.read.schema(_SCHEMA).parquet(staging), path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """One row per artist and UTC date."""
    return spark.read.schema(_SCHEMA).parquet(path)
