"""Comparing the play table with what was landed and archived, to find days that lost plays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STORED, LANDED, ARCHIVED = 1, 2, 4
KEY = ["listener_id", "played_at_utc"]


def play_reconciliation(plays: DataFrame, landed: DataFrame, archived: DataFrame) -> DataFrame:
    """Per listener and UTC date: plays in each source, lost ones, and those that the archive can restore.

    Each source is reduced to one bit per play, so that all three meet in one aggregation and need no join. Copies
    within a source count once. Archive rows without a play time are ignored.
    """
    sources = [(plays, STORED), (landed, LANDED), (archived.filter(F.col("played_at_utc").isNotNull()), ARCHIVED)]
    first, second, third = (df.select(*KEY, F.lit(bit).alias("source")) for df, bit in sources)
    keys = first.unionByName(second).unionByName(third).groupBy(*KEY).agg(F.bit_or("source").alias("found"))

    def within(bit: int) -> Column:
        return F.col("found").bitwiseAND(bit) != 0

    return keys.groupBy("listener_id", F.to_date("played_at_utc").alias("play_date")).agg(
        F.count_if(within(STORED)).alias("stored"),
        F.count_if(within(LANDED)).alias("landed"),
        F.count_if(within(ARCHIVED)).alias("archived"),
        F.count_if(~within(STORED)).alias("lost"),
        F.count_if(~within(STORED) & within(ARCHIVED)).alias("restorable"),
        F.count_if(~within(ARCHIVED)).alias("unarchived"),
    )
