"""Top-k helpers with a total, documented tie order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asc_nulls_last(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows per `keys` by `order`, numbered from 1 in `rank_col`.

    With keys, a `row_number() <= k` filter lets Spark insert a partial group limit before the
    shuffle, so a heavy key sends at most k rows per map task. Without keys, a global
    `orderBy().limit()` keeps only k rows per partition before the final merge.
    """
    if keys:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= k)
    limited = df.orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one partition is bounded.
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
