"""Erasing listeners from everything that is stored about them.

Nothing is deleted in place. All tables, the replay archive's files and the marts are written anew below a fresh folder,
without the erased listeners. Readers move there once the result is confirmed, and the old folder can go as a whole.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.time import DEFAULT_TZ
from encore.plans import build
from encore.schemas import PLAY_COLUMNS
from encore.sources import archive_files, csv_files
from encore.sources.layout import FILE_OPTIONS
from encore.sources.tables import read_table, table_path

PERSONAL_TABLES = ("listeners", "play_log", "excluded_plays", "play_pages", "artist_pages", "saved_pages", "play_archive")
COUNTS = ("rows_before", "rows_removed", "rows_after")


class ErasureIncomplete(RuntimeError):
    """Something stored anew still holds an erased listener."""


def erase_listeners(
    spark: SparkSession, tables: Mapping[str, DataFrame], genres: DataFrame, listener_ids: Collection[int], out: str, as_of, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Store `tables` (those of `PERSONAL_TABLES`), archive files and marts below `out` without the listed accounts.

    Returns a row per table: rows before, removed, and read back from the new copy. Rows without a listener id stay. Ids
    that a table lacks remove nothing. Without any play left there are no marts. Raises `ErasureIncomplete` if any new table or file holds a listed account.
    """
    base, ids = out.rstrip("/"), sorted(listener_ids)
    listed = F.coalesce(F.col("listener_id").isin(ids), F.lit(False))
    for name in PERSONAL_TABLES:
        tables[name].filter(~listed).write.options(**FILE_OPTIONS).parquet(table_path(base, name))
    kept = {name: read_table(spark, base, name) for name in PERSONAL_TABLES}

    archive = kept["play_archive"].select("file_path", "line_no", *PLAY_COLUMNS)
    archive_files.write_archive_files(archive, f"{base}/files").agg(F.sum("lines")).collect()
    stored = list(kept.values())
    if not kept["play_log"].isEmpty():
        marts = build.build_marts(spark, kept["play_log"], kept["excluded_plays"], genres, f"{base}/marts", as_of, tz)
        stored += [marts[m] for m in ("fct_listening_activity", "dim_songs", "fct_listening_activity_trends")]
    if not archive.isEmpty():
        stored.append(csv_files.scan_archive(spark, f"{base}/files"))
    left = reduce(DataFrame.unionAll, [df.filter(listed).select("listener_id") for df in stored])
    if not left.isEmpty():
        raise ErasureIncomplete(f"erased listeners are still stored below {base}")

    def counts(name: str, df: DataFrame, new: bool) -> DataFrame:
        rows, none = F.count(F.lit(1)), F.lit(0).cast("bigint")
        found = [none, none, rows] if new else [rows, F.count_if(listed), none]
        return df.agg(*[c.alias(n) for c, n in zip(found, COUNTS, strict=True)]).select(F.lit(name).alias("table_name"), *COUNTS)

    each = [counts(name, df, new) for new, of in ((False, tables), (True, kept)) for name, df in of.items() if name in PERSONAL_TABLES]
    return reduce(DataFrame.unionAll, each).groupBy("table_name").agg(*[F.sum(n).alias(n) for n in COUNTS])
