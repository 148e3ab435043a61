"""Stored tables that jobs update: the play table, the artist dimension, saved tracks, the archive.

The play table is Parquet partitioned by the UTC day of the play (`play_day`). The day follows
from the key, so an upsert never moves a row: it reads only the days a batch touches (a poll
brings a day or two), writes the merged rows to a staging folder, then replaces just those
partitions (dynamic partition overwrite). Backfills append new files and never rewrite
existing ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators import archive, dimensions, ingest, songs
from encore.schemas import PLAYS
from encore.session import scratch_path, staged
from encore.sources import archive_files, csv_files, storage
from encore.sources.layout import FILE_OPTIONS, cluster_by_day

PLAY_DAY = "play_day"
STORED = [f.name for f in PLAYS.fields]
# The play columns, which landed item last wrote the row (see ingest.upsert_ranked), and the day.
RANK_FIELDS = [
    T.StructField("src_fetched_at", T.TimestampNTZType()),
    T.StructField("src_page_no", T.IntegerType()),
    T.StructField("src_item_pos", T.IntegerType()),
]
STORE_SCHEMA = T.StructType([*PLAYS.fields, *RANK_FIELDS, T.StructField(PLAY_DAY, T.StringType())])


class KeyViolation(ValueError):
    """A table about to be written has a NULL or repeated key."""


def day_of(ts: str = "played_at_utc"):
    return F.date_format(ts, "yyyy-MM-dd")


def _with_day(plays: DataFrame) -> DataFrame:
    rank = [
        F.col(f.name) if f.name in plays.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in RANK_FIELDS
    ]
    return plays.select(*STORED, *rank, day_of().alias(PLAY_DAY))


def _write_days(
    df: DataFrame, path: str, mode: str, files_per_day: int | None = None, dynamic: bool = False, clustered: bool = False
) -> None:
    """Write rows with their day column, clustered by day (see `layout.cluster_by_day`) unless they are already."""
    writer = (df if clustered else cluster_by_day(df, PLAY_DAY, files_per_day=files_per_day)).write.options(**FILE_OPTIONS)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.mode(mode).partitionBy(PLAY_DAY).parquet(path)


def days_with_artists(spark: SparkSession, path: str, artists: DataFrame) -> list[str]:
    """UTC days of the play table holding a play of any of `artists` (a column `artist_id`).

    Reads only the artist_id column and the partition values; returns partition values.
    """
    plays = spark.read.schema(STORE_SCHEMA).parquet(path).select("artist_id", PLAY_DAY)
    hits = plays.join(artists.select("artist_id").distinct(), "artist_id", "left_semi")
    return [r[0] for r in hits.select(PLAY_DAY).distinct().collect()]


def days_of(plays: DataFrame) -> list[str]:
    """Distinct UTC days of the plays' keys: partition values, at most one per calendar day."""
    return [r[0] for r in plays.filter(F.col("played_at_utc").isNotNull()).select(day_of()).distinct().collect()]


def init_play_store(plays: DataFrame, path: str, files_per_day: int | None = None) -> None:
    """Create the play table at `path` from stored plays (for example an export of an existing table).

    `files_per_day` fixes how many files a day gets; by default its size decides.
    """
    _write_days(_with_day(plays), path, "errorifexists", files_per_day)


def read_play_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(path).select(*STORED)


def read_days(spark: SparkSession, path: str, days: list[str]) -> DataFrame:
    """Stored rows of the given days only, listing just those partition folders (not the whole table)."""
    folders = [f"{path.rstrip('/')}/{PLAY_DAY}={d}" for d in sorted(days)]
    present = [f for f in folders if storage.exists(f)]
    if not present:
        return spark.createDataFrame([], STORE_SCHEMA)
    return spark.read.schema(STORE_SCHEMA).option("basePath", path).parquet(*present)


def upsert_play_store(spark: SparkSession, path: str, incoming: DataFrame, staging: str | None = None) -> None:
    """Upsert winning incoming plays (one per key) into the play table at `path`.

    Only partitions of days present in the batch are read and rewritten: the distinct days are
    fetched (a handful of partition values, bounded by the calendar span of one batch, never
    data rows) and become a partition filter on the scan.

    A load that may be stopped and run again names its own `staging` folder: the merged days are
    computed there once, and a second run only publishes them.
    """
    staging = staging or scratch_path(spark, "play-upsert")
    if storage.exists(f"{staging}/_SUCCESS"):
        _write_days(spark.read.schema(STORE_SCHEMA).parquet(staging), path, "overwrite", dynamic=True)
        return
    stored = read_days(spark, path, days_of(incoming)).drop(PLAY_DAY)
    merged = ingest.merged_rows(stored, incoming)
    untouched_in_days = stored.join(incoming.select(*ingest.PLAY_KEY), ingest.PLAY_KEY, "left_anti")
    _with_day(merged.unionByName(untouched_in_days)).write.mode("overwrite").partitionBy(PLAY_DAY).parquet(staging)
    _write_days(spark.read.schema(STORE_SCHEMA).parquet(staging), path, "overwrite", dynamic=True)


def append_play_store(rows: DataFrame, path: str) -> None:
    """Append new plays to the play table; existing files are never rewritten."""
    _write_days(_with_day(rows), path, "append")


def validate_key(df: DataFrame, key: list[str]) -> None:
    """Raise `KeyViolation` when any key column is NULL or a key repeats; reads only the key columns."""
    null_key = F.lit(False)
    for c in key:
        null_key = null_key | F.col(c).isNull()
    bad = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter(null_key | (F.col("n") > 1))
    if not bad.isEmpty():
        raise KeyViolation(f"NULL or repeated key {key}")


def replace_table(spark: SparkSession, df: DataFrame, path: str, key: list[str], staging: str | None = None) -> DataFrame:
    """Stage the rows, check their key, then replace the table at `path` as a whole.

    Staging first makes it safe for `df` to read the table it replaces. Returns the table as
    read back from `path`.
    """
    staging = staging or scratch_path(spark, "replace")
    df.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    validate_key(staged, key)
    staged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def refresh_artist_genres(
    spark: SparkSession, current: DataFrame, fetched: DataFrame, now: dt.datetime | str, target: str, staging: str | None = None
) -> DataFrame:
    """Merge fetched artist lookups (see `pages.flatten_artists`) into the dimension (stored rows win) and replace it at `target`."""
    return replace_table(spark, dimensions.merge_artist_genres(current, fetched, now), target, ["artist_id"], staging)


def refresh_saved_tracks(
    spark: SparkSession, previous: DataFrame | None, saved_pages: DataFrame, target: str
) -> DataFrame:
    """Replace each listener's saved tracks by its latest snapshot; listeners without one keep theirs.

    An empty latest snapshot empties that listener's rows.
    """
    from encore.sources.pages import flatten_saved_items

    fresh = dimensions.latest_saved_tracks(saved_pages, flatten_saved_items(saved_pages))
    if previous is not None:
        with_snapshot = saved_pages.select("listener_id").distinct()
        kept = previous.join(with_snapshot, "listener_id", "left_anti")
        fresh = kept.select(*fresh.columns).unionByName(fresh)
    return replace_table(spark, fresh, target, ["listener_id", "track_id"])


def backfill_play_store(spark: SparkSession, store: str, archive_root: str) -> DataFrame:
    """Insert plays from the archive that the play table lacks; only new files are written.

    Returns the inserted rows as written.
    """
    typed = staged(csv_files.read_play_archive(spark, archive_root), "archived-plays")
    # Only the stored days the archive covers are compared (partition values, bounded by the calendar).
    stored = read_days(spark, store, days_of(typed)).select(*STORED)
    rows = ingest.backfill_rows(stored, typed)
    staging = scratch_path(spark, "backfill")
    rows.write.parquet(staging)
    inserted = spark.read.schema(PLAYS).parquet(staging)
    append_play_store(inserted, store)
    return inserted


def restore_play_store(spark: SparkSession, store: str, archive_root: str) -> DataFrame:
    """Insert plays that the play table lost from the archive that the load writes; stored rows stay as they are.

    Every archive file is read in full before anything is inserted, and one with other columns fails the restore. A second
    run inserts nothing. Returns the inserted rows as written.
    """
    archived = staged(csv_files.read_written_archive(spark, archive_root), "archived-plays")
    stored = read_days(spark, store, days_of(archived))
    inserted = staged(ingest.recovered_plays(stored, archived), "recovered-plays")
    append_play_store(inserted, store)
    return inserted


def repair_days(spark: SparkSession, store: str, days: list[str], usual: DataFrame) -> None:
    """Fill missing details of the stored plays of some UTC days (see `songs.repair_details`).

    Complete plays are copied as they lie, and only the others are clustered by day again. The old files of a day go when
    the new ones of all days are written.
    """
    plays = read_days(spark, store, days)
    mended = cluster_by_day(songs.mended_plays(plays, usual), PLAY_DAY)
    _write_days(songs.complete_plays(plays).unionByName(mended), store, "overwrite", dynamic=True, clustered=True)


def compact_archive(spark: SparkSession, archive_root: str, new_root: str, pointer: str) -> DataFrame:
    """Rewrite the archive under `new_root`, each play once in its own day's file, then switch `pointer`.

    Returns the compacted rows read back from the new files.
    """
    rows = archive.archive_compaction(csv_files.scan_archive(spark, archive_root))
    written = archive_files.write_archive_files(rows, new_root)
    written.agg(F.sum("lines")).collect()
    archive_files.commit_root(pointer, new_root)
    return csv_files.scan_archive(spark, new_root)
