"""CSV batches and the replay archive.

Writer and reader options are paired so every value survives a round trip: timestamps keep
microseconds, quotes are doubled, embedded newlines are allowed (`multiLine`, which makes each
file one split) and leading or trailing blanks are not trimmed. Only an empty string may come
back as NULL.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.time import parse_utc_text
from encore.session import few_listing_tasks
from encore.sources.layout import cluster_by_day
from encore.schemas import PLAY_COLUMNS, PLAYS

# A file that may hold line breaks within fields is read by one task, so batches are written in files of a limited size.
ROWS_PER_FILE = 200_000

NTZ_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": NTZ_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

_STRICT_SCHEMA = T.StructType([T.StructField(f.name, T.StringType()) for f in PLAYS.fields])


def write_plays_csv(plays: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write stored plays as headed CSV parts with the round-trip options."""
    writer = plays.select(*[f.name for f in PLAYS.fields]).write.options(**WRITE_OPTIONS)
    writer.option("maxRecordsPerFile", ROWS_PER_FILE).mode(mode).csv(path)


def _strict_cast(c: str, dtype: T.DataType) -> Column:
    raw = F.col(c)
    if isinstance(dtype, T.StringType):
        return raw.alias(c)
    if isinstance(dtype, T.TimestampNTZType):
        value = parse_utc_text(raw)
    else:
        value = raw.try_cast(dtype)
    bad = raw.isNotNull() & value.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"unparsable {c}: "), raw))).otherwise(value).cast(dtype).alias(c)


def read_load_csv(spark: SparkSession, path: str) -> DataFrame:
    """Strict typed load of headed CSV play batches; any malformed row fails the whole load.

    The header must name the 14 play columns in order (`enforceSchema=false`), a row with the
    wrong number of fields fails (`FAILFAST`), and a value that does not parse as its type fails.
    """
    raw = (
        spark.read.options(**READ_OPTIONS)
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .schema(_STRICT_SCHEMA)
        .csv(path)
    )
    return raw.select(*[_strict_cast(f.name, f.dataType) for f in PLAYS.fields])


ARCHIVE_FIELDS = T.StructType([T.StructField(c, T.StringType()) for c in PLAY_COLUMNS])


def scan_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every data line of every `*.csv` below `root`, recursively, as text in the fixed 12-column layout.

    `file_path` is the path relative to `root` and `listener_id` the folder three levels above
    the file (`<listener>/<yyyy>/<mm>/<file>.csv`). `line_no` counts data lines from 1 in file
    order: with `multiLine` a file is never split, and the rows of one file arrive in order
    within one task, so their generated ids rise in file order. The archive holds text, not
    NULLs, so an empty field is returned as an empty string.
    """
    base = root.rstrip("/")
    reader = (
        spark.read.options(**READ_OPTIONS)
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .schema(ARCHIVE_FIELDS)
    )
    with few_listing_tasks(spark):
        files = reader.csv(base)
    raw = files.select("*", F.col("_metadata.file_path").alias("_abs"), F.monotonically_increasing_id().alias("_seq"))
    root_prefix = _local_form(base) + "/"
    norm = F.col("_norm")
    rel = F.when(norm.startswith(root_prefix), F.substring(norm, len(root_prefix) + 1, 1 << 20))
    w = Window.partitionBy("_abs").orderBy("_seq")
    return raw.withColumn("_norm", F.regexp_replace(F.col("_abs"), _SCHEME, "")).select(
        F.regexp_extract(rel, r"(\d+)/\d{4}/\d{2}/[^/]+\.csv$", 1).try_cast("bigint").alias("listener_id"),
        rel.alias("file_path"),
        F.row_number().over(w).cast("int").alias("line_no"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in PLAY_COLUMNS],
    )


# A URI's scheme and authority ("file:", "file://", "hdfs://namenode:8020"), compared without.
_SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def _local_form(path: str) -> str:
    """The path part of a folder location, absolute, as it appears in Spark's file metadata."""
    if re.match(_SCHEME, path):
        stripped = re.sub(_SCHEME, "", path.rstrip("/"))
        return "/" + stripped.lstrip("/")
    return os.path.abspath(path.rstrip("/"))


def _blank_to_null(c: str) -> Column:
    return F.when(F.col(c) != "", F.col(c)).alias(c)


def type_archive_rows(text: DataFrame) -> DataFrame:
    """Archive text rows as typed plays, leniently.

    Play time reads 'YYYY-MM-DD HH:MM:SS[.ffffff]' or the ISO form with 'T' and 'Z', else NULL;
    the UTC date comes from the play time, never from the path; durations are decimals rounded
    half away from zero; the unreliable last column is dropped (NULL); empty strings become NULL.
    """
    played = parse_utc_text(F.col("played_at_utc"))
    duration = F.round(F.col("song_duration_ms").try_cast("decimal(38,18)"), 0).try_cast("int")
    return text.select(
        "listener_id",
        "file_path",
        "line_no",
        played.alias("played_at_utc"),
        F.to_date(played).alias("played_date_utc"),
        _blank_to_null("song_name"),
        _blank_to_null("artist_name"),
        duration.alias("song_duration_ms"),
        _blank_to_null("song_link"),
        _blank_to_null("album_art_link"),
        _blank_to_null("album_name"),
        _blank_to_null("album_id"),
        _blank_to_null("artist_id"),
        _blank_to_null("track_id"),
        F.lit(None).cast("timestamp_ntz").alias("last_updated_datetime_utc"),
    )


def read_play_archive(spark: SparkSession, root: str) -> DataFrame:
    """The replay archive under `root` as typed plays (scan, then lenient typing)."""
    return type_archive_rows(scan_archive(spark, root))


ARCHIVE_WRITE_COLUMNS = ["listener_id", *PLAY_COLUMNS]


def write_play_archive(plays: DataFrame, root: str, mode: str = "append") -> None:
    """Append plays to the archive, one folder per UTC year, month and day of the play.

    Each play lands only under its own day; existing files are never rewritten. Rows are
    clustered by day first so each task writes few files (see `layout.cluster_by_day`).
    """
    ts = F.col("played_at_utc")
    staged = plays.select(
        *ARCHIVE_WRITE_COLUMNS,
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
    )
    (
        cluster_by_day(staged, "year", "month", "day")
        .write.options(**WRITE_OPTIONS)
        .partitionBy("year", "month", "day")
        .mode(mode)
        .csv(root)
    )


_ARCHIVE_READ_SCHEMA = T.StructType(
    [T.StructField("listener_id", T.LongType())]
    + [f for f in PLAYS.fields if f.name in PLAY_COLUMNS]
    + [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()), T.StructField("day", T.IntegerType())]
)


def read_written_archive(spark: SparkSession, root: str) -> DataFrame:
    """Read back an archive written by `write_play_archive`, with the folder's year, month and day.

    A file whose header names other columns fails the read.
    """
    return (
        spark.read.options(**READ_OPTIONS)
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .option("columnPruning", "false")
        .option("timestampNTZFormat", NTZ_FORMAT)
        .option("dateFormat", "yyyy-MM-dd")
        .schema(_ARCHIVE_READ_SCHEMA)
        .csv(root)
        .select("listener_id", "year", "month", "day", *PLAY_COLUMNS)
    )
