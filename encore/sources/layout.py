"""How stored tables are encoded, and how day-partitioned ones are clustered before writing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values of these columns hardly repeat within a file. Looking each up in a dictionary takes longer than writing it, and the
# codec finds what does repeat.
VARIED = (
    "played_at_utc", "played_at", "played_at_ct", "last_updated_datetime_utc", "last_updated_datetime", "last_updated_datetime_ct",
    "song_name", "artist_name", "album_name", "song_duration_ms", "song_duration_mins", "song_link", "album_art_link",
    "album_id", "artist_id", "track_id", "body",
)
FILE_OPTIONS = {"compression": "zstd"} | {f"parquet.enable.dictionary#{c}": "false" for c in VARIED}
FILES_PER_DAY_CONF = "spark.encore.filesPerDay"


def cluster_by_day(df: DataFrame, *day_cols: str, files_per_day: int | None = None) -> DataFrame:
    """Bring the rows of a day together, so that few files are written for it.

    Adaptive execution sizes the tasks: small days share one, and a day that is more than a task
    should write is split over several. `files_per_day`, or the session setting
    `spark.encore.filesPerDay`, asks for a fixed number of files instead. Rows are then spread by a
    hash of the play key, which is deterministic, so a retried task writes the same rows.
    """
    spark = df.sparkSession
    k = files_per_day or int(spark.conf.get(FILES_PER_DAY_CONF, "0"))
    if not k:
        return df.hint("rebalance", *map(F.col, day_cols))
    salt = F.pmod(F.xxhash64("listener_id", "played_at_utc"), F.lit(k))
    return df.repartition(max(int(spark.conf.get("spark.sql.shuffle.partitions")), k), *day_cols, salt)
