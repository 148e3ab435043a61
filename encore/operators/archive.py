"""Audit and repair of the replay archive (one CSV per listener and UTC day).

Appends can leave a play in a neighbouring day's file or twice in one file. The audit lists
such rows; compaction rewrites the archive so each play appears once, in its own day's file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.time import parse_utc_text
from encore.schemas import PLAY_COLUMNS

KEY = ["listener_id", "played_at_utc"]


def archive_misfiled_rows(typed: DataFrame) -> DataFrame:
    """Rows filed under another day than their play ('misfiled'), else repeats of an earlier row ('repeated').

    "Earlier" means a smaller file path, or the same file and a smaller line number. The
    window is partitioned by the play key, so each sort holds only the copies of one play.
    """
    rows = typed.filter(F.col("played_at_utc").isNotNull())
    file_day = F.regexp_extract(F.col("file_path"), r"([^/]*)\.csv$", 1)
    w = Window.partitionBy(*KEY).orderBy("file_path", "line_no")
    tagged = rows.select(
        "file_path",
        "line_no",
        "listener_id",
        "played_at_utc",
        (file_day != F.date_format("played_date_utc", "yyyy-MM-dd")).alias("misfiled"),
        (F.row_number().over(w) > 1).alias("repeated"),
    )
    reason = F.when(F.col("misfiled"), "misfiled").when(F.col("repeated"), "repeated")
    return tagged.select("file_path", "line_no", "listener_id", "played_at_utc", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def archive_compaction(text: DataFrame) -> DataFrame:
    """The compacted archive: one row per play, in the file of its own UTC day, numbered by play time.

    `text` holds the archive's rows as text. The kept copy of a play is the one with the smallest file path, then line
    number; its twelve text fields are carried unchanged. Rows without a readable play time are left out.
    """
    fields = F.struct(*PLAY_COLUMNS).alias("fields")
    copies = text.select("listener_id", "file_path", "line_no", parse_utc_text(F.col("played_at_utc")).alias("played_at_utc"), fields)
    first = F.min_by("fields", F.struct("file_path", "line_no")).alias("fields")
    rows = copies.filter(F.col("played_at_utc").isNotNull()).groupBy(*KEY).agg(first)
    day = F.to_date("played_at_utc")
    new_path = F.concat(
        F.lit("archive/"),
        F.col("listener_id").cast("string"),
        F.lit("/"),
        F.date_format(day, "yyyy"),
        F.lit("/"),
        F.date_format(day, "MM"),
        F.lit("/"),
        F.date_format(day, "yyyy-MM-dd"),
        F.lit(".csv"),
    )
    placed = rows.withColumn("new_path", new_path)
    w = Window.partitionBy("new_path").orderBy("played_at_utc")
    return placed.select(
        "listener_id",
        F.col("new_path").alias("file_path"),
        F.row_number().over(w).cast("int").alias("line_no"),
        "fields.*",
    )
