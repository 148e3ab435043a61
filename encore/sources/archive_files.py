"""Writing the replay archive as one named CSV file per listener and UTC day.

The archive's layout is `archive/<listener_id>/<yyyy>/<mm>/<yyyy-mm-dd>.csv`, a name Spark's
partitioned writer cannot produce. The rows of a file are brought into one task and sorted there,
so a task writes one file after the other straight to shared storage, and holds only one (a
listener's day) at a time; nothing passes through the driver.
"""

from __future__ import annotations

import csv
import io
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.schemas import PLAY_COLUMNS
from encore.sources import storage

_RESULT_SCHEMA = "file_path string, lines int"
# So many written files are reported at a time.
_REPORTED = 1000


def write_archive_files(rows: DataFrame, root: str) -> DataFrame:
    """Write `rows` (file_path, line_no and the 12 text fields) as headed CSV files below `root`.

    Returns one row per written file with its number of data lines; the files are written
    when that result is evaluated. Fields are quoted only where needed, quotes doubled, text
    written exactly (an empty string stays an empty field).
    """
    base = root.rstrip("/")

    def write_file(file_path: str, lines: list[tuple]) -> int:
        buf = io.StringIO()
        writer = csv.writer(buf, lineterminator="\n", quoting=csv.QUOTE_MINIMAL, doublequote=True)
        writer.writerow(PLAY_COLUMNS)
        writer.writerows(lines)
        filesystem, p = storage.resolve(storage.join(base, file_path))
        filesystem.create_dir(p.rsplit("/", 1)[0], recursive=True)
        with filesystem.open_output_stream(p) as out:
            out.write(buf.getvalue().encode("utf-8"))
        return len(lines)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        files = itertools.groupby(rows, key=lambda row: row[0])
        written = ((file_path, write_file(str(file_path), [row[1:] for row in group])) for file_path, group in files)
        while report := list(itertools.islice(written, _REPORTED)):
            paths, lines = zip(*report, strict=True)
            yield pa.RecordBatch.from_pydict({"file_path": pa.array(paths, pa.string()), "lines": pa.array(lines, pa.int32())})

    from encore.session import ship_package

    ship_package(rows.sparkSession)
    in_order = rows.repartition("file_path").sortWithinPartitions("file_path", "line_no")
    return in_order.select("file_path", *PLAY_COLUMNS).mapInArrow(write_files, _RESULT_SCHEMA)


def commit_root(pointer: str, new_root: str) -> None:
    """Point readers at `new_root`; call only after every file below it is written."""
    storage.write_text(pointer, new_root)


def archive_file_path(listener_id, played_at_utc):
    """`archive/<listener_id>/<yyyy>/<mm>/<yyyy-mm-dd>.csv` for the UTC day of a play."""
    day = F.to_date(played_at_utc)
    return F.concat(
        F.lit("archive/"),
        listener_id.cast("string"),
        F.lit("/"),
        F.date_format(day, "yyyy/MM/yyyy-MM-dd"),
        F.lit(".csv"),
    )
