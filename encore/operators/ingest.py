"""Incremental load: cursors, de-duplication of landed plays, upsert and backfill plans.

Every de-duplication here is an aggregation (`max`/`min` of a struct whose leading fields are
the ordering), not a window: Spark combines it map-side, so a key repeated across many pages,
or one listener holding a third of the rows, never lands whole in one sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.time import epoch_seconds
from encore.schemas import MERGE_COLUMNS, PLAYS

PLAY_KEY = ["listener_id", "played_at_utc"]
STORED_COLUMNS = [f.name for f in PLAYS.fields]
NEW_PLAY_SOURCE = "api"
LOOKBACK_DAYS = 90


def within_time_range(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored plays limited to the play-time range of a batch (its min and max `played_at_utc`).

    One aggregate row is fetched; the range becomes a filter Parquet answers from row-group
    statistics, so comparing a small batch with a large table reads only the part that can match.
    """
    lo, hi = batch.agg(F.min("played_at_utc"), F.max("played_at_utc")).first()
    if lo is None:
        return stored.limit(0)
    bounds = [F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz") for t in (lo, hi)]
    return stored.filter(F.col("played_at_utc").between(*bounds))


def sync_cursor(plays: DataFrame, listeners: DataFrame, now: dt.datetime | str, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per listener the high-water mark of stored plays, or `now` minus the lookback when it has none.

    `cursor_ts` is exact; `cursor_ms` is epoch milliseconds floored to the second, as the
    service's `after` parameter expects.
    """
    latest = plays.groupBy("listener_id").agg(F.max("played_at_utc").alias("latest"))
    ids = listeners.select("listener_id").distinct()
    start = F.lit(str(now)).cast("timestamp_ntz") - F.make_interval(days=F.lit(lookback_days))
    cursor = F.coalesce(F.col("latest"), start)
    return ids.join(latest, "listener_id", "full_outer").select(
        "listener_id",
        cursor.alias("cursor_ts"),
        (epoch_seconds(cursor) * F.lit(1000)).cast("bigint").alias("cursor_ms"),
    )


def select_new_plays(flat: DataFrame, cursors: DataFrame) -> DataFrame:
    """Landed plays strictly after their listener's exact cursor; listeners without a cursor keep all.

    Filtering on the exact cursor drops a re-delivered boundary play and nothing else.
    """
    c = cursors.select("listener_id", "cursor_ts")
    kept = flat.join(c, "listener_id", "left").filter(
        F.col("cursor_ts").isNull() | (F.col("played_at_utc") > F.col("cursor_ts"))
    )
    return kept.select(*[x for x in STORED_COLUMNS if x != "source"])


def distinct_artists(flat: DataFrame, genres: DataFrame) -> DataFrame:
    """Artist ids of a landed batch to look up, flagged when the dimension already has them."""
    ids = flat.filter(F.col("artist_id").isNotNull()).select("artist_id").distinct()
    known = genres.select("artist_id", F.lit(True).alias("known"))
    return ids.join(known, "artist_id", "left").select(
        "artist_id", F.coalesce("known", F.lit(False)).alias("known")
    )


def _winner_order() -> list[Column]:
    # Latest fetch first, then the lowest page, then the lowest position in the page.
    return [
        F.col("last_updated_datetime_utc").alias("fetched_at"),
        (-F.col("page_no")).alias("neg_page"),
        (-F.col("item_pos")).alias("neg_pos"),
    ]


def winning_plays(flat: DataFrame) -> DataFrame:
    """One incoming play per key: latest fetch, then lowest page_no, then lowest item_pos.

    The winner's page_no and item_pos are kept, so later batches can be ranked against it.
    """
    payload = [c for c in STORED_COLUMNS if c not in ("listener_id", "played_at_utc", "source")] + ["page_no", "item_pos"]
    best = F.max(F.struct(*_winner_order(), *[F.col(c) for c in payload])).alias("w")
    return flat.groupBy(*PLAY_KEY).agg(best).select(*PLAY_KEY, *[F.col(f"w.{c}").alias(c) for c in payload])


def upsert_plays(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored plays after the upsert of one winning play per key.

    A new key is inserted with its own date and source 'api'. A stored key takes the incoming
    values of the merge columns and the update stamp, NULLs included, and keeps its own date and
    source. Other stored rows pass through untouched.
    """
    inc = incoming.select(*PLAY_KEY, *[F.col(c).alias(f"in_{c}") for c in incoming.columns if c not in PLAY_KEY])
    inc = inc.withColumn("in_batch", F.lit(True))
    base = stored.select(*STORED_COLUMNS, F.lit(True).alias("is_stored"))
    joined = base.join(inc, PLAY_KEY, "full_outer")
    in_batch = F.col("in_batch").isNotNull()
    is_new = in_batch & F.col("is_stored").isNull()

    def take(c: str) -> Column:
        return F.when(in_batch, F.col(f"in_{c}")).otherwise(F.col(c)).alias(c)

    cols = []
    for c in STORED_COLUMNS:
        if c in PLAY_KEY:
            cols.append(F.col(c))
        elif c == "played_date_utc":
            cols.append(F.when(is_new, F.col("in_played_date_utc")).otherwise(F.col(c)).alias(c))
        elif c == "source":
            cols.append(F.when(is_new, F.lit(NEW_PLAY_SOURCE)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(take(c))
    return joined.select(*cols)


# Which landed item last wrote a stored row (NULL for rows that did not come from pages).
SOURCE_RANK = ["src_fetched_at", "src_page_no", "src_item_pos"]


def upsert_ranked(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """`upsert_plays` for a store that remembers which landed item last wrote each row.

    An incoming winner replaces a row written from pages only if it ranks at least as high
    (later fetch, then lower page, then lower position); rows that never came from pages are
    always replaced. So batches may arrive in any order, or again, and the table ends the same
    as one upsert of all of them. `stored` carries STORED_COLUMNS plus SOURCE_RANK; so does
    the result.
    """
    inc = incoming.select(
        *PLAY_KEY, *[F.col(c).alias(f"in_{c}") for c in incoming.columns if c not in PLAY_KEY], F.lit(True).alias("in_batch")
    )
    base = stored.select(*STORED_COLUMNS, *SOURCE_RANK, F.lit(True).alias("is_stored"))
    joined = base.join(inc, PLAY_KEY, "full_outer")
    in_rank = F.struct(F.col("in_last_updated_datetime_utc"), -F.col("in_page_no"), -F.col("in_item_pos"))
    st_rank = F.struct(F.col("src_fetched_at"), -F.col("src_page_no"), -F.col("src_item_pos"))
    in_batch = F.col("in_batch").isNotNull()
    is_new = in_batch & F.col("is_stored").isNull()
    take = in_batch & (F.col("is_stored").isNull() | F.col("src_page_no").isNull() | (in_rank >= st_rank))
    cols = []
    for c in STORED_COLUMNS:
        if c in PLAY_KEY:
            cols.append(F.col(c))
        elif c == "played_date_utc":
            cols.append(F.when(is_new, F.col("in_played_date_utc")).otherwise(F.col(c)).alias(c))
        elif c == "source":
            cols.append(F.when(is_new, F.lit(NEW_PLAY_SOURCE)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.when(take, F.col(f"in_{c}")).otherwise(F.col(c)).alias(c))
    cols += [
        F.when(take, F.col("in_last_updated_datetime_utc")).otherwise(F.col("src_fetched_at")).alias("src_fetched_at"),
        F.when(take, F.col("in_page_no")).otherwise(F.col("src_page_no")).alias("src_page_no"),
        F.when(take, F.col("in_item_pos")).otherwise(F.col("src_item_pos")).alias("src_item_pos"),
    ]
    return joined.select(*cols)


def merged_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Only the rows a ranked upsert writes: the incoming keys with their merged values.

    Stored rows are semi-joined to the incoming keys first, so a small batch touches only the
    stored rows it changes (and, with a partitioned store, only their partitions).
    """
    touched = stored.join(incoming.select(*PLAY_KEY), PLAY_KEY, "left_semi")
    return upsert_ranked(touched, incoming)


def play_merge_audit(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Classify each winning incoming play as 'insert', 'update' or 'same', naming changed columns."""
    old = within_time_range(stored, incoming).join(incoming.select(*PLAY_KEY), PLAY_KEY, "left_semi").select(
        *PLAY_KEY, *[F.col(c).alias(f"old_{c}") for c in MERGE_COLUMNS], F.lit(True).alias("stored")
    )
    joined = incoming.select(*PLAY_KEY, *MERGE_COLUMNS).join(old, PLAY_KEY, "left")
    diffs = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"old_{c}")), F.lit(c)) for c in MERGE_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    is_stored = F.col("stored").isNotNull()
    return joined.select(
        *PLAY_KEY,
        F.when(~is_stored, "insert").when(F.size(diffs) > 0, "update").otherwise("same").alias("action"),
        F.when(is_stored, diffs).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )


def late_page_items(flat: DataFrame, stored: DataFrame) -> DataFrame:
    """Landed plays at or before the listener's stored high-water mark that the store lacks.

    These are plays a cursor filter would silently discard (offline syncs, lost polls).
    """
    marks = stored.groupBy("listener_id").agg(F.max("played_at_utc").alias("mark"))
    firsts = flat.groupBy(*PLAY_KEY).agg(F.min("last_updated_datetime_utc").alias("first_fetched_at"))
    candidates = firsts.join(marks, "listener_id", "inner").filter(F.col("played_at_utc") <= F.col("mark"))
    late = candidates.join(within_time_range(stored, flat).select(*PLAY_KEY), PLAY_KEY, "left_anti")
    lag = F.timestamp_diff("MICROSECOND", F.col("played_at_utc"), F.col("first_fetched_at")).cast("double") / F.lit(3.6e9)
    return late.select(*PLAY_KEY, "first_fetched_at", lag.alias("lag_hours"))


def archive_candidates(archive_typed: DataFrame) -> DataFrame:
    """One archive row per play key: the one in the smallest file path, then the smallest line."""
    payload = [c for c in STORED_COLUMNS if c not in ("listener_id", "played_at_utc", "source", "last_updated_datetime_utc")]
    first = F.min(F.struct("file_path", "line_no", *payload)).alias("r")
    return (
        archive_typed.filter(F.col("played_at_utc").isNotNull())
        .groupBy(*PLAY_KEY)
        .agg(first)
        .select(*PLAY_KEY, *[F.col(f"r.{c}").alias(c) for c in payload])
    )


def backfill_rows(stored: DataFrame, archive_typed: DataFrame) -> DataFrame:
    """Archive plays the store lacks, as stored rows: NULL update stamp and source 'api'."""
    candidates = archive_candidates(archive_typed)
    fresh = candidates.join(within_time_range(stored, candidates).select(*PLAY_KEY), PLAY_KEY, "left_anti")
    return fresh.select(
        *[
            F.lit(None).cast("timestamp_ntz").alias(c)
            if c == "last_updated_datetime_utc"
            else F.lit(NEW_PLAY_SOURCE).alias(c)
            if c == "source"
            else F.col(c)
            for c in STORED_COLUMNS
        ]
    )


def recovered_plays(stored: DataFrame, archived: DataFrame) -> DataFrame:
    """Plays of the load's own archive that the store lacks, as stored rows: NULL update stamp, source 'api', no empty texts.

    If the archive holds a play more than once, its latest fetch counts.
    """
    payload = [c for c in STORED_COLUMNS if c not in (*PLAY_KEY, "source", "last_updated_datetime_utc")]
    latest = F.max(F.struct("last_updated_datetime_utc", *payload)).alias("r")
    lost = archived.groupBy(*PLAY_KEY).agg(latest).join(stored.select(*PLAY_KEY), PLAY_KEY, "left_anti")
    types = {f.name: f.dataType.typeName() for f in PLAYS.fields}

    def value(c: str) -> Column:
        if c in PLAY_KEY:
            return F.col(c)
        if c == "source":
            return F.lit(NEW_PLAY_SOURCE).alias(c)
        if c == "last_updated_datetime_utc":
            return F.lit(None).cast("timestamp_ntz").alias(c)
        field = F.col(f"r.{c}")
        return (F.when(field != "", field) if types[c] == "string" else field).alias(c)

    return lost.select(*map(value, STORED_COLUMNS))
