"""Landed API pages: JSON bodies parsed with declared schemas, never inferred.

A landed page row is (listener_id, fetched_at_utc, page_no, body). Bodies are parsed once,
with `from_json` against only the fields that are read, so column pruning starts at the parser.
A body that is not a JSON object (truncated text, an array, junk) parses to NULL fields, so it
never fails a job: it yields no rows and is listed by `quarantine_bad_pages`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.time import parse_instant, parse_iso_z
from encore.schemas import ARTIST_BODY, PLAYED_ITEM, PLAYED_PAGE_BODY, SAVED_PAGE_BODY

FLAT_PLAY_COLUMNS = [
    "listener_id",
    "played_at_utc",
    "played_date_utc",
    "song_name",
    "artist_name",
    "song_duration_ms",
    "song_link",
    "album_art_link",
    "album_name",
    "album_id",
    "artist_id",
    "track_id",
    "last_updated_datetime_utc",
    "page_no",
    "item_pos",
]


def parse_object(body: Column, fields: str | None = None) -> Column:
    """A body that is one complete JSON object, with the given fields or as text, else NULL.

    Spark's parser stops after the first value. So the body is read as an array with an empty object after it:
    both are found only if nothing else stands between them.
    """
    element = f"struct<{fields}>" if fields else "string"
    parts = F.from_json(F.concat(F.lit("["), body, F.lit(",{}]")), f"array<{element}>")
    return F.when(F.size(parts) == 2, F.get(parts, 0))


def played_items(body: Column) -> Column:
    """The items of a recently-played page. If one does not have the declared form, they are parsed one by one."""
    each = F.transform(parse_object(body, "items array<string>")["items"], lambda item: F.from_json(item, PLAYED_ITEM))
    return F.coalesce(parse_object(body, PLAYED_PAGE_BODY)["items"], each)


def flatten_plays(pages: DataFrame) -> DataFrame:
    """One typed play per item of each recently-played page row.

    Repeated page rows repeat their plays; items without a track or with an unparsable
    `played_at` are skipped; a missing array element gives NULL.
    """
    parsed = pages.select(
        "listener_id",
        "page_no",
        parse_instant(F.col("fetched_at_utc")).alias("fetched_at"),
        played_items(F.col("body")).alias("items"),
    )
    items = parsed.select(
        "listener_id", "page_no", "fetched_at", F.posexplode("items").alias("item_pos", "item")
    )
    track = F.col("item.track")
    played_at_text = F.col("item.played_at")
    played_at = parse_iso_z(played_at_text)
    return items.filter(track.isNotNull() & played_at.isNotNull()).select(
        "listener_id",
        played_at.alias("played_at_utc"),
        F.substring(played_at_text, 1, 10).try_cast("date").alias("played_date_utc"),
        track["name"].alias("song_name"),
        F.get(track["album"]["artists"], 0)["name"].alias("artist_name"),
        track["duration_ms"].try_cast("int").alias("song_duration_ms"),
        track["external_urls"]["web"].alias("song_link"),
        F.get(track["album"]["images"], 1)["url"].alias("album_art_link"),
        track["album"]["name"].alias("album_name"),
        track["album"]["id"].alias("album_id"),
        F.get(track["artists"], 0)["id"].alias("artist_id"),
        track["id"].alias("track_id"),
        F.col("fetched_at").alias("last_updated_datetime_utc"),
        "page_no",
        F.col("item_pos").cast("int").alias("item_pos"),
    )


def flatten_artists(pages: DataFrame) -> DataFrame:
    """Artist lookups with an id: id, name and first genre (NULL when the list is empty or missing)."""
    parsed = pages.select(
        "listener_id",
        "page_no",
        "fetched_at_utc",
        parse_instant(F.col("fetched_at_utc")).alias("fetched_at"),
        parse_object(F.col("body"), ARTIST_BODY).alias("j"),
    )
    return parsed.filter(F.col("j.id").isNotNull()).select(
        "listener_id",
        "page_no",
        "fetched_at_utc",
        "fetched_at",
        F.col("j.id").alias("artist_id"),
        F.col("j.name").alias("artist_name"),
        F.get(F.col("j.genres"), 0).alias("artist_genre"),
    )


def flatten_saved_items(pages: DataFrame) -> DataFrame:
    """Every item of every saved-library page row with its page and position; bodies that fail give none."""
    parsed = pages.select(
        "listener_id",
        "fetched_at_utc",
        "page_no",
        parse_object(F.col("body"), SAVED_PAGE_BODY).alias("j"),
    )
    items = parsed.select(
        "listener_id", "fetched_at_utc", "page_no", F.posexplode("j.items").alias("item_pos", "item")
    )
    track = F.col("item.track")
    return items.select(
        "listener_id",
        "fetched_at_utc",
        "page_no",
        F.col("item_pos").cast("int").alias("item_pos"),
        track["id"].alias("track_id"),
        track["name"].alias("song_name"),
        F.get(track["artists"], 0)["name"].alias("artist_name"),
        track["album"]["name"].alias("album_name"),
        parse_instant(F.col("item.added_at")).alias("added_at_utc"),
    )


def page_problem(body: Column, required_field: str) -> Column:
    """'unparseable', 'error' or 'missing_field' for a page body that cannot be loaded, else NULL."""
    keys = F.when(parse_object(body).isNotNull(), F.json_object_keys(body))
    field = F.get_json_object(body, f"$.{required_field}")
    if required_field == "items":
        missing = F.json_array_length(field).isNull()
    else:
        missing = field.isNull()
    return (
        F.when(keys.isNull(), F.lit("unparseable"))
        .when(F.array_contains(keys, "error"), F.lit("error"))
        .when(missing, F.lit("missing_field"))
    )


def quarantine_bad_pages(play_pages: DataFrame, artist_pages: DataFrame, saved_pages: DataFrame) -> DataFrame:
    """Landed page rows that cannot be loaded, with the reason; repeated bad rows stay repeated."""

    def bad(pages: DataFrame, table_name: str, required: str) -> DataFrame:
        return (
            pages.select(
                F.lit(table_name).alias("table_name"),
                "listener_id",
                "fetched_at_utc",
                "page_no",
                page_problem(F.col("body"), required).alias("reason"),
            ).filter(F.col("reason").isNotNull())
        )

    return (
        bad(play_pages, "play_pages", "items")
        .unionByName(bad(artist_pages, "artist_pages", "id"))
        .unionByName(bad(saved_pages, "saved_pages", "items"))
    )
