"""Songs behind the stored plays: versions that belong together, and details that some plays lack."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What follows the title proper in a song name: guests, or the kind of release.
TITLE_END = r" \(feat\. | - "
REPAIRED = ("song_name", "artist_name", "song_duration_ms", "artist_id", "track_id")


def track_listeners(plays: DataFrame) -> DataFrame:
    """Per track and listener: plays, and the latest play that names both artist and song."""
    named = F.col("artist_id").isNotNull() & F.col("song_name").isNotNull()
    latest = F.struct("played_at_utc", (-F.col("listener_id")).alias("earlier"), "artist_id", "song_name")
    return plays.filter(F.col("track_id").isNotNull()).groupBy("track_id", "listener_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.when(named, latest)).alias("latest")
    )


def song_versions(listened: DataFrame) -> DataFrame:
    """Group track ids that are versions of one song, with plays and listeners of the whole song.

    Versions have the same artist and the same title: the name in lower case, up to a guest or a release note. A track
    whose plays never name both is a song of its own. `listened` comes from `track_listeners` and is read twice, so store
    it first.
    """
    tracks = listened.groupBy("track_id").agg(F.sum("n").alias("plays"), F.max("latest").alias("latest"))
    name = F.lower("latest.song_name")
    cut = F.trim(F.split(name, TITLE_END, 2)[0])
    title = F.when(cut != "", cut).otherwise(name)
    song = F.when(F.col("latest").isNull(), F.array("track_id")).otherwise(F.array(F.col("latest.artist_id"), title))
    tracks = tracks.select("track_id", "plays", song.alias("song"))
    songs = tracks.groupBy("song").agg(
        F.min_by("track_id", F.struct(-F.col("plays"), "track_id")).alias("song_id"),
        F.count(F.lit(1)).alias("versions"),
        F.sum("plays").alias("song_plays"),
    )
    audience = listened.join(tracks.select("track_id", "song"), "track_id").groupBy("song").agg(
        F.countDistinct("listener_id").alias("song_listeners")
    )
    return tracks.join(songs.join(audience, "song"), "song").select(
        "track_id", "song_id", "versions", "plays", "song_plays", "song_listeners"
    )


def usual_details(plays: DataFrame) -> DataFrame:
    """Per song link, the most frequent value of each repaired column (of equally frequent ones the least).

    Links that no incomplete play has are left out. Empty texts and durations of 0 or less are no values.
    """
    linked = plays.filter(F.col("song_link") != "")
    wanted = linked.filter(_incomplete()).select("song_link").distinct()
    counts = linked.groupBy("song_link", *REPAIRED).agg(F.count(F.lit(1)).alias("n")).join(wanted, "song_link", "left_semi")

    def value(c: str):
        number = F.col(c) if c == "song_duration_ms" else F.lit(None).cast("int")
        text = F.lit(None).cast("string") if c == "song_duration_ms" else F.col(c)
        return F.struct(F.lit(c).alias("column"), number.alias("number"), text.alias("text"))

    values = counts.select("song_link", "n", F.inline(F.array(*map(value, REPAIRED))))
    values = values.filter((F.col("number") > 0) | (F.col("text") != ""))
    values = values.groupBy("song_link", "column", "number", "text").agg(F.sum("n").alias("n"))
    best = F.struct((-F.col("n")).alias("order"), "number", "text")
    found = values.groupBy("song_link").agg(*[F.min(F.when(F.col("column") == c, best)).alias(c) for c in REPAIRED])
    part = {c: "number" if c == "song_duration_ms" else "text" for c in REPAIRED}
    return found.select("song_link", *[F.col(f"{c}.{part[c]}").alias(f"usual_{c}") for c in REPAIRED])


def _incomplete():
    missing = F.lit(False)
    for c in REPAIRED:
        missing = missing | F.col(c).isNull()
    return missing


def repairable(plays: DataFrame, usual: DataFrame) -> DataFrame:
    """The plays that lack a detail which `usual` knows."""
    found = F.lit(False)
    for c in REPAIRED:
        found = found | (F.col(c).isNull() & F.col(f"usual_{c}").isNotNull())
    return plays.filter(_incomplete()).join(usual, "song_link").filter(found).select(*plays.columns)


def complete_plays(plays: DataFrame) -> DataFrame:
    """The plays that lack none of the repaired details."""
    return plays.filter(~_incomplete())


def mended_plays(plays: DataFrame, usual: DataFrame) -> DataFrame:
    """The incomplete plays, with missing details filled from `usual_details`; values that are there never change."""
    filled = [F.coalesce(F.col(c), F.col(f"usual_{c}")).alias(c) if c in REPAIRED else F.col(c) for c in plays.columns]
    return plays.filter(_incomplete()).join(usual, "song_link", "left").select(*filled)


def repair_details(plays: DataFrame, usual: DataFrame) -> DataFrame:
    """All plays; complete ones pass through, and only the others are joined."""
    return complete_plays(plays).unionByName(mended_plays(plays, usual))
