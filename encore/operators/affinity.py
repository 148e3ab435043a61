"""What goes together: artists heard on the same days, and tracks a listener is likely to play next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.ranking import top_k

MIN_DAYS = 2
TOP = 20
#: Artists of one listening day that are paired with as many others in one row.
BLOCK_ARTISTS = 256
#: Artists that shape a listener's taste, and how much a full share of taste adds to a track's reach.
TASTE_ARTISTS, TASTE_WEIGHT = 50, 20.0
#: Tracks of equal reach are numbered in so many parts, each sorted by itself.
REACH_PARTS = 64

DAY = ["listener_id", "played_date"]


def artist_days(fact: DataFrame) -> DataFrame:
    """Each artist once for every listener and day on which it was heard."""
    return fact.filter(F.col("artist_id").isNotNull()).select(*DAY, "artist_id").distinct()


def _pairs(days: DataFrame, block_artists: int) -> DataFrame:
    """Every two artists of a listening day, as `a` < `b`, once for each such day.

    A day's artists are dealt into blocks, and any two blocks meet in a row of their own. Almost every day is one block; a day
    with very many artists becomes many rows of bounded size.
    """
    sizes = days.groupBy(*DAY).agg(F.ceil(F.count(F.lit(1)) / block_artists).cast("int").alias("blocks")).filter("blocks > 1")
    dealt = days.join(sizes, DAY, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("artist_id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    cells = dealt.groupBy(*DAY, low.alias("low"), high.alias("high")).agg(
        F.collect_list(F.when(F.col("block") == low, F.col("artist_id"))).alias("left"),
        F.collect_list(F.when(F.col("block") == high, F.col("artist_id"))).alias("right"),
    )
    met = cells.select("low", "high", F.explode("left").alias("x"), "right").select("low", "high", "x", F.explode("right").alias("y"))
    met = met.filter((F.col("low") != F.col("high")) | (F.col("x") < F.col("y")))
    return met.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))


def artist_similarity(days: DataFrame, min_days: int = MIN_DAYS, limit: int = TOP, block_artists: int = BLOCK_ARTISTS) -> DataFrame:
    """For each artist, the `limit` artists with the largest share of common listening days.

    `days` is the result of `artist_days`. Similarity is the number of days with both artists over the days with either.
    Artists with fewer than `min_days` days cannot form a pair and are left out before pairs are made. Quotients of counts
    below 2**26 are equal as doubles only if they are equal as fractions, so the order is exact.
    """
    heard = days.groupBy("artist_id").agg(F.count(F.lit(1)).alias("days")).filter(F.col("days") >= min_days)
    usable = days.join(heard.select("artist_id"), "artist_id", "left_semi")
    together = _pairs(usable, block_artists).groupBy("a", "b").agg(F.count(F.lit(1)).alias("days_together"))
    together = together.filter(F.col("days_together") >= min_days)
    for side in ("a", "b"):
        together = together.join(heard.select(F.col("artist_id").alias(side), F.col("days").alias(f"{side}_days")), side)
    either = F.col("a_days") + F.col("b_days") - F.col("days_together")
    ways = F.array(*[F.struct(F.col(x).alias("artist_id"), F.col(y).alias("related_artist_id")) for x, y in (("a", "b"), ("b", "a"))])
    both = together.select(F.inline(ways), "days_together", (F.col("days_together") / either).alias("similarity"))
    order = [F.col("similarity").desc(), F.col("days_together").desc(), F.col("related_artist_id").asc()]
    return top_k(both, ["artist_id"], order, limit)


def related_artists(similar: DataFrame, genres: DataFrame) -> DataFrame:
    """`artist_similarity` with the related artists' stored names."""
    names = genres.select(F.col("artist_id").alias("related_artist_id"), F.col("artist_name").alias("related_artist_name"))
    return similar.join(names, "related_artist_id", "left").select(
        "artist_id", "rank", "related_artist_id", "related_artist_name", "days_together", "similarity"
    )


# Recommendations ---------------------------------------------------------------------------------


def listener_taste(days: DataFrame, similar: DataFrame, artists: int = TASTE_ARTISTS) -> DataFrame:
    """Per listener, the artists closest to what was heard so far, with a share of taste from 0 to 1.

    An artist's share is its part of the listener's artist days, plus that of each similar artist times their similarity.
    """
    own = days.groupBy("listener_id", "artist_id").agg(F.count(F.lit(1)).alias("n"))
    total = own.groupBy("listener_id").agg(F.sum("n").alias("total"))
    own = own.join(total, "listener_id").select("listener_id", "artist_id", (F.col("n") / F.col("total")).alias("share"))
    near = own.join(similar.select("artist_id", "related_artist_id", "similarity"), "artist_id")
    near = near.select("listener_id", F.col("related_artist_id").alias("artist_id"), (F.col("share") * F.col("similarity")).alias("share"))
    shares = own.unionByName(near).groupBy("listener_id", "artist_id").agg(F.sum("share").alias("share"))
    return top_k(shares, ["listener_id"], [F.col("share").desc(), F.col("artist_id").asc()], artists).drop("rank")


def ordered_tracks(heard: DataFrame, names: DataFrame) -> DataFrame:
    """All tracks with their reach (number of listeners), numbered by it over all tracks (`place`) and within their artist.

    The global numbering adds up the sizes of small parts, so no task sorts all tracks.
    """
    reach = heard.groupBy("track_id").agg(F.count(F.lit(1)).alias("reach")).join(names, "track_id")
    reach = reach.withColumn("part", F.pmod(F.xxhash64("track_id"), F.lit(REACH_PARTS)))
    before = Window.orderBy(F.col("reach").desc(), "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = reach.groupBy("reach", "part").count().select("reach", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    in_part = Window.partitionBy("reach", "part").orderBy("track_id")
    in_artist = Window.partitionBy("artist_id").orderBy(F.col("reach").desc(), "track_id")
    placed = reach.withColumn("artist_place", F.row_number().over(in_artist)).withColumn("place", F.row_number().over(in_part))
    return placed.join(parts, ["reach", "part"]).withColumn("place", F.col("place") + F.col("before")).drop("part", "before")


def _first(n: Column) -> Column:
    return F.explode(F.sequence(F.lit(1).cast("bigint"), n.cast("bigint")))


def recommend_tracks(heard: DataFrame, tracks: DataFrame, taste: DataFrame, limit: int = TOP) -> DataFrame:
    """Per listener, the `limit` unheard tracks with the highest score: reach times one plus the weighted share of taste.

    `heard` holds each listener's tracks once. Among tracks with an equal share of taste only reach decides. So
    the best ones are among the first `limit` unheard tracks of each artist in the listener's taste and of all tracks, and
    those lie within the first `limit` plus as many as the listener has heard there.
    """
    mine = heard.join(tracks.select("track_id", "artist_id"), "track_id")
    by_artist = mine.groupBy("listener_id", "artist_id").agg(F.count(F.lit(1)).alias("n"))
    liked = taste.join(by_artist, ["listener_id", "artist_id"], "left")
    liked = liked.select("listener_id", "artist_id", _first(F.coalesce("n", F.lit(0)) + limit).alias("artist_place"))
    anywhere = heard.groupBy("listener_id").agg(F.count(F.lit(1)).alias("n")).select("listener_id", _first(F.col("n") + limit).alias("place"))
    track = ["listener_id", "track_id", "artist_id", "reach"]
    found = liked.join(tracks, ["artist_id", "artist_place"]).select(*track).unionByName(anywhere.join(tracks, "place").select(*track))
    new = found.dropDuplicates(["listener_id", "track_id"]).join(heard, ["listener_id", "track_id"], "left_anti")
    share = F.coalesce("share", F.lit(0.0))
    scored = new.join(taste, ["listener_id", "artist_id"], "left").withColumn("score", F.col("reach") * (1 + TASTE_WEIGHT * share))
    return top_k(scored, ["listener_id"], [F.col("score").desc(), F.col("track_id").asc()], limit)


def track_recommendations(past: DataFrame, days: DataFrame, limit: int = TOP) -> DataFrame:
    """What each listener may like to hear next, learned from the plays in `past` (with a track id) and their `artist_days`."""
    heard = past.select("listener_id", "track_id").distinct()
    names = past.groupBy("track_id").agg(*[F.min(c).alias(c) for c in ("artist_id", "song_name", "artist_name")])
    tracks = ordered_tracks(heard, names)
    best = recommend_tracks(heard, tracks, listener_taste(days, artist_similarity(days)), limit)
    return best.join(names.drop("artist_id"), "track_id").select("listener_id", "rank", "track_id", "song_name", "artist_name", "score")


def hit_shares(recommended: DataFrame, past: DataFrame, later: DataFrame) -> DataFrame:
    """How many recommended tracks were played later, beside how many of all candidates were.

    A candidate is a track in `past` that the listener has not played there. Returns one row: `listeners` with plays in both,
    and the means over them of the shares `recommended` and `candidates`.
    """
    heard = past.select("listener_id", "track_id").distinct()
    played = later.filter(F.col("track_id").isNotNull()).select("listener_id", "track_id").distinct()
    known = past.select("track_id").distinct()
    both = heard.groupBy("listener_id").agg(F.count(F.lit(1)).alias("heard")).join(played.select("listener_id").distinct(), "listener_id")
    hits = played.join(heard, ["listener_id", "track_id"], "left_anti").join(known, "track_id", "left_semi")
    of_all = hits.groupBy("listener_id").agg(F.count(F.lit(1)).alias("hits"))
    made = recommended.join(played.withColumn("hit", F.lit(1)), ["listener_id", "track_id"], "left")
    made = made.groupBy("listener_id").agg((F.count("hit") / F.count(F.lit(1))).alias("share"))
    rows = both.join(of_all, "listener_id", "left").join(made, "listener_id", "left")
    return rows.agg(
        F.count(F.lit(1)).alias("listeners"),
        F.avg(F.coalesce("share", F.lit(0.0))).alias("recommended"),
        F.avg(F.coalesce("hits", F.lit(0)) / (F.lit(known.count()) - F.col("heard"))).alias("candidates"),
    )
