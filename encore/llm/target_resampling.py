"""Drawing documents that resemble a target collection, by importance weights over hashed word runs.

Every run of consecutive words falls into one of a fixed number of buckets. How much more common a bucket is in the
target than in the corpus is its gain, and a document's weight is the mean gain of its runs. Adding Gumbel noise to the
weights and taking the highest scores draws documents in proportion to their weights, without replacement.

The cutoff between drawn and undrawn documents is found without sorting the corpus: a quantile sketch brackets it, exact
counts outside confirm the bracket or widen it, and only the scores inside are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.staging import prepare_workers, stage
from encore.llm.words import ALPHANUMERIC, text_slices

BUCKETS = 10_000
LONGEST_RUN = 1
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
#: Bytes of a word that are checksummed for all words at once; the rest of a longer word is left to zlib.
VECTOR_BYTES = 64
#: Half the width of the first bracket, as a share of the rows, and the sketch's accuracy.
MARGIN, ACCURACY = 0.002, 10_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def _crc_steps() -> np.ndarray:
    """What one byte does to a CRC-32 state, for each value of the lowest byte."""
    state = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        state = np.where(state & 1, (state >> 1) ^ np.uint32(0xEDB88320), state >> 1).astype(np.uint32)
    return state


_STEPS = _crc_steps()


def _absorb(state: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 states after one word each, all words advancing byte by byte together."""
    order = np.argsort(-lengths, kind="stable")
    state, starts, falling = state[order], starts[order], -lengths[order]
    for j in range(min(VECTOR_BYTES, int(-falling[0]) if len(order) else 0)):
        live = int(np.searchsorted(falling, -j, "left"))
        now = state[:live]
        state[:live] = _STEPS[(now ^ data[starts[:live] + j]) & np.uint32(0xFF)] ^ (now >> np.uint32(8))
    for i in range(int(np.searchsorted(falling, -VECTOR_BYTES, "left"))):
        rest = data[starts[i] + VECTOR_BYTES : starts[i] - falling[i]].tobytes()
        state[i] = zlib.crc32(rest, int(state[i]) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
    out = np.empty_like(state)
    out[order] = state
    return out


def run_buckets(data: np.ndarray, bounds: np.ndarray, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all word runs in consecutive texts, the text each run belongs to, and the number of words per text.

    `data` are the texts' UTF-8 bytes and `bounds` where each begins, with the end. A run's bucket is the CRC-32 of its
    lower-cased words, joined by single blanks, modulo `buckets`.
    """
    data = _LOWER[data]
    inside = ALPHANUMERIC[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[:-1][np.diff(bounds) > 0]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, bounds)
    n_words = np.diff(first)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), n_words
    lengths = np.add.reduceat(inside, starts, dtype=np.int64)
    text = np.repeat(np.arange(len(n_words)), n_words)
    left = np.repeat(first[1:], n_words) - np.arange(len(starts))
    found, owners = [], []
    live, state = np.arange(len(starts)), np.full(len(starts), 0xFFFFFFFF, np.uint32)
    for k in range(longest):
        if k:
            on = left[live] > k
            live, state = live[on], state[on]
            state = _STEPS[(state ^ np.uint32(0x20)) & np.uint32(0xFF)] ^ (state >> np.uint32(8))
        state = _absorb(state, data, starts[live + k], lengths[live + k])
        found.append((state ^ np.uint32(0xFFFFFFFF)).astype(np.int64) % buckets)
        owners.append(text[live])
    return np.concatenate(found), np.concatenate(owners), n_words


def bucket_counts(texts: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of a one-column table of texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, data, bounds in text_slices(batch.column(0)):
                total += np.bincount(run_buckets(data, bounds, longest, buckets)[0], minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    found = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(buckets, np.int64)
    out[found["bucket"].to_numpy(int)] = found["n"].to_numpy(np.int64)
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much more common each bucket is in the target, rounded down; one is added to every count."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    ratios = [(int(t) + 1) * all_corpus / ((int(s) + 1) * all_target) for s, t in zip(corpus, target, strict=True)]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def gumbel_noise(id: Column, seed: int = SEED) -> Column:
    """Repeatable Gumbel noise for an id, times 1000 and rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def numbered(rows: DataFrame, order: list[Column], number: str) -> DataFrame:
    """Number all rows from 1 in a total order, with each range of the order sorted in a task of its own."""
    ranges = stage(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    sizes = ranges.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.withColumn(number, within).join(sizes, "_range").withColumn(number, F.col(number) + F.col("_before")).drop("_range", "_before")


def cutoff(scored: DataFrame, rows: int, draw: int) -> tuple[int, int | None, int]:
    """The `draw`-th of `rows` scored rows by score from the top, as (score, id, row); 0 < draw <= rows."""
    middle, margin = 1 - draw / rows, MARGIN
    while True:
        bracket = F.percentile_approx("score", [max(0.0, middle - margin), min(1.0, middle + margin)], ACCURACY)
        low, high = scored.agg(bracket).first()[0]
        within = F.col("score").between(low, high)
        above, inside = scored.agg(F.count_if(F.col("score") > high), F.count_if(within)).first()
        if above < draw <= above + inside:
            break
        margin = margin * 4 if margin < 1 else math.inf
    found = numbered(scored.filter(within).select("score", "doc_id", "row"), _from_top(), "place").filter(F.col("place") == draw - above)
    return tuple(found.select("score", "doc_id", "row").first())


def _from_top() -> list[Column]:
    return [F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("row").asc()]


def resample_to_target(
    docs: DataFrame,
    target: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    longest: int = LONGEST_RUN,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """Weigh every document by its likeness to `target` and draw `percent` of those with at least `min_words` words.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z read as a-z. Returns one row per input row:
    `doc_id`, `n_features` (word runs, repeats counted), `weight` (mean gain, rounded down; 0 without words), `score`
    (weight plus noise that depends on id and seed alone) and `rank` (from 1 for the highest score, null for rows that are
    not drawn). Equal scores go to the smaller id, rows without an id last. Null and empty texts have no words. Repeated
    rows are weighed and drawn each. An empty corpus gives no rows; an empty target makes rare words count for more.
    Other columns are ignored. `target` needs only the text column.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    gains = bucket_gains(
        bucket_counts(texts.select("text"), longest, buckets), bucket_counts(target.select(F.col(text).alias("text")), longest, buckets)
    )

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, bounds in text_slices(batch.column(1)):
                found, owner, n_words = run_buckets(data, bounds, longest, buckets)
                n = np.bincount(owner, minlength=b - a)
                total = np.zeros(b - a, np.int64)
                np.add.at(total, owner, gains[found])
                yield pa.record_batch(
                    [batch.column(0).slice(a, b - a), pa.array(n_words.astype(np.int64)), pa.array(n.astype(np.int64)), pa.array(total // np.maximum(n, 1))],
                    ["doc_id", "n_words", "n_features", "weight"],
                )

    weighed = texts.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    scored = weighed.withColumns({"score": F.col("weight") + gumbel_noise(F.col("doc_id"), seed), "row": F.monotonically_increasing_id()})
    scored = stage(scored, "scores")

    out = ["doc_id", "n_features", "weight", "score", "rank"]
    eligible = F.col("n_words") >= min_words
    rows = scored.filter(eligible).count()
    draw = percent * rows // 100
    if not draw:
        return scored.withColumn("rank", F.lit(None).cast("long")).select(*out)
    score, last_id, last_row = cutoff(scored.filter(eligible), rows, draw)
    same_id = F.col("doc_id").eqNullSafe(F.lit(last_id)) & (F.col("row") <= last_row)
    earlier = same_id | (F.col("doc_id").isNotNull() if last_id is None else F.coalesce(F.col("doc_id") < last_id, F.lit(False)))
    drawn = eligible & ((F.col("score") > score) | ((F.col("score") == score) & earlier))
    ranked = numbered(scored.filter(drawn), _from_top(), "rank").withColumn("rank", F.col("rank").cast("long"))
    others = scored.filter(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(*out).unionByName(others.select(*out))
