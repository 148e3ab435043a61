"""Packing documents into few training sequences by repeated length patterns.

How well documents fill sequences depends only on how many there are of each length. So the histogram
of lengths, at most one entry per possible length, goes to the driver. There, patterns of two or three
lengths that fill a sequence exactly are enumerated, and non-negative least squares finds how often to
repeat each so that together they use up the histogram. Rounded counts are applied, and what is left is
packed greedily or by best fit, whichever takes fewer sequences. The plan's size does not depend on the number of documents;
Spark applies it to every piece by its rank among those of its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.staging import prepare_workers, stage
from encore.llm.tokens import encoding, read_tokenizer, token_ids

SEQUENCE_TOKENS = 2048
#: Three-length patterns kept for each longest length, those of the most frequent partners.
PATTERNS_PER_LENGTH = 3
FIT_STEPS = 300


@dataclass
class PackingPlan:
    """Pieces of `length` with ranks from `rank` on go `each` to a sequence, to `sequence` and those after it, from `offset` on."""

    length: np.ndarray
    rank: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    n_sequences: int

    def locate(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted((self.length << 44) + self.rank, (length << 44) + rank, "right") - 1
        past = rank - self.rank[at]
        return self.sequence[at] + past // self.each[at], self.offset[at] + past % self.each[at] * length


def length_patterns(histogram: np.ndarray) -> np.ndarray:
    """Rows of three lengths, descending and 0 where there are fewer, that add up to a full sequence."""
    capacity = len(histogram) - 1
    there = np.flatnonzero(histogram)
    found = [(capacity, 0, 0)] if histogram[capacity] else []
    for a in there[there < capacity]:
        if 2 * a >= capacity and histogram[capacity - a]:
            found.append((a, capacity - a, 0))
        b = there[(there <= a) & (2 * there >= capacity - a) & (there < capacity - a)]
        worth = np.minimum(histogram[b], histogram[capacity - a - b])
        best = np.argsort(-worth, kind="stable")[:PATTERNS_PER_LENGTH]
        found += [(a, x, capacity - a - x) for x in b[best[worth[best] > 0]]]
    return np.array(found, int).reshape(-1, 3)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """How often to use each pattern: non-negative least squares against the histogram, by multiplicative updates."""
    if not len(patterns):
        return np.zeros(0)
    used = patterns > 0
    target = np.where(used, histogram[patterns], 0).sum(1).astype(float)
    repeats = np.where(used, histogram[patterns], histogram.max()).min(1) / 3 + 1e-9
    for _ in range(steps):
        filled = np.bincount(patterns.ravel(), (repeats[:, None] * used).ravel(), len(histogram))
        repeats *= target / np.maximum(np.where(used, filled[patterns], 0).sum(1), 1e-12)
    return repeats


Uses = list[tuple[dict[int, int], int]]  # how many pieces of each length go to a sequence, and how many such sequences


def plan_packing(histogram: np.ndarray) -> PackingPlan:
    """Where to put pieces of every length; `histogram[n]` counts those of n tokens, up to a full sequence.

    Patterns are good at ending sequences exactly, best fit at lengths that have few partners. So what patterns leave
    is packed in both ways, best fit also packs everything alone, and the plan with the fewest sequences is taken.
    """
    uses, left = _pattern_uses(histogram)
    found = [uses + _greedy_uses(left.copy()), uses + _best_fit_uses(left), _best_fit_uses(histogram)]
    best = min(found, key=lambda uses: sum(times for _, times in uses))
    next_rank, sequences = np.zeros(len(histogram), np.int64), 0
    rows = []
    for pattern, times in best:
        offset = 0
        for n, each in pattern.items():
            rows.append((n, next_rank[n], each, sequences, offset))
            next_rank[n] += each * times
            offset += n * each
        sequences += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return PackingPlan(*table.T, sequences)


def _pattern_uses(histogram: np.ndarray) -> tuple[Uses, np.ndarray]:
    """The fitted patterns with whole repeat counts, and the pieces they leave."""
    left, uses = histogram.astype(np.int64).copy(), []
    patterns = length_patterns(histogram)
    repeats = fit_repeats(patterns, histogram)
    for k in np.argsort(-repeats, kind="stable"):
        pattern: dict[int, int] = {}
        for n in patterns[k][patterns[k] > 0].tolist():
            pattern[n] = pattern.get(n, 0) + 1
        times = int(min(round(repeats[k]), *(left[n] // each for n, each in pattern.items())))
        if times > 0:
            uses.append((pattern, times))
            for n, each in pattern.items():
                left[n] -= each * times
    return uses, left


def _greedy_uses(left: np.ndarray) -> Uses:
    uses = []
    while left.any():
        pattern = _fullest_sequence(left.copy())
        uses.append((pattern, int(min(left[n] // each for n, each in pattern.items()))))
        for n, each in pattern.items():
            left[n] -= each * uses[-1][1]
    return uses


def _best_fit_uses(histogram: np.ndarray) -> Uses:
    """Best-fit decreasing, with equal pieces and equally filled sequences handled at once."""
    capacity = len(histogram) - 1
    open_: dict[int, Uses] = {}
    rooms = np.zeros(capacity + 1, np.int64)

    def put(room: int, pattern: dict[int, int], times: int) -> None:
        if times:
            open_.setdefault(room, []).append((pattern, times))
            rooms[room] += times

    for n in np.flatnonzero(histogram)[::-1].tolist():
        count = int(histogram[n])
        while count:
            fits = np.flatnonzero(rooms[n:])
            room, (pattern, times) = (capacity, ({}, count)) if not fits.size else (r := n + int(fits[0]), open_[r].pop())
            if fits.size:
                rooms[room] -= times
            each = min(room // n, count)
            filled = min(times, count // each)
            put(room - each * n, {**pattern, n: each}, filled)
            if pattern:
                put(room, pattern, times - filled)
            count -= filled * each
    return [use for uses in open_.values() for use in uses]


def _fullest_sequence(free: np.ndarray) -> dict[int, int]:
    """Fill one sequence: the longest piece, then one or two that end it exactly if there are any, else the longest that fits."""
    room, pattern = len(free) - 1, {}
    while (there := np.flatnonzero(free[: room + 1])).size:
        take = [int(there[-1])]
        if pattern and take[0] < room:
            ending = there[(free[room - there] > 0) & (2 * there > room)]
            take = [int(ending[0]), room - int(ending[0])] if ending.size else take
        for n in take:
            free[n] -= 1
            room -= n
            pattern[n] = pattern.get(n, 0) + 1
    return pattern


def pack_by_patterns(
    docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", capacity: int = SEQUENCE_TOKENS, end: int = 0, with_ids: bool = False
) -> DataFrame:
    """Assign every document's tokens to places in as few sequences of `capacity` tokens as the patterns give.

    A document's tokens are its ids by the byte-level BPE in the JSON file `tokenizer`, then `end`. One
    longer than a sequence is cut into full pieces, after a first one with the remainder. Returns a row per
    piece: `doc_id`; `piece`, from 0; `start`, its place in the document; `length`; `ids_crc32` of its
    little-endian uint32 ids; `sequence_id`, from 0; `offset`, its place there; and `ids`, if asked for. Sequences are filled
    without gaps from 0 on. Null and empty texts are the end id alone. Repeated rows are packed as often as
    they occur; equal lengths go in the order of the input's partitions. Other columns are ignored.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(read_tokenizer(spark, tokenizer))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part = encoding(shared.value), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = token_ids(encoder, value.as_py(), end)
                first = len(ids) % capacity or capacity
                for k, a in enumerate(range(first - capacity, len(ids), capacity)):
                    piece = ids[max(a, 0) : a + capacity]
                    rows.append((doc, k, max(a, 0), len(piece), crc32(piece.astype("<u4").tobytes()), part, seen[len(piece)], *([piece.astype(np.int32)] if with_ids else [])))
                    seen[len(piece)] += 1
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth", *["ids"][:with_ids]]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), *[pa.list_(pa.int32())][:with_ids]]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long" + ", ids array<int>" * with_ids
    pieces = stage(docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(cut, schema), "pieces")

    counts = stage(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "lengths")
    found = counts.groupBy("length").agg(F.sum("n").alias("n")).toPandas()
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[found["length"].to_numpy(int)] = found["n"].to_numpy(int)
    plan = spark.sparkContext.broadcast(plan_packing(histogram))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.value.locate(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    ranked = pieces.join(counts.select("length", "part", before.alias("before")), ["length", "part"])
    placed = ranked.withColumn("at", place("length", F.col("nth") + F.col("before")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset", *["ids"][:with_ids])
