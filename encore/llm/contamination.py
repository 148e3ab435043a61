"""Benchmark passages in documents, by a prefix-filtered join on rare shingles.

A benchmark item is cut into windows of ten words, and a window is the set of its three-word shingles at
their places. To contain a window, a document must contain every one of its shingles, so it is enough to
join on one: the one that is rarest in the corpus. The shingle's place then tells where the window must
start, which has to lie within the document, and the whole window is compared there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.sieve import build_sieve, may_occur
from encore.llm.staging import prepare_workers, stage
from encore.llm.words import ALPHANUMERIC, Words, shingles, split_words, text_slices

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
PLACES = WINDOW_WORDS - SHINGLE_WORDS + 1


def _lists(values: np.ndarray, width: int) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, width, dtype=np.int32), np.ascontiguousarray(values).ravel().view(np.int64))


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of every item: its hash, its number of words, and its shingles in order."""
    names = ["item_id", "window", "size", "grams"]
    for batch in batches:
        for a, b, data, bounds in text_slices(batch.column(1)):
            words = split_words(data, bounds, ALPHANUMERIC)
            ids = batch.column(0).slice(a, b - a)
            full, whole = shingles(words, WINDOW_WORDS)
            grams = shingles(words, SHINGLE_WORDS)[0]
            at = np.flatnonzero(whole)
            yield pa.record_batch(
                [ids.take(pa.array(words.text_of()[at])), pa.array(full[at].view(np.int64)), pa.array(np.full(len(at), WINDOW_WORDS, np.int32)), _lists(grams[at[:, None] + np.arange(PLACES)], PLACES)],
                names,
            )
            for n in range(1, WINDOW_WORDS):
                short = np.flatnonzero(words.counts == n)
                if len(short):
                    one = shingles(words, n)[0][words.first[short]]
                    yield pa.record_batch([ids.take(pa.array(short)), pa.array(one.view(np.int64)), pa.array(np.full(len(short), n, np.int32)), _lists(one, 1)], names)


def _runs_of(hit: np.ndarray, n: int) -> np.ndarray:
    """Entries of `hit` that lie in a run of at least n in a row."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    out = np.zeros(len(hit), bool)
    for a, b in edges.reshape(-1, 2):
        out[a:b] = b - a >= n
    return out


def _document_hits(table: np.ndarray, short_sizes: list[int]):
    def find(words: Words) -> tuple[np.ndarray, ...]:
        """Places whose shingle may come from a window: word, size of the window, shingle, and the window at each possible start."""
        full, whole = shingles(words, WINDOW_WORDS)
        grams, inside = shingles(words, SHINGLE_WORDS)
        at = np.flatnonzero(_runs_of(inside & may_occur(table, grams), PLACES))
        start = at[:, None] - np.arange(PLACES)
        windows = np.where((start >= 0) & whole[start], full[start], 0)
        parts = [(at, np.full(len(at), WINDOW_WORDS), grams[at], windows)]
        for n in short_sizes:
            one, inside = shingles(words, n)
            at = np.flatnonzero(inside & may_occur(table, one))
            parts.append((at, np.full(len(at), n), one[at], np.repeat(one[at, None], PLACES, 1)))
        return tuple(np.concatenate(x) for x in zip(*parts, strict=True))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, bounds in text_slices(batch.column(1)):
                words = split_words(data, bounds, ALPHANUMERIC)
                at, size, gram, windows = find(words)
                text = np.searchsorted(words.first, at, "right") - 1
                order = np.argsort(text, kind="stable")
                hits = pa.StructArray.from_arrays(
                    [
                        pa.array((at - words.first[text])[order].astype(np.int64)),
                        pa.array(size[order].astype(np.int32)),
                        pa.array(gram[order].view(np.int64)),
                        _lists(windows[order], PLACES),
                    ],
                    ["place", "size", "gram", "windows"],
                )
                ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=b - a))]).astype(np.int32)
                yield pa.record_batch([batch.column(0).slice(a, b - a), pa.array(words.counts.astype(np.int64)), pa.ListArray.from_arrays(ends, hits)], ["doc_id", "n_words", "hits"])

    return scan


def contaminated_words(
    docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Find the words of each document that stand in a window of some benchmark item.

    Words are runs of letters, digits and characters beyond ASCII, A-Z read as a-z. A window is ten consecutive
    words of an item; a shorter item is one window, one without words none. Returns a row per input row:
    `doc_id`, `n_words`, `n_hit` (words inside any occurrence of a window), `item_ids` (the items with
    such windows, as sorted strings). Null texts have no words; items without an id are ignored. Repeated
    rows are scanned each; other columns are ignored. Without a benchmark nothing is hit.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    items = benchmark.select(F.col(item_id).cast("string").alias("item_id"), F.col(item_text).alias("text")).dropna(subset=["item_id"])
    windows = stage(items.mapInArrow(_item_windows, "item_id string, window long, size int, grams array<long>").distinct(), "windows")
    sieve = build_sieve(windows.select(F.explode("grams").alias("gram")), "gram")
    short = [r["size"] for r in windows.filter(F.col("size") < WINDOW_WORDS).select("size").distinct().collect()]

    texts = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    hit = "struct<place: long, size: int, gram: long, windows: array<long>>"
    found = texts.mapInArrow(_document_hits(sieve, sorted(short)), f"doc_id long, n_words long, hits array<{hit}>")
    scanned = stage(found.withColumn("row", F.monotonically_increasing_id()), "benchmark-hits")

    hits = scanned.filter(F.size("hits") > 0).select("row", "n_words", F.inline("hits"))
    frequency = hits.groupBy("gram").agg(F.count("*").alias("n"))
    one_each = windows.dropDuplicates(["window", "size"]).select("window", "size", F.posexplode("grams").alias("shift", "gram"))
    rarest = one_each.join(frequency, "gram").groupBy("window", "size").agg(F.min(F.struct("n", "gram", "shift")).alias("prefix"))
    prefixes = rarest.select(F.col("window"), F.col("size"), "prefix.gram", "prefix.shift")

    start = F.col("place") - F.col("shift")
    same = (F.col("window") == F.col("windows")[F.col("shift")]) & (start >= 0) & (start + F.col("size") <= F.col("n_words"))
    occurrences = stage(hits.join(prefixes, ["gram", "size"]).filter(same).select("row", start.alias("start"), "size", "window"), "occurrences")

    in_order = Window.partitionBy("row").orderBy("start", "size")
    covered = F.coalesce(F.max(F.col("start") + F.col("size")).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    new_words = F.greatest(F.lit(0), F.col("start") + F.col("size") - F.greatest("start", covered))
    n_hit = occurrences.withColumn("new", new_words).groupBy("row").agg(F.sum("new").alias("n_hit"))
    which = occurrences.select("row", "window", "size").distinct().join(windows.select("window", "size", "item_id"), ["window", "size"])
    names = which.select("row", "item_id").distinct().groupBy("row").agg(F.array_sort(F.collect_list("item_id")).alias("item_ids"))
    out = scanned.select("row", "doc_id", "n_words").join(n_hit.join(names, "row"), "row", "left")
    return out.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
