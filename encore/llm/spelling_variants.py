"""Spelling variants: words that differ by one character, grouped under their most common form.

Two words that differ by one edit have nearly the same letters: the squared distance between their letter counts is at
most two. Matrix products of blocks of letter counts (Gram matrices) give these distances for many pairs at once, and
only pairs within the limit are compared letter by letter.

One edit leaves the first or the second half of a word as it was. So only words that share a half, and whose lengths differ by
at most one, are put into a block together, and the work grows with the vocabulary instead of its square.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.pair_cells import CELL_KEYS, spread_to_cells
from encore.llm.staging import prepare_workers, stage

MIN_LENGTH, MIN_COUNT = 7, 2
#: A form must be this many times as common as its variant.
FORM_RATIO = 10
#: One in so many occurrences of a word loses a character, so that common words bring their own misspellings.
NOISE = 31
#: Words of one group that a task compares with as many others; rows of one matrix product.
CELL_WORDS, TILE = 4096, 256
#: Distinct words that a task counts before it hands them on.
HELD_WORDS = 200_000

#: A column for each of a-z and 38 for the accented letters.
_COLUMN = np.array([c - 0x61 if 0x61 <= c < 0x7B else 26 + c % 38 for c in range(256)])


def misspelt(run: str, start: int, noise: int = NOISE) -> str:
    """A lower-cased word as it is counted: one in `noise` loses a character, chosen by a checksum that continues `start`."""
    h = zlib.crc32(run.encode(), start)
    if h % noise:
        return run
    at = h % len(run)
    return run[:at] + run[at + 1 :]


def count_words(docs: DataFrame, id: str, text: str, min_length: int = MIN_LENGTH, noise: int = NOISE) -> DataFrame:
    """Every word of at least `min_length` characters, after misspelling, and its number of occurrences in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = re.compile(f"[a-zÀ-ÿ]{{{min_length},}}")
        total: Counter[str] = Counter()
        for batch in batches:
            for doc, value in zip(batch.column(0).to_pylist(), pc.ascii_lower(batch.column(1)), strict=True):
                start = zlib.crc32(f"{'' if doc is None else doc}:".encode())
                found = Counter(runs.findall(value.as_py() or ""))
                for run, n in found.items():
                    total[misspelt(run, start, noise)] += n
                if len(total) > HELD_WORDS:
                    yield pa.record_batch([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])
                    total.clear()
        yield pa.record_batch([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    found = texts.mapInArrow(count, "word string, n long").filter(F.length("word") >= min_length)
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def halves(words: DataFrame, min_length: int) -> DataFrame:
    """Every word once for each half that a near word may share with it.

    For a pair whose shorter word has `short` characters, the halves are its first `short / 2` characters and the rest. A
    word may be the shorter one or the longer one by a character. Adds `short`, `tail` (whether it is the second half) and
    `group`, a hash of all three.
    """
    length = F.length("word")
    each = words.withColumn("short", F.explode(F.when(length > min_length, F.array(length, length - 1)).otherwise(F.array(length))))
    each = each.withColumn("tail", F.explode(F.array(F.lit(False), F.lit(True))))
    cut = F.floor(F.col("short") / 2).cast("int")
    half = F.when(F.col("tail"), F.expr("right(word, short - cast(floor(short / 2) as int))")).otherwise(F.substring("word", F.lit(1), cut))
    return each.withColumn("group", F.xxhash64("short", "tail", half))


def _runs_of_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole cells, many small ones at a time, from batches in cell order."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(batch.schema.get_field_index(k)).to_numpy(zero_copy_only=False) for k in CELL_KEYS])
        if held and (keys[:, 0] != last).any():
            yield pa.Table.from_batches(held)
            held = []
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
        if len(cuts):
            yield pa.Table.from_batches([*held, batch.slice(0, cuts[-1])])
            held = []
        held.append(batch.slice(cuts[-1] if len(cuts) else 0))
        last = keys[:, -1]
    if held:
        yield pa.Table.from_batches(held)


def letter_counts(words: list[str]) -> np.ndarray:
    """A row of letter counts for each word."""
    letters = _COLUMN[np.frombuffer("".join(words).encode("latin-1"), np.uint8)]
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(owner * 64 + letters, minlength=64 * len(words)).reshape(-1, 64)
    return counts.astype(np.float32 if counts.max(initial=0) < 1000 else np.float64)


def first_difference(a: str, b: str) -> int:
    """How many characters two different words share at their start."""
    for i, (x, y) in enumerate(zip(a, b, strict=False)):
        if x != y:
            return i
    return min(len(a), len(b))


def near_in_cells(cells: np.ndarray, block: np.ndarray, alone: np.ndarray, short: np.ndarray, tail: np.ndarray, words: list[str]) -> Iterator[tuple[int, int]]:
    """Pairs of rows in one cell whose words differ by one edit; every pair is found in one cell only."""
    counts = letter_counts(words)
    square = (counts * counts).sum(1)
    length = np.array([len(w) for w in words])
    ends = np.searchsorted(cells, cells, "right")
    for a in range(0, len(words), TILE):
        b = min(a + TILE, len(words))
        z = int(ends[b - 1])
        apart = square[a:b, None] + square[a:z] - 2 * counts[a:b] @ counts[a:z].T
        close = (apart <= 2) & (cells[a:b, None] == cells[a:z]) & (np.arange(a, b)[:, None] < np.arange(a, z))
        for i, j in np.argwhere(close) + a:
            if length[i] + length[j] > 2 * short[i] + 1 or not (alone[i] or block[i] != block[j]):
                continue
            x, y = (words[i], words[j]) if length[i] <= length[j] else (words[j], words[i])
            k = first_difference(x, y)
            # Words that share both halves met at the first one.
            if tail[i] and k >= short[i] // 2:
                continue
            if x[k + (len(x) == len(y)) :] == y[k + 1 :]:
                yield int(i), int(j)


def _nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _runs_of_cells(batches):
        keys = np.stack([table[k].to_numpy() for k in CELL_KEYS])
        cells = np.concatenate([[0], np.cumsum((keys[:, 1:] != keys[:, :-1]).any(0))])
        words, n = table["word"].to_pylist(), table["n"].to_pylist()
        best: dict[int, tuple[int, str]] = {}
        near: Counter[int] = Counter()
        for pair in near_in_cells(cells, table["block"].to_numpy(), keys[1] == keys[2], table["short"].to_numpy(), table["tail"].to_numpy(), words):
            for i, j in (pair, pair[::-1]):
                near[i] += 1
                best[i] = min(best.get(i, (0, "")), (-n[j], words[j]))
        at = list(best)
        yield pa.record_batch(
            [pa.array([words[i] for i in at], pa.string()), pa.array([near[i] for i in at], pa.int64()), pa.array([-best[i][0] for i in at], pa.int64()), pa.array([best[i][1] for i in at], pa.string())],
            ["word", "n_near", "near_n", "near_word"],
        )


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word with a form leads to. A form is far more common than its variant, so chains are short."""
    roots = stage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        step = stage(roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")), "roots")
        roots = step.select("word", "root")
        if step.filter("moved").isEmpty():
            return roots


def spelling_variants(
    docs: DataFrame, id: str = "doc_id", text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = FORM_RATIO, noise: int = NOISE
) -> DataFrame:
    """Group the words of all texts by spelling.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z read as a-z; one occurrence in `noise` loses a character
    (see `misspelt`). Those of at least `min_length` characters and `min_count` occurrences are compared. Returns one row per
    word: `word`, `n` (occurrences), `n_near` (words that differ by one inserted, deleted or replaced character), `form` and
    `form_n` (the most common near word and its occurrences, if it is `ratio` times as common; ties go to the first by code
    point), and `root` (the last form reached by following forms; the word itself if it has none).
    Null and empty texts have no words, repeated rows count each time, a row without an id counts with an empty id,
    and a table without words gives no rows. Other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    words = stage(count_words(docs, id, text, min_length, noise).filter(F.col("n") >= min_count), "words")
    members = halves(words, min_length)
    sizes = members.groupBy("group").count().filter("count > 1")
    cells = spread_to_cells(members.join(sizes, "group"), F.ceil(F.col("count") / CELL_WORDS), "word")
    found = cells.select(*CELL_KEYS, "block", "short", "tail", "word", "n").mapInArrow(_nearest, "word string, n_near long, near_n long, near_word string")
    nearest = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near_word")).alias("near"))
    is_form = -F.col("near.less") >= F.col("n") * ratio
    joined = words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near.near_word")).alias("form"), F.when(is_form, -F.col("near.less")).alias("form_n")
    )
    joined = stage(joined, "forms")
    roots = _roots(joined.filter("form IS NOT NULL"))
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
