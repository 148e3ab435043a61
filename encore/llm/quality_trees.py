"""Text quality by histogram gradient-boosted trees over document statistics.

Statistics are counted in one pass over whole texts. Trees are fitted in numpy on a bounded sample of
labelled documents, whose statistics are a few numbers each, and kept as flat arrays, so that a task
walks all trees for thousands of documents at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.staging import prepare_workers
from encore.llm.words import ALPHANUMERIC, NOT_BLANK, shingle_sets, split_words, text_slices

#: Expected number of labelled documents that the trees are fitted on, at most.
TRAINING_ROWS = 50_000
BINS, DEPTH, TREES, RATE = 64, 4, 60, 0.15
STATISTICS = (
    "log_bytes", "mean_word", "upper", "digit", "symbol", "beyond_ascii", "blank", "distinct_words", "distinct_lines", "words_a_line", "alphanumeric_words", "log_words",
)

_NOT_NEWLINE = np.ones(256, bool)
_NOT_NEWLINE[0x0A] = False
_UPPER, _DIGIT, _BEYOND = (np.isin(np.arange(256), range(a, b)) for a, b in ((0x41, 0x5B), (0x30, 0x3A), (0x80, 0x100)))
_SYMBOL = NOT_BLANK & ~ALPHANUMERIC


def text_statistics(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of `STATISTICS` for each text of a slice; shares of an empty text are 0."""
    size = np.diff(bounds)

    def share(table: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(table[data])])[bounds]) / np.maximum(size, 1)

    words, lines, plain = (split_words(data, bounds, t) for t in (NOT_BLANK, _NOT_NEWLINE, ALPHANUMERIC))
    n, n_lines = np.maximum(words.counts, 1), np.maximum(lines.counts, 1)
    blank = share(~NOT_BLANK)
    return np.stack(
        [
            np.log1p(size), size * (1 - blank) / n, share(_UPPER), share(_DIGIT), share(_SYMBOL), share(_BEYOND), blank,
            shingle_sets(words, 1).counts / n, shingle_sets(lines, 1).counts / n_lines, words.counts / n_lines, plain.counts / n, np.log1p(words.counts),
        ],
        axis=1,
    )


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, data, bounds in text_slices(batch.column(1)):
            x = text_statistics(data, bounds)
            yield pa.record_batch([batch.column(0).slice(a, b - a), pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.ravel())], ["doc_id", "statistics"])


def document_statistics(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """`doc_id` and an array of `STATISTICS` for each row; null texts count as empty, other columns are ignored."""
    prepare_workers(docs.sparkSession)
    return docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(_measure, "doc_id long, statistics array<double>")


@dataclass
class Trees:
    """Complete binary trees: node k of a tree has the children 2k + 1 and 2k + 2; the last level holds values."""

    base: float
    feature: np.ndarray  # trees by inner nodes
    cut: np.ndarray
    value: np.ndarray  # trees by leaves

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, cut, value in zip(self.feature, self.cut, self.value, strict=True):
            node = np.zeros(len(x), int)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, label: np.ndarray) -> Trees:
    """Boost `TREES` trees on the logistic loss. Without rows, every score is 0.5; with one class, near it."""
    rate = (label.sum() + 1) / (len(label) + 2)
    trees = Trees(float(np.log(rate / (1 - rate))), np.zeros((0, 2**DEPTH - 1), int), np.zeros((0, 2**DEPTH - 1)), np.zeros((0, 2**DEPTH)))
    if not 0 < label.sum() < len(label):
        return trees
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(x.shape[1])]
    bins = np.stack([np.searchsorted(c, x[:, f]) for f, c in enumerate(cuts)])
    total = np.full(len(x), trees.base)
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, weight = label - p, p * (1 - p)
        feature, cut, node = np.zeros(2**DEPTH - 1, int), np.full(2**DEPTH - 1, np.inf), np.zeros(len(x), int)
        for level in range(DEPTH):
            first, width = 2**level - 1, 2**level
            best = np.zeros(width)
            for f, c in enumerate(cuts):
                at = (node - first) * BINS + bins[f]
                g, h = (np.bincount(at, w, width * BINS).reshape(width, BINS) for w in (slope, weight))
                left_g, left_h = g.cumsum(1)[:, : len(c)], h.cumsum(1)[:, : len(c)]
                all_g, all_h = g.sum(1, keepdims=True), h.sum(1, keepdims=True)
                gain = left_g**2 / (left_h + 1) + (all_g - left_g) ** 2 / (all_h - left_h + 1) - all_g**2 / (all_h + 1)
                gain[(left_h < 1) | (all_h - left_h < 1)] = 0
                if gain.size:
                    k, top = gain.argmax(1), gain.max(1)
                    better = top > best + 1e-9
                    best[better] = top[better]
                    feature[first : first + width][better], cut[first : first + width][better] = f, c[k[better]]
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > cut[node])
        leaf = node - len(feature)
        value = RATE * np.bincount(leaf, slope, 2**DEPTH) / (np.bincount(leaf, weight, 2**DEPTH) + 1)
        total += value[leaf]
        trees.feature, trees.cut, trees.value = np.vstack([trees.feature, feature]), np.vstack([trees.cut, cut]), np.vstack([trees.value, value])
    return trees


def fit_quality(statistics: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Trees:
    """Fit on `labels` (`doc_id, label`, 1 for good), of which about `training_rows` at most are drawn by a hash of the id.

    Labels without a document, and null labels, are ignored; a document labelled twice counts twice.
    """
    known = labels.select("doc_id", F.col("label").cast("double").alias("label")).dropna()
    share = min(1.0, training_rows / max(1, known.count()))
    drawn = known.filter(F.pmod(F.xxhash64("doc_id", F.lit("quality sample")), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = statistics.join(drawn, "doc_id").select("statistics", "label").toPandas()
    x = np.stack(rows["statistics"].to_numpy()) if len(rows) else np.zeros((0, len(STATISTICS)))
    return fit_trees(x, rows["label"].to_numpy(float))


def quality_score(spark: SparkSession, trees: Trees, statistics: Column) -> Column:
    """The probability that a document is good, from its statistics."""
    shared = spark.sparkContext.broadcast(trees)

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(np.stack(rows.to_numpy())) if len(rows) else np.zeros(0))

    return score(statistics)
