"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model is one matrix of log-probabilities, a row per n-gram bucket and a column per language. It is
fitted on a bounded sample of labelled texts whose n-gram counts Spark sums, and broadcast; its
size depends on the languages alone. Whole texts are scored in numpy, many at a time.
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

ORDERS = (1, 2, 3)
BUCKET_BITS = 15
#: Entries of the matrix; with more than 256 languages the buckets get fewer, so that its size stays bounded.
MATRIX_BITS = 23
#: Expected number of sampled training texts for each language.
TEXTS_PER_LANGUAGE = 4000
UNKNOWN = "und"
#: Characters handled at once, fewer if there are many languages.
SLICE_CHARACTERS = 100_000
_TIMES = np.array([2654435761, 2246822519, 3266489917], np.uint32)


@dataclass
class LanguageModel:
    languages: list[str]
    log_prior: np.ndarray
    log_likelihood: np.ndarray  # buckets by languages


def _buckets(texts: list[str], limit: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: the first text, all n-gram buckets, and how many each text has.

    A run ends at about `limit` characters. A longer text comes in several pieces, which overlap so
    that every n-gram occurs once.
    """
    run: list[str] = []
    size = first = 0
    for i, text in enumerate(texts):
        text = text.lower()
        if run and size + len(text) > limit:
            yield first, *_hashed(run)
            run = []
        if len(text) > limit:
            for a in range(0, len(text), limit):
                yield i, *_hashed([text[a : a + limit + max(ORDERS) - 1]], limit)
            continue
        if not run:
            size, first = 0, i
        run.append(text)
        size += len(text)
    if run:
        yield first, *_hashed(run)


def _hashed(run: list[str], own: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram, text by text; of one piece, only those that start in its first `own` characters."""
    codes = np.frombuffer("".join(run).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len(x) for x in run])
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(codes))
    text = np.repeat(np.arange(len(run)), lengths)
    found, owner = [], []
    gram = np.zeros(len(codes), np.uint32)
    for k in range(max(ORDERS)):
        gram = gram[: len(codes) - k] + codes[k:] * _TIMES[k]
        if k + 1 in ORDERS:
            whole = left[: len(gram)] > k
            whole[own:] &= own is None
            mixed = (gram ^ (gram >> np.uint32(15))) * np.uint32(2246822519 + 2 * k)
            found.append((mixed >> np.uint32(32 - BUCKET_BITS))[whole])
            owner.append(text[: len(gram)][whole])
    owners = np.concatenate(owner)
    order = np.argsort(owners, kind="stable") if len(run) > 1 else slice(None)
    return np.concatenate(found)[order], np.bincount(owners, minlength=len(run))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = np.array(batch.column(1).to_pylist(), object)
        texts = np.array(batch.column(0).to_pylist(), object)
        for language in set(languages):
            total = totals.setdefault(language, np.zeros(1 << BUCKET_BITS, np.int64))
            for _, buckets, _ in _buckets(list(texts[languages == language]), SLICE_CHARACTERS):
                total += np.bincount(buckets, minlength=len(total))
    for language, total in totals.items():
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array([language] * len(at)), pa.array(at.astype(np.int32)), pa.array(total[at])], ["language", "bucket", "n"])


def fit_language_model(
    labelled: DataFrame, id: str = "doc_id", text: str = "text", language: str = "lang", texts_per_language: int = TEXTS_PER_LANGUAGE
) -> LanguageModel:
    """Learn the languages named in `labelled` from a bounded, repeatable sample of its texts.

    Rows without text or language are ignored. Of each language with more than `texts_per_language`
    texts, about that many are drawn by a hash of the id. Any number of languages may be labelled.
    Without labelled rows the model knows no language and every text is `und`.
    """
    spark = labelled.sparkSession
    prepare_workers(spark)
    rows = labelled.select(F.col(id).alias("id"), F.col(text).alias("text"), F.col(language).alias("language")).dropna(subset=["text", "language"])
    sizes = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros(0), np.zeros((1 << BUCKET_BITS, 0)))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, texts_per_language / n))])
    drawn = F.pmod(F.xxhash64("id", F.lit("language sample")), F.lit(1 << 20)) < share[F.col("language")] * (1 << 20)
    counts = rows.filter(drawn).select("text", "language").mapInArrow(_count, "language string, bucket int, n long")
    languages = sorted(sizes)
    bits = max(8, min(BUCKET_BITS, MATRIX_BITS - (len(languages) - 1).bit_length()))
    bucket = F.shiftright("bucket", BUCKET_BITS - bits).alias("bucket")
    found = counts.groupBy("language", bucket).agg(F.sum("n").alias("n")).toPandas()
    table = np.full((1 << bits, len(languages)), 0.5)
    np.add.at(table, (found["bucket"].to_numpy(int), np.searchsorted(languages, found["language"].to_numpy(str))), found["n"].to_numpy(float))
    texts = np.array([sizes[x] for x in languages], float)
    return LanguageModel(languages, np.log(texts / texts.sum()), np.log(table / table.sum(0)))


def score_texts(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its posterior probability."""
    texts = [x or "" for x in texts]
    total = np.tile(model.log_prior, (len(texts), 1))
    if model.languages:
        shift = BUCKET_BITS + 1 - len(model.log_likelihood).bit_length()
        for at, buckets, counts in _buckets(texts, SLICE_CHARACTERS // (1 + len(model.languages) // 16)):
            full = np.flatnonzero(counts)
            if len(full):
                starts = np.concatenate([[0], np.cumsum(counts)[:-1]])[full]
                total[at + full] += np.add.reduceat(model.log_likelihood[buckets >> np.uint32(shift)], starts)
    lettered = np.array([bool(model.languages) and any(map(str.isalpha, x)) for x in texts], bool)
    if not lettered.any():
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    best = total.argmax(1)
    score = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
    return [model.languages[k] if ok else UNKNOWN for k, ok in zip(best, lettered, strict=True)], np.where(lettered, score, 0.0)


def language_of(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A column of structs `lang_pred, score` for a text column.

    `lang_pred` is a learned language, or `und` with score 0 where the text is null or has no letter. Ties go
    to the alphabetically first language.
    """
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        languages, score = score_texts(shared.value, texts.tolist())
        return pd.DataFrame({"lang_pred": languages, "score": score})

    return predict(text)
