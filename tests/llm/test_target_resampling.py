"""Importance resampling against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from encore.llm import target_resampling as tr

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(docs: list[tuple], target: list[str], longest: int, min_words: int, percent: int) -> list[tuple]:
    def features(text: str | None) -> list[int]:
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
        return [zlib.crc32(x.encode()) % tr.BUCKETS for x in runs], len(words)

    corpus, wanted = Counter(), Counter()
    for _, text in docs:
        corpus.update(features(text)[0])
    for text in target:
        wanted.update(features(text)[0])
    s, t = corpus.total() + tr.BUCKETS, wanted.total() + tr.BUCKETS
    rows = []
    for i, text in docs:
        found, n = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in found]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n >= min_words))
    order = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = order[: percent * len(order) // 100]
    return sorted((*map(str, r[:4]),) for r in rows), [r[:4] for r in drawn]


def run(spark, docs: list[tuple], target: list[str], **options) -> tuple:
    table = spark.createDataFrame([(*d, "s", 1) for d in docs], "doc_id long, text string, score string, rank int")
    rows = tr.resample_to_target(table, spark.createDataFrame([(x,) for x in target], "text string"), **options).collect()
    drawn = sorted((r for r in rows if r["rank"] is not None), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == list(range(1, len(drawn) + 1))
    return sorted((*map(str, r[:4]),) for r in rows), [tuple(r[:4]) for r in drawn]


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(2)
    words = ["Alpha", "beta", "GAMMA", "delta9", "Éclair", "x" * 200, "of"]
    docs = [(i, " -".join(rng.choices(words, k=rng.randint(1, 60)))) for i in range(300)]
    return [*docs, (300, None), (301, ""), (302, "... !"), (303, "w" * 100_000), *docs[:30], (None, docs[0][1]), (None, docs[0][1])]


@pytest.mark.parametrize(("longest", "percent"), [(1, 10), (3, 50), (1, 100)])
def test_weights_and_draws_equal_plain_python(spark, docs, longest, percent):
    target = ["alpha beta alpha", None, "éclair É"]
    assert run(spark, docs, target, longest=longest, percent=percent) == plain(docs, target, longest, 20, percent)


def test_a_bracket_that_misses_the_cutoff_is_widened(spark, docs, monkeypatch):
    monkeypatch.setattr(tr, "MARGIN", 1e-9)
    monkeypatch.setattr(tr, "ACCURACY", 5)
    assert run(spark, docs, ["alpha"]) == plain(docs, ["alpha"], 1, 20, 10)


def test_small_tables(spark):
    assert run(spark, [], ["a"]) == ([], [])
    few = [(i, "one two") for i in range(3)]
    assert run(spark, few, []) == plain(few, [], 1, 20, 10)
