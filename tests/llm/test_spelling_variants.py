"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from encore.llm import spelling_variants as sv


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def by_all_pairs(rows: list[tuple]) -> list[tuple]:
    counts: Counter[str] = Counter()
    for doc, text in rows:
        for run in re.findall("[A-Za-z\u00c0-\u00ff]+", text or ""):
            run = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{'' if doc is None else doc}:{run}".encode())
            at = h % len(run) if h % 31 == 0 else len(run)
            counts[run[:at] + run[at + 1 :]] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [x for x in words if abs(len(x) - len(w)) < 2 and edits(w, x) == 1] for w in words}
    best = {w: min(x, key=lambda v: (-words[v], v)) for w, x in near.items() if x}
    form = {w: f for w, f in best.items() if words[f] >= 10 * words[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w) or "", root(w), n, len(near[w]), words.get(form.get(w), 0)) for w, n in words.items())


def run(spark, rows: list[tuple]) -> list[tuple]:
    docs = spark.createDataFrame([(*r, 1, "w") for r in rows], "doc_id long, text string, n int, word string")
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in sv.spelling_variants(docs).collect())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    words = ["".join(rng.choices("abé", k=rng.randint(6, 9))) for _ in range(150)]
    rows = [(i, " ".join(w.upper() if rng.random() < 0.1 else w for w in rng.choices(words, [2.0 ** -(k % 12) for k in range(150)], k=60))) for i in range(60)]
    # A chain of ever more common forms, texts without words, a text that is one long word, and repeated rows.
    chain = " ".join(["zzzzzza"] * 2 + ["zzzzzzb"] * 25 + ["zzzzzbb"] * 400)
    return [*rows, (100, chain), (101, None), (102, ""), (103, "1 2 abc"), (104, "x" * 100_000), (104, "x" * 100_000), (None, "nullword nullword"), *rows[:2]]


def test_words_equal_a_comparison_of_all_pairs(spark, rows):
    short = [r for r in rows if len(r[1] or "") < 10_000]
    got = run(spark, rows)
    assert [r for r in got if len(r[0]) < 1000] == by_all_pairs(short)
    assert any(len(r[0]) == 100_000 for r in got)
    assert ("zzzzzza", "zzzzzzb", "zzzzzbb") in [r[:3] for r in got]
    assert run(spark, rows[-5:-4]) == run(spark, []) == []


def test_groups_may_be_cut_into_blocks(spark, rows, monkeypatch):
    monkeypatch.setattr(sv, "CELL_WORDS", 4)
    monkeypatch.setattr(sv, "HELD_WORDS", 10)
    short = [r for r in rows if len(r[1] or "") < 10_000]
    assert run(spark, short) == by_all_pairs(short)
