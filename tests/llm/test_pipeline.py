"""The corpus pipeline from end to end, and limits that its operators had, on made-up rows."""

from __future__ import annotations

import contextlib
import io
import os
import random
import re
import time

import numpy as np
import pytest
from encore.llm import staging
from encore.llm.language_id import fit_language_model, score_texts
from encore.llm.near_duplicates import _links, near_duplicates
from encore.llm.pair_cells import Forest
from encore.llm.pattern_packing import plan_packing
from encore.llm.secret_links import _addresses, find_parts
from encore.llm.sequence_blocks import best_fit_decreasing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row string, _spans int"


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def test_a_group_of_copies_leaves_about_one_link_each():
    ids = np.random.default_rng(1).permutation(1000).astype(np.int64)
    links = set()
    for band in range(32):
        part = ids[np.random.default_rng(band).random(1000) < 0.9]
        forest = Forest(np.zeros(len(part), int), True)
        forest.link(0, np.arange(1, len(part)))
        found = _links(part, forest)
        links |= set(zip(found["a"].to_pylist(), found["b"].to_pylist(), strict=True))
    assert len(links) < 4 * len(ids) and {a for a, _ in links} == set(range(1, 1000))


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    texts = []
    for k in range(40):
        words = prose(k % 12, 40).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(40)] = "changed"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(36)} for t in texts]
    least = list(range(40))
    for _ in range(40):
        for a in range(40):
            for b in range(40):
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == least and [r.n_shingles for r in got] == [len(s) for s in sets]


def test_tasks_that_group_near_copies_hold_one_python_worker_each(spark, monkeypatch):
    plans = {}

    def explained(df, name):
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            df.explain()
        plans[name] = len(re.findall("MapInArrow|ArrowEvalPython", plan.getvalue()))
        return staging.stage(df, name)

    monkeypatch.setattr("encore.llm.near_duplicates.stage", explained)
    near_duplicates(spark.createDataFrame([(1, prose(1)), (2, prose(1) + " end")], "doc_id long, text string"))
    assert plans["sets"] == 1 and max(plans.values()) == 1


def test_three_hundred_languages(spark):
    rng = random.Random(6)
    letters = [rng.sample([chr(c) for c in range(0x4E00, 0x6E00)], 12) for _ in range(300)]
    rows = [(k * 4 + i, "".join(rng.choices(letters[k], k=80)), f"l{k:03}") for k in range(300) for i in range(4)]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found, _ = score_texts(model, ["".join(rng.choices(x, k=40)) for x in letters])
    assert len(model.languages) == 300 and np.mean([f == f"l{k:03}" for k, f in enumerate(found)]) > 0.98


def test_packing_never_needs_more_than_best_fit():
    for seed, high in enumerate((64, 64, 40, 30, 9)):
        lengths = np.random.default_rng(seed).integers(1, high + 1, 700)
        plan = plan_packing(np.bincount(lengths, minlength=65))
        assert -(-lengths.sum() // 64) <= plan.n_sequences <= len(best_fit_decreasing(lengths, 64))
        rank = np.array([(lengths[:i] == n).sum() for i, n in enumerate(lengths)])
        sequence, offset = plan.locate(lengths, rank)
        used = np.concatenate([s * 64 + o + np.arange(n) for s, o, n in zip(sequence, offset, lengths, strict=True)])
        assert len(np.unique(used)) == lengths.sum() and (offset + lengths).max() <= 64


def test_a_million_letters_do_not_hold_up_the_scan():
    began = time.monotonic()
    found = find_parts("z" * 1_000_000 + " ftp://x.example/ " + "y" * 500_000 + "://y 9://z")
    assert [k for _, k, _ in found] == [5, 5] and time.monotonic() - began < 5


def test_addresses_equal_a_plain_search():
    rng = random.Random(8)
    plain = re.compile(r"""[A-Za-z][A-Za-z0-9+.-]*://[^\s"'<>]+""", re.A)
    for _ in range(3000):
        text = "".join(rng.choices(["a", "9", "+", "://", " ", "é", "'", "b" * 40, "7" * 33], k=12))
        assert list(_addresses(text)) == [m.span() for m in plain.finditer(text)], text
