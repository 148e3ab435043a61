"""Corpus operators against plain Python on small rows, odd ones included. All texts and credentials are made up."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from encore.llm.contamination import contaminated_words
from encore.llm import embedding_links
from encore.llm.embedding_links import linked_embeddings, pivot_cells
from encore.llm.language_id import fit_language_model, score_texts
from encore.llm.license_spans import NOTICES, license_spans
from encore.llm.near_duplicates import least_matches, near_duplicates
from encore.llm.pattern_packing import pack_by_patterns, plan_packing
from encore.llm.quality_trees import fit_trees
from encore.llm.secret_links import find_parts, redact_secrets, secret_spans
from encore.llm.sequence_blocks import best_fit_decreasing, pack_token_blocks
from encore.llm.url_trust import Rule, judge_urls

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXT = "doc_id long, text string, size string, row string"
BASE = " ".join(f"w{i}" for i in range(60))
NEAR = BASE.replace("w30", "x30").upper()


@pytest.fixture(scope="module")
def docs(spark):
    texts = [BASE, NEAR, BASE, "", None, " \n ", "one two", "One TWO", "é" * 40, "z " * 3000, " ".join(f"v{i}" for i in range(60))]
    rows = [(i, t, "s", "r") for i, t in enumerate(texts)] + [(0, BASE, "s", "r"), (None, BASE, None, None)]
    return spark.createDataFrame(rows, TEXT)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_near_copies_form_groups_and_empty_texts_do_not(docs):
    rows = near_duplicates(docs).collect()
    found = {r.doc_id: (r.component_id, r.kept) for r in rows}
    assert len(rows) == 13
    assert [found[i][0] for i in range(11)] == [0, 0, 0, 3, 4, 5, 6, 6, 8, 9, 10]
    assert found[None] == (None, True)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_pruning_keeps_pairs_at_the_threshold():
    rng = np.random.default_rng(1)
    need = least_matches()
    draws = (rng.random((20_000, max(need))) < 0.75).cumsum(1)
    assert np.mean([(draws[:, n - 1] < m).mean() for n, m in need.items()]) < 1e-3


def test_language_is_learned_from_labelled_text_only(spark):
    rows = [(i, random.Random(i).choice(["the cat and the dog ", "der hund und die katze "]) * 3) for i in range(80)]
    rows = [(i, t, "en" if t[0] == "t" else "de") for i, t in rows] + [(90, None, "en"), (91, "x", None)]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    languages, score = score_texts(model, ["the dog", "die katze " * 60_000, None, "", "12 !"])
    assert languages == ["en", "de", "und", "und", "und"] and score[0] > 0.5 and list(score[2:]) == [0, 0, 0]


def test_benchmark_words_match_a_plain_search(spark, docs):
    items = [(1, " ".join(f"W{i}" for i in range(20, 35))), (2, "one two"), (3, ""), (4, None), (None, BASE), (5, " ".join(f"w{i}" for i in range(22, 40)))]
    windows = {}
    for item, text in items:
        words = WORDS.findall((text or "").lower())
        for a in range(max(1, len(words) - 9) if words and item else 0):
            windows.setdefault(tuple(words[a : a + 10]), set()).add(str(item))
    want = []
    for doc, text, *_ in docs.collect():
        words, hit, names = WORDS.findall((text or "").lower()), set(), set()
        for window, owners in windows.items():
            for a in range(len(words) - len(window) + 1):
                if tuple(words[a : a + len(window)]) == window:
                    hit |= set(range(a, a + len(window)))
                    names |= owners
        want.append((doc, len(words), len(hit), sorted(names)))
    got = contaminated_words(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in got.collect())


def test_license_phrases_are_found_at_every_place(spark):
    texts = ["Under the MIT License. mit-license; Apache  License", "GNU General Public", None, "cc by cc by"]
    rows, spans = license_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = rows.join(spans, "row").filter("phrase").select("doc_id", "label", "first_word").collect()
    assert sorted(map(tuple, found)) == [(0, "apache", 6), (0, "mit", 2), (0, "mit", 4), (3, "cc-by", 0), (3, "cc-by", 2)]


def test_notices_with_added_repeated_or_missing_words_are_found_once(spark):
    mit = NOTICES["mit-text"].split()
    half = len(mit) // 2
    texts = {
        0: mit,
        1: mit[:half] + mit[half - 5 : half] + mit[half:],
        2: mit[:half] + mit[:5] + mit[half:],
        3: ["x"] * 30 + mit[:20] + ["so", "it", "is"] + mit[20:40] + ["and", "on"] + mit[40:],
        4: mit[:half] + mit[half + 7 :],
        5: mit + mit,
        6: mit[: half - 10],
        7: sorted(mit),
        8: NOTICES["cc-notice"].split() * 3,
        9: ["word"] * 50_000 + mit,
        10: [],
    }
    rows = [(i, " ".join(words), "clash") for i, words in texts.items()] + [(0, " ".join(mit), None), (11, None, None)]
    rows, spans = license_spans(spark.createDataFrame(rows, "doc_id long, text string, label string"))
    assert rows.count() == 13
    found = Counter((r.doc_id, r.label) for r in rows.join(spans, "row").filter("NOT phrase").collect())
    assert found == {(0, "mit-text"): 2, (5, "mit-text"): 2, (8, "cc-notice"): 3} | {(i, "mit-text"): 1 for i in (1, 2, 3, 4, 9)}
    rows, spans = license_spans(spark.createDataFrame([], "doc_id long, text string"))
    assert rows.isEmpty() and spans.isEmpty()


def test_weak_parts_count_only_together(spark):
    key = "aB3" + "dE5fG7hJ9k" * 3 + "Lm1nP2q"
    texts = [f"{key}", f"https://db.example/x {key}", f"https://db.example/x {'- ' * 400}{key}", 'é token = "abcdefgh1"', None]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    kinds = {r.doc_id: [s["kind"] for s in r.spans] for r in secret_spans(docs).collect()}
    assert kinds == {0: [], 1: [5, 3], 2: [], 3: [0], 4: []}
    clean = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert clean == {0: texts[0], 1: "https://db.example/x [key]", 2: texts[2], 3: 'é [assign]"', 4: None}
    assert find_parts("token=secret:abcdefgh123") == []


def test_keys_of_any_length_count_beside_an_access_id(spark):
    # All ids and keys are made up for the test.
    keys = ["aB3" + "dE5fG7hJ9k" * 3 + "Lm1nP2q", "q7RtY2uI9oP4aS6dF8gH1jKl", "Zx8Cv6Bn4Mq2" * 7 + "Ab=="]
    texts = [f"AWS_ACCESS_KEY_ID=AKIA{'MADEUP' * 2}\nAWS_SECRET_ACCESS_KEY={k}\n" for k in keys]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.text for r in redact_secrets(docs).collect()} == {"AWS_ACCESS_KEY_ID=[access]\nAWS_SECRET_ACCESS_KEY=[key]\n"}
    assert [k for _, k, _ in find_parts("https://docs.example/Articles/2024/LongTitle getHttp2ConnectionFactoryBean")] == [5]


def test_texts_without_an_id_are_redacted(spark):
    # The tokens are made up for the test.
    docs = spark.createDataFrame([(None, "token=abcdefgh1"), (1, "x token=abcdefgh2"), (1, "token=abcdefgh3 y")], "doc_id long, text string")
    assert sorted(r.text for r in redact_secrets(docs).collect()) == ["[assign]", "[assign] y", "x [assign]"]


def test_tokens_survive_both_packings(docs, tokenizer):
    import tokenizers

    reference = tokenizers.Tokenizer.from_file(tokenizer)
    want = sorted(len(reference.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, *_ in docs.collect())
    pieces = pack_by_patterns(docs, tokenizer, capacity=64).toPandas()
    assert sorted(pieces.groupby(["sequence_id"]).length.sum())[-1] <= 64 and pieces.length.sum() == sum(want)
    ends = pieces.sort_values(["sequence_id", "offset"])
    assert (ends.offset == (ends.groupby("sequence_id").length.cumsum() - ends.length)).all()
    blocks = pack_token_blocks(docs, tokenizer, capacity=64).collect()
    assert sum(r.n_tokens for r in blocks) == sum(want)
    assert pack_by_patterns(docs.limit(0), tokenizer).count() == pack_token_blocks(docs.limit(0), tokenizer).count() == 0


def test_packing_is_close_to_the_bound():
    lengths = np.random.default_rng(2).integers(1, 513, 3000)
    bins = best_fit_decreasing(lengths, 512)
    assert sorted(p for b in bins for p in b) == list(range(3000)) and max(lengths[b].sum() for b in bins) <= 512
    plan = plan_packing(np.bincount(lengths, minlength=513))
    bound = -(-lengths.sum() // 512)
    assert len(bins) <= 1.02 * bound and plan.n_sequences <= len(bins)


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    x = np.repeat(rng.normal(size=(30, 16)), 5, axis=0) + rng.normal(size=(150, 16)) * 0.08
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)] + [(150, None, 0), (151, [0.0] * 16, 0), (152, [float("nan")] * 16, 0), (153, x[0].tolist(), None), (154, x[0].tolist(), 0)]
    y = np.array([r[1] for r in rows[:150]] + [x[0]])
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    label = np.array([*(i % 2 for i in range(150)), 0])
    want = ((y @ y.T >= 0.98) & (label[:, None] == label)).sum(1) - 1
    got = {r.vec_id: r for r in linked_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert [got[i].n_links for i in [*range(150), 154]] == want.tolist()
    assert all(got[i].kept and not got[i].n_links for i in (150, 151, 152, 153))


def test_links_between_two_dense_groups_are_found(spark):
    rng = np.random.default_rng(5)
    axes = np.eye(64)
    centres = np.repeat([axes[0], 0.985 * axes[0] + np.sqrt(1 - 0.985**2) * axes[1]], 40, axis=0)
    x = np.concatenate([centres + rng.normal(size=(80, 64)) * 1e-4, rng.normal(size=(1900, 64))])
    got = linked_embeddings(spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")).collect()
    assert {(r.n_links, r.component_id) for r in got if r.vec_id < 80} == {(79, 0)}


def test_linked_vectors_meet_in_one_pivot_cell():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(4000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    side = rng.normal(size=x.shape)
    side -= (side * x).sum(1, keepdims=True) * x
    y = 0.9801 * x + np.sqrt(1 - 0.9801**2) * side / np.linalg.norm(side, axis=1, keepdims=True)
    (home_x, visits_x), (home_y, visits_y) = (pivot_cells(v, x[:300]) for v in (x, y))
    rows = np.arange(len(x))
    assert (home_x != home_y).any()
    assert ((home_x == home_y).astype(int) + visits_x[rows, home_y] + visits_y[rows, home_x] == 1).all()


def test_labels_with_many_pivots_and_blocks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "PIVOT_VECTORS", 20)
    monkeypatch.setattr(embedding_links, "BLOCK_VECTORS", 16)
    rng = np.random.default_rng(7)
    x = np.repeat(rng.normal(size=(200, 32)), 4, axis=0) + rng.normal(size=(800, 32)) * 0.14
    y = x / np.linalg.norm(x, axis=1, keepdims=True)
    got = linked_embeddings(spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")).collect()
    want = (y @ y.T >= 0.98).sum(1) - 1
    assert 0 < want.sum() and {r.vec_id: r.n_links for r in got} == dict(enumerate(want.tolist()))


def test_trees_learn_and_survive_one_class():
    x = np.random.default_rng(4).random((2000, 3))
    label = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    assert ((fit_trees(x[:1500], label[:1500]).score(x[1500:]) > 0.5) == label[1500:]).mean() > 0.95
    assert fit_trees(x, np.ones(2000)).score(x).min() > 0.9 and fit_trees(x[:0], label[:0]).score(x[:2]).tolist() == [0.5, 0.5]


def test_rules_come_before_trust(spark):
    rules = [Rule("block", "bad.example", "/"), Rule("allow", "ok.bad.example", "/x"), Rule("allow", "good.example", "/")]
    link = '<a href="https://bad.example/">'
    pages = [(1, "http://BAD.example/", ""), (2, "http://ok.bad.example/x?y", ""), (3, "http://farm.test/a#b", link), (4, None, None), (5, "http://other.test", "")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert got[1] == ("bad.example", "/", "bad.example/", "block") and got[2][2:] == ("ok.bad.example/x", "allow")
    assert got[3] == ("farm.test", "/a", None, "block") and got[4] == ("", "", None, "allow") and got[5] == ("other.test", "", None, "allow")
