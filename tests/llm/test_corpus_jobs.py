"""The corpus jobs over small stored tables with odd rows, against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest

from encore.llm import jobs

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# All credentials are made up for the test.
TEXTS = [
    None, "", " \n", "MIT License, mit\tlicense and the GNU General Public License", "cc by cc by apache", "Apache\nLicense é cc-by",
    "é PassWord: 'abcdefgh' token=short api_key = \"0123456789abcdef0123456789abcdef\"", "AKIAMADEUPMADEUP1 AKIASHORT paſſword=abcdefghi",
    "x" * 300_000, "token=" * 2000 + "abcdefghij", "a plain text of some words " * 400, "a plain text of some words " * 400, "f" * 31 + " " + "f" * 33 + "g",
]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "clash", i) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], None, None), (None, TEXTS[4], None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, label string, `row` int").write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(3, 1), (4, 0), (5, 1), (10, None), (99, 0)], "doc_id long, quality int").write.parquet(f"{base}/labels.parquet")
    urls = ["http://Example.COM/en/x", "https://www.example.com/en/", "http://www.example.com/e", "http://a.net/es/?q", "http://net/fr", "x://b.org#/en/", "nothing", "", None, "http://a.net/es/?q"]
    spark.createDataFrame([(i, u, None, "clash") for i, u in enumerate(urls)], "page_id long, url string, html string, host string").write.parquet(f"{base}/pages.parquet")
    return base


def documents(spark, warehouse):
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{warehouse}/documents.parquet").collect()]


def same(got, want):
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_license_phrases(spark, warehouse):
    want = []
    for doc, text in documents(spark, warehouse):
        words = WORDS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        found = [(a, label) for p, label in PHRASES.items() for a in range(len(words)) if words[a : a + len(p.split())] == p.split()]
        starts = [a for a, _ in found]
        want.append((doc, len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({k for _, k in found}))))
    same(jobs.document_licenses(spark, warehouse).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels").collect(), want)


def test_plain_secrets(spark, warehouse):
    want = []
    for doc, text in documents(spark, warehouse):
        kinds = [m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 8], *([m.span() for m in re.finditer(p, text) if len(m[0]) >= n] for p, n in (("AKIA[A-Z0-9]+", 16), ("[0-9a-f]+", 32)))
        spans = sorted((a, k, b) for k, found in enumerate(kinds) for a, b in found)
        digest = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in spans)
        want.append((doc, *map(len, kinds), hashlib.sha256(digest.encode()).hexdigest()))
    same(jobs.document_secrets(spark, warehouse).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256").collect(), want)


def test_packed_pieces_hold_every_token_once(spark, warehouse):
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = sorted((doc if doc is not None else -1, [*tokenizer.encode(text, add_special_tokens=False).ids, 0]) for doc, text in documents(spark, warehouse))
    pieces = jobs.packed_documents(spark, warehouse).toPandas().fillna({"doc_id": -1})
    ids = dict(want)
    for p in pieces.itertuples():
        assert p.ids_crc32 == zlib.crc32(np.array(ids[p.doc_id][p.start : p.start + p.length], "<u4").tobytes())
    assert pieces.length.sum() == sum(len(i) for _, i in want) and pieces.length.max() <= 2048
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all() and sequence.length.sum() <= 2048


def test_url_rules(spark, warehouse):
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in jobs.url_verdicts(spark, warehouse).collect()}
    assert got[0] == ("example.com", "/en/x", "example.com/en/", "block") and got[1] == ("www.example.com", "/en/", "www.example.com/en/", "allow")
    assert got[2] == ("www.example.com", "/e", "com/", "allow") and got[3] == got[9] == ("a.net", "/es/", "net/es/", "block")
    assert got[4][:3] == ("net", "/fr", None) and got[5][:3] == ("b.org", "", None)
    assert {got[i] for i in (6, 7, 8)} == {("", "", None, "allow")}


def test_every_document_gets_a_quality_score(spark, warehouse):
    rows = jobs.document_quality(spark, warehouse).collect()
    assert len(rows) == len(TEXTS) + 2 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert len({r.score for r in rows if r.doc_id in (10, 11)}) == 1
