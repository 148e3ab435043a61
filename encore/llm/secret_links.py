"""Credentials in documents: plain patterns, and weaker parts that only count together.

A long random string, an account name or a service address says little alone. Next to each other they are
a usable login. So such weak parts are reported only if a complementary part stands within a
scope of a few lines: a secret next to an identifier or endpoint, or one of those next to a secret.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.staging import free_name, prepare_workers, stage

SCOPE = 300
SCHEME_CHARACTERS = 32
KINDS = ("assign", "access", "hex", "key", "login", "endpoint")
#: Identifiers and endpoints complement secrets.
ROLE = {"assign": "secret", "access": "name", "hex": "secret", "key": "secret", "login": "name", "endpoint": "name"}
PLAIN = KINDS[:3]

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"api_key", b"apikey")
_ACCESS = re.compile("AKIA[A-Z0-9]{12,}")
_HEX = re.compile("[0-9a-f]{32,}")
_LOGIN = re.compile(r"""(?:access_?key_?id|client_?id|account|user(?:name)?|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{4,}""", re.A | re.I)
_LOGIN_WORDS = (b"keyid", b"key_id", b"clientid", b"client_id", b"account", b"user", b"login")
_ADDRESS = re.compile(r"""://[^\s"'<>]+""", re.A)
_NOT_SCHEME, _LETTER = re.compile("[^A-Za-z0-9+.-]"), re.compile("[A-Za-z]")
_KEY = re.compile("(?<![A-Za-z0-9+/])(?=[A-Z0-9+/]*[a-z])(?=[a-z0-9+/]*[A-Z])(?=[A-Za-z+/]*[0-9])([A-Za-z0-9+/]{20,})={0,2}(?![A-Za-z0-9+/=])")
_PASSWORD = re.compile(r"[^:/]*://[^/?#:@]*:[^/?#@]+@")
_SAME_CLASS = re.compile("[a-z]+|[A-Z]+|[0-9]+")


def _looks_random(run: str) -> bool:
    """Whether letter case and digits alternate as in a random string, not as in a path or a name made of words.

    40 characters are the length of a common kind of secret key, and always count.
    """
    return len(run) == 40 or 5 * len(_SAME_CLASS.findall(run)) >= 2 * len(run)


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every address. Its scheme is looked for only before `://`, so long runs of letters cost nothing."""
    at = 0
    while m := _ADDRESS.search(text, at):
        end, reach = m.start(), SCHEME_CHARACTERS
        while end - reach > at and not _NOT_SCHEME.search(text, end - reach, end):
            reach *= 2
        before = text[max(at, end - reach) : end]
        breaks = [x.end() for x in _NOT_SCHEME.finditer(before)]
        scheme = _LETTER.search(before, breaks[-1] if breaks else 0)
        if scheme:
            yield end - len(before) + scheme.start(), m.end()
        at = m.end() if scheme else end + 3


def find_parts(text: str) -> list[tuple[int, int, int]]:
    """Start, index in `KINDS` and end of every plain span and weak part, in code points, by start and kind."""
    low = text.encode("utf-8", "surrogatepass").lower()
    found = []
    if any(w in low for w in _ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    names = [(m.start(), 4, m.end()) for m in _LOGIN.finditer(text)] if any(w in low for w in _LOGIN_WORDS) else []
    names += [(a, 5, b) for a, b in _addresses(text)] if "://" in text else []
    # Without an identifier or endpoint in the whole text, no weak secret can have a partner.
    keys = [(m.start(), 3, m.end()) for m in _KEY.finditer(text) if _looks_random(m[1])] if names or any(k == 1 for _, k, _ in found) else []
    plain = sorted(found)
    ends = np.maximum.accumulate([e for *_, e in plain]) if plain else np.zeros(0, int)
    starts = [s for s, *_ in plain]
    for part in keys + names:
        before = int(np.searchsorted(starts, part[2], "left"))
        if not before or ends[before - 1] <= part[0]:
            found.append(part)
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [find_parts(v.as_py() or "") for v in batch.column(1)]
        ends = np.concatenate([[0], np.cumsum([len(x) for x in rows])]).astype(np.int32)
        flat = np.array([p for x in rows for p in x], np.int64).reshape(-1, 3)
        parts = pa.StructArray.from_arrays([pa.array(flat[:, 0]), pa.array(flat[:, 1].astype(np.int32)), pa.array(flat[:, 2])], ["start", "kind", "end"])
        yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(ends, parts)], ["doc_id", "parts"])


def _name(kind: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, KINDS)), kind + 1)


def secret_spans(docs: DataFrame, id: str = "doc_id", text: str = "text", scope: int = SCOPE) -> DataFrame:
    """Find credentials in whole texts.

    Returns a row per input row: `doc_id` and `spans`, an array of `start, kind, end` in code points, the end
    exclusive, by start and then kind: 0 `assign` (a named value), 1 `access` (an access key id), 2 `hex` (32 or more
    hexadecimal digits), and, if a complementary part starts within `scope` characters, 3 `key`, 4 `login`, 5 `endpoint`.
    Weak parts that overlap a plain span are left out. Null and empty texts have no spans. Repeated rows are scanned
    each; other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    scanned = texts.mapInArrow(_scan, "doc_id long, parts array<struct<start: long, kind: int, end: long>>")
    scanned = stage(scanned.withColumn("row", F.monotonically_increasing_id()), "secret-parts")

    weak_kind = F.lit(len(PLAIN))
    some_weak = scanned.filter(F.exists("parts", lambda p: p["kind"] >= weak_kind)).select("row", F.inline("parts"))
    roles = F.element_at(F.array(*[F.lit(ROLE[k]) for k in KINDS]), F.col("kind") + 1)
    parts = some_weak.withColumns({"role": roles, "cell": F.floor(F.col("start") / scope)})
    # Of each role and cell, only the first and last start matter to the parts around.
    near = parts.groupBy("row", "role", "cell").agg(F.min("start").alias("first"), F.max("start").alias("last"))
    weak = parts.filter(F.col("kind") >= weak_kind).withColumn("cell", F.explode(F.array(*[F.col("cell") + d for d in (-1, 0, 1)])))
    close = (F.abs(F.col("start") - F.col("first")) <= scope) | (F.abs(F.col("start") - F.col("last")) <= scope)
    linked = weak.join(near.withColumnRenamed("role", "other"), ["row", "cell"]).filter((F.col("role") != F.col("other")) & close)
    linked = linked.groupBy("row").agg(F.collect_set(F.struct("start", "kind", "end")).alias("linked"))

    plain = F.filter("parts", lambda p: p["kind"] < weak_kind)
    out = scanned.join(linked, "row", "left")
    return out.select("doc_id", F.when(F.col("linked").isNull(), plain).otherwise(F.array_sort(F.concat(plain, "linked"))).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", _name(s["kind"]), s["start"], s["end"])), ",")


def _blacken(texts: pd.Series, starts: pd.Series, kinds: pd.Series, ends: pd.Series) -> pd.Series:
    out = []
    for text, *spans in zip(texts, starts, kinds, ends, strict=True):
        kept, at = [], 0
        for start, kind, end in zip(*spans, strict=True):
            if KINDS[kind] == "login" or (KINDS[kind] == "endpoint" and not _PASSWORD.match(text, start, end)):
                continue
            if start >= at:
                kept += [text[at:start], f"[{KINDS[kind]}]"]
            at = max(at, end)
        out.append("".join([*kept, text[at:]]))
    return pd.Series(out)


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with every found secret and access id replaced by its kind in brackets.

    Account names and addresses stay, as they say little once the secret beside them is gone; an address that
    holds a password goes. Of overlapping spans the first names the gap. Rows without secrets stay as they are. Ids play
    no part: each row is redacted by its own text.
    """
    blacken = F.pandas_udf(_blacken, "string")
    row, spans_name = free_name(docs, "_row"), free_name(docs, "_spans")
    numbered = stage(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-texts")
    found = secret_spans(numbered, row, text).filter(F.size("spans") > 0)
    found = stage(found.select(F.col("doc_id").alias(row), F.col("spans").alias(spans_name)), "secrets")
    both = numbered.join(found, row, "left")
    spans = [F.coalesce(F.col(f"{spans_name}.{c}"), F.array().cast(f"array<{t}>")) for c, t in (("start", "long"), ("kind", "int"), ("end", "long"))]
    clean = F.when(F.col(spans_name).isNull(), F.col(text)).otherwise(blacken(F.coalesce(F.col(text), F.lit("")), *spans))
    return both.select(*[clean.alias(c) if c == text else both[c] for c in docs.columns])
