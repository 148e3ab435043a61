"""Byte-level BPE ids of whole texts.

A tokenizer file in the `tokenizers` JSON format names its tokens and their order of merging. For a
byte-level BPE with GPT-2's split pattern that is all `tiktoken` needs, which gives the same ids
several times faster.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import SparkSession

#: Contractions, then letters, digits or other signs with the blank before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The text of a tokenizer file on the driver, to be broadcast; such files take a few MB."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _token_bytes() -> dict[str, int]:
    """Byte-level BPE writes printable Latin-1 bytes as themselves and the others, in order, from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=1)
def encoding(definition: str) -> tiktoken.Encoding:
    """Build the encoder; each Python worker does so once."""
    d = json.loads(definition)
    special = {t["content"]: t["id"] for t in d["added_tokens"]}
    if d["model"]["type"] != "BPE" or (d["pre_tokenizer"] or {}).get("type") != "ByteLevel" or d["pre_tokenizer"]["add_prefix_space"] or d["normalizer"]:
        raise ValueError("only byte-level BPE without a normaliser or prefix blank is supported")
    byte = _token_bytes()
    ranks = {bytes(byte[c] for c in token): i for token, i in d["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_ids(encoder: tiktoken.Encoding, text: str | None, end: int) -> np.ndarray:
    """The ids of a text, followed by `end`; null is an empty text. Special tokens in the text get their own ids."""
    ids = encoder.encode(text, allowed_special="all") if text else []
    ids.append(end)
    return np.array(ids, np.uint32)
