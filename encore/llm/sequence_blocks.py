"""Token sequences for training, packed by best-fit decreasing and written as binary matrices.

Each task tokenises its texts and packs them in blocks of a few thousand pieces, so nothing is
shuffled, and memory depends on the block, not on the input. A block that large leaves next to no room
unused. The finished rows hold little-endian binary values that a trainer can map straight into arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.staging import prepare_workers
from encore.llm.tokens import encoding, read_tokenizer, token_ids

SEQUENCE_TOKENS = 2048
#: Tokens packed at once: about 2,000 sequences, 16 MB of ids with their positions.
BLOCK_TOKENS = 1 << 22
MATRIX_ROWS = 128

SCHEMA = (
    "block long, matrix int, n_sequences int, n_tokens long, ids binary, positions binary, "
    "cu_seqlens array<array<int>>, doc_ids array<array<bigint>>, starts array<array<bigint>>"
)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Put each piece, longest first, into the fullest bin that still has room for it.

    A segment tree over the possible amounts of free room, 1 to `capacity`, tells whether some bin has
    that much left; the tightest fit is the first such amount at or above the length. Ties go to the
    piece that comes first and the bin opened last.
    """
    leaves = 1 << capacity.bit_length()
    tree = [0] * (2 * leaves)
    open_bins: list[list[int]] = [[] for _ in range(leaves)]
    bins: list[list[int]] = []

    def change(room: int, by: int) -> None:
        room += leaves
        while room:
            tree[room] += by
            room >>= 1

    def tightest(length: int) -> int:
        """The least room of at least `length` that a bin has, or 0."""
        at = length + leaves
        if tree[at]:
            return length
        while at > 1:
            if at % 2 == 0 and tree[at + 1]:
                at += 1
                while at < leaves:
                    at = 2 * at if tree[2 * at] else 2 * at + 1
                return at - leaves
            at >>= 1
        return 0

    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        room = tightest(length)
        if room:
            at = open_bins[room].pop()
            change(room, -1)
        else:
            room, at = capacity, len(bins)
            bins.append([])
        bins[at].append(piece)
        if room > length:
            open_bins[room - length].append(at)
            change(room - length, 1)
    return bins


def _write_block(block: int, pieces: list[tuple[int | None, int, np.ndarray]], capacity: int, end: int, kind: str) -> Iterator[dict]:
    """One row per matrix of packed sequences."""
    bins = best_fit_decreasing(np.array([len(ids) for *_, ids in pieces]), capacity)
    for k, a in enumerate(range(0, len(bins), MATRIX_ROWS)):
        rows = bins[a : a + MATRIX_ROWS]
        ids, positions = np.full((len(rows), capacity), end, kind), np.zeros((len(rows), capacity), "<u4")
        ends = []
        for r, members in enumerate(rows):
            at = [0]
            for p in members:
                n = len(pieces[p][2])
                ids[r, at[-1] : at[-1] + n] = pieces[p][2]
                positions[r, at[-1] : at[-1] + n] = np.arange(n)
                at.append(at[-1] + n)
            ends.append(at)
        yield {
            "block": block, "matrix": k, "n_sequences": len(rows), "n_tokens": sum(x[-1] for x in ends), "ids": ids.tobytes(), "positions": positions.tobytes(),
            "cu_seqlens": ends, "doc_ids": [[pieces[p][0] for p in m] for m in rows], "starts": [[pieces[p][1] for p in m] for m in rows],
        }


def pack_token_blocks(
    docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", capacity: int = SEQUENCE_TOKENS, end: int = 0, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Tokenise all texts and pack them into rows of `capacity` ids.

    `tokenizer` is the path of a byte-level BPE in JSON. Each document's ids are followed by `end`;
    one longer than a sequence is cut into pieces that together hold all its ids. Returns a row per matrix of
    up to 128 sequences:

    - `block, matrix`: which matrix it is; `n_sequences`; `n_tokens`, without the filling at row ends;
    - `ids`: little-endian matrix, n_sequences x capacity, filled up with `end`; uint16 if all ids of
      the tokenizer fit, else uint32;
    - `positions`: uint32 matrix of the same shape, counting from 0 anew for each piece;
    - `cu_seqlens`: per sequence, where its pieces start and the last one ends;
    - `doc_ids`, `starts`: per sequence, each piece's document and its place in that document's ids.

    Null and empty texts give the end id alone. Repeated rows are packed as often as they occur. An empty
    table gives no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(read_tokenizer(spark, tokenizer))
    schema = pa.schema(
        [
            ("block", pa.int64()), ("matrix", pa.int32()), ("n_sequences", pa.int32()), ("n_tokens", pa.int64()), ("ids", pa.binary()), ("positions", pa.binary()),
            ("cu_seqlens", pa.list_(pa.list_(pa.int32()))), ("doc_ids", pa.list_(pa.list_(pa.int64()))), ("starts", pa.list_(pa.list_(pa.int64()))),
        ]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = encoding(shared.value)
        kind = "<u2" if encoder.n_vocab <= 1 << 16 else "<u4"
        block, held, pieces = TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = token_ids(encoder, value.as_py(), end)
                for at in range(0, len(ids), capacity):
                    pieces.append((doc, at, ids[at : at + capacity]))
                    held += len(pieces[-1][2])
                    if held >= block_tokens:
                        for row in _write_block(block, pieces, capacity, end, kind):
                            yield pa.RecordBatch.from_pylist([row], schema)
                        block, held, pieces = block + 1, 0, []
        for row in _write_block(block, pieces, capacity, end, kind) if pieces else ():
            yield pa.RecordBatch.from_pylist([row], schema)

    return docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(pack, SCHEMA)
