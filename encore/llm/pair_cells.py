"""Comparing the members of groups of any size in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_KEYS = ("group", "cell_a", "cell_b")


def spread_to_cells(members: DataFrame, blocks: Column, member: str) -> DataFrame:
    """Deal each group's members out so that any two meet in some cell, and no cell is large.

    `members` has a long column `group`. A group cut into `blocks` blocks has a cell for each two
    of them and one for each block alone. Most groups are one cell; only a group that outgrows a
    task is repeated, once per block. Adds `block`, `cell_a` and `cell_b`, and sorts by cell.
    """
    block = F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")
    dealt = members.withColumn("blocks", blocks.cast("int")).withColumn("block", block)
    dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"cell_a": F.least("block", "with"), "cell_b": F.greatest("block", "with")}).drop("with", "blocks")
    return dealt.repartition(*CELL_KEYS).sortWithinPartitions(*CELL_KEYS)


def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Each cell's rows as one table, from batches in cell order."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(batch.schema.get_field_index(k)).to_numpy(zero_copy_only=False) for k in CELL_KEYS])
        if held and (keys[:, 0] != last).any():
            yield pa.Table.from_batches(held)
            held = []
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield pa.Table.from_batches([*held, batch.slice(a, b - a)])
            held = []
        held.append(batch.slice(cuts[-1]))
        last = keys[:, -1]
    if held:
        yield pa.Table.from_batches(held)


class Forest:
    """Which rows of a cell are already connected, and the links that connected them."""

    def __init__(self, blocks: np.ndarray, same_block: bool):
        self.root = np.arange(len(blocks))
        self.blocks, self.same_block = blocks, same_block
        self.links: list[tuple[int, int]] = []

    def open_partners(self, i: int) -> np.ndarray:
        """Later rows that row i should be compared with here."""
        open_ = self.root[i + 1 :] != self.root[i]
        if not self.same_block:
            open_ &= self.blocks[i + 1 :] != self.blocks[i]
        return np.flatnonzero(open_) + i + 1

    def link(self, i: int, partners: np.ndarray) -> None:
        """Connect row i with `partners`, keeping one link for each part that joins."""
        parts, at = np.unique(self.root[partners], return_index=True)
        self.links += [(i, int(j)) for j in partners[at]]
        self.root[self.root == parts[0] if len(parts) == 1 else np.isin(self.root, parts)] = self.root[i]
