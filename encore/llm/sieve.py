"""A bit table of fixed size that tells which 64-bit keys may occur in a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 24


def build_sieve(keys: DataFrame, column: str, bits: int = BITS) -> np.ndarray:
    """Mark the top `bits` bits of every key in a long column whose bits are well spread.

    The table takes 2**bits / 8 bytes (2 MB by default) whatever the number of keys, so it may
    always be sent to the driver and to all executors. It never misses a key. The more keys there
    are, the more others it lets through; an exact join must follow, and only its cost depends on this.
    """
    slot = F.shiftrightunsigned(F.col(column), 64 - bits)
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    rows = keys.select(slot.alias("slot")).groupBy((F.col("slot") / 64).cast("int").alias("at")).agg(F.bit_or(bit).alias("bits")).toPandas()
    table = np.zeros(1 << (bits - 6), np.uint64)
    table[rows["at"].to_numpy(int)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def may_occur(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the uint64 keys may have been marked."""
    slot = keys >> np.uint64(64 - (len(table) * 64).bit_length() + 1)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
