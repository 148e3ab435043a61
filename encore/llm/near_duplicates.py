"""Near-duplicate documents by MinHash bands, sequential Bayesian pruning and exact comparison.

Two documents are linked when their sets of five-word shingles have a Jaccard similarity of at least
0.75. Documents with equal sets are one class, compared once. Classes that share a band of their
MinHash signatures are candidates. Their signatures are compared 32 hashes at a time, and a pair is
dropped as soon as the chance that it still reaches the threshold falls below a chosen miss
probability. What survives is checked on the full shingle sets.

Groups of copies never turn into tables of pairs: pairs are formed inside tasks, those already
connected are skipped, and each task links its documents only to the first of those they are connected with.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.pair_cells import Forest, cells, spread_to_cells
from encore.llm.sieve import build_sieve, may_occur
from encore.llm.staging import prepare_workers, stage
from encore.llm.words import NOT_BLANK, Words, mix, shingle_sets, split_words, text_slices

SHINGLE_WORDS = 5
PERCENT = 75
#: 32 bands of 4 hashes: a pair at the threshold shares none with a chance of 5e-6.
BANDS, BAND_ROWS = 32, 4
HASHES = BANDS * BAND_ROWS
BATCH = 32
MISS_PROBABILITY = 1e-4
#: Members and shingles of one group that a task compares with as many others.
CELL_MEMBERS, CELL_SHINGLES = 4096, 2_000_000

_SEEDS = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64)).astype(np.uint32)
_FLIP, _TIMES = _SEEDS[:HASHES], _SEEDS[HASHES:] | np.uint32(1)


def minhashes(sets: Words) -> np.ndarray:
    """One row of 32-bit minima for each text; of a text without shingles, all ones."""
    x = (sets.hashes >> np.uint64(32)).astype(np.uint32)
    full = sets.counts > 0
    out = np.full((len(full), HASHES), 0xFFFFFFFF, np.uint32)
    if len(x):
        starts = sets.first[:-1][full]
        for j in range(HASHES):
            out[full, j] = np.minimum.reduceat((x ^ _FLIP[j]) * _TIMES[j], starts)
    return out


def set_ids(sets: Words) -> np.ndarray:
    """A 64-bit hash of each whole set: equal sets have equal ids."""
    sums = np.zeros(len(sets.hashes) + 1, np.uint64)
    np.cumsum(mix(sets.hashes), out=sums[1:])
    return mix(np.diff(sums[sets.first]) + sets.counts.astype(np.uint64)).view(np.int64)


def least_matches(percent: int = PERCENT, miss: float = MISS_PROBABILITY) -> dict[int, int]:
    """After n compared signature bytes, the fewest matches that keep a pair.

    With a uniform prior, the chance that a pair with m of n matches reaches the threshold t equals
    that of at most m successes in n + 1 draws of probability t. Bytes of different minima agree
    once in 256.
    """
    t = percent / 100 + (1 - percent / 100) / 256
    need = {}
    for n in range(BATCH, HASHES + 1, BATCH):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        need[n] = m
    return need


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, data, bounds in text_slices(batch.column(1)):
            sets = shingle_sets(split_words(data, bounds, NOT_BLANK), SHINGLE_WORDS)
            hashes = minhashes(sets)
            bands = np.tile(np.arange(BANDS, dtype=np.uint64), (b - a, 1))
            for r in range(BAND_ROWS):
                bands = mix(bands + hashes[:, r::BAND_ROWS])
            low = np.ascontiguousarray(hashes.astype(np.uint8))
            yield pa.record_batch(
                [
                    batch.column(0).slice(a, b - a),
                    pa.array(sets.counts.astype(np.int64)),
                    pa.array(set_ids(sets)),
                    pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel().view(np.int64)),
                    _binary(np.arange(0, low.size + 1, HASHES), low),
                ],
                ["doc_id", "n_shingles", "set_id", "bands", "signature"],
            )


def _binary(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values)])


def _bytes_of(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column as one array of `kind`, and where each begins."""
    column = column.cast(pa.large_binary()).combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    return data.view(kind), (ends - ends[0]) // np.dtype(kind).itemsize


def _links(ids: np.ndarray, forest: Forest) -> pa.RecordBatch:
    """One link for each connected row, to the smallest id of its part.

    Bands that hold much the same group then name the same links, which merge, so that a group of n documents
    leaves little more than n links.
    """
    _, part = np.unique(forest.root, return_inverse=True)
    least = np.full(part.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, part, ids)
    joined = np.flatnonzero(least[part] != ids)
    return pa.record_batch([pa.array(ids[joined]), pa.array(least[part][joined])], ["a", "b"])


def _plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    need = least_matches()
    for cell in cells(batches):
        ids, blocks = cell["id"].to_numpy(), cell["block"].to_numpy()
        signatures = _bytes_of(cell["signature"], np.uint8)[0].reshape(-1, HASHES)
        forest = Forest(blocks, cell["cell_a"][0] == cell["cell_b"][0])
        for i in range(len(ids) - 1):
            partners = forest.open_partners(i)
            matches = np.zeros(len(partners), int)
            for n, least in need.items():
                matches += (signatures[partners, n - BATCH : n] == signatures[i, n - BATCH : n]).sum(1)
                partners, matches = partners[matches >= least], matches[matches >= least]
                if not len(partners):
                    break
            if len(partners):
                forest.link(i, partners)
        if forest.links:
            yield _links(ids, forest)


def _shingles_of(wanted: Broadcast[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The shingle sets of texts whose key may be in the sieve `wanted`.

    Sieve and sets are one step, since each Python step of a task holds a worker of its own, and its memory.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy().view(np.uint64)
            for _, _, data, bounds in text_slices(batch.column(1).filter(pa.array(may_occur(wanted.value, keys)))):
                sets = shingle_sets(split_words(data, bounds, NOT_BLANK), SHINGLE_WORDS)
                yield pa.record_batch(
                    [pa.array(set_ids(sets)), pa.array(sets.counts.astype(np.int64)), _binary(sets.first * 8, sets.hashes)],
                    ["id", "n_shingles", "shingles"],
                )

    return scan


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for cell in cells(batches):
        ids, blocks = cell["id"].to_numpy(), cell["block"].to_numpy()
        shingles, first = _bytes_of(cell["shingles"], np.uint64)
        size = np.diff(first)
        distinct, dense = np.unique(shingles, return_inverse=True)
        forest = Forest(blocks, cell["cell_a"][0] == cell["cell_b"][0])
        own = np.zeros(len(distinct), np.int32)
        for i in range(len(ids) - 1):
            partners = forest.open_partners(i)
            if not len(partners):
                continue
            own[dense[first[i] : first[i + 1]]] = 1
            from_ = partners[0]
            shared = np.add.reduceat(own[dense[first[from_] :]], first[from_:-1] - first[from_])[partners - from_]
            own[dense[first[i] : first[i + 1]]] = 0
            partners = partners[100 * shared >= PERCENT * (size[i] + size[partners] - shared)]
            if len(partners):
                forest.link(i, partners)
        if forest.links:
            yield _links(ids, forest)


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents that are linked, directly or through others, by shingle similarity.

    Words are runs of non-blank characters, A-Z read as a-z. A text of fewer than five words is one
    shingle; a text without words (null, empty or blank) links with nothing. Returns one row per input row:
    `doc_id`, `n_shingles` (distinct), `component_id` (the smallest id it can reach, its own
    included) and `kept` (it is that document). A row without an id links with nothing and is kept.
    Rows that repeat an id are each judged by their own text. Other columns are ignored.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    schema = "doc_id long, n_shingles long, set_id long, bands array<long>, signature binary"
    prints = stage(texts.mapInArrow(_fingerprints, schema), "fingerprints")

    usable = prints.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stage(usable.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "classes")
    members = usable.join(classes, ["set_id", "doc_id"], "left_semi").dropDuplicates(["set_id"])
    members = stage(members.select(F.col("set_id").alias("id"), "bands", "signature"), "members")

    in_band = members.select("id", F.explode("bands").alias("group"))
    who = F.bit_xor(F.xxhash64("id"))
    bands = in_band.groupBy("group").agg(F.count("*").alias("n"), F.min("id").alias("least"), who.alias("who")).filter("n > 1")
    # Bands with the same members need one comparison.
    bands = bands.groupBy("n", "least", "who").agg(F.min("group").alias("group"))
    candidates = in_band.join(bands.select("group", "n"), "group").join(members.select("id", "signature"), "id")
    plausible = spread_to_cells(candidates, F.ceil(F.col("n") / CELL_MEMBERS), "id").mapInArrow(_plausible, "a long, b long")
    groups = connected_components(stage(plausible, "plausible")).withColumnRenamed("component", "group")

    wanted = classes.join(groups, classes.set_id == groups.id, "left_semi").select(F.xxhash64("doc_id").alias("key"))
    sieve = spark.sparkContext.broadcast(build_sieve(wanted, "key"))
    keyed = texts.filter("doc_id IS NOT NULL").select(F.xxhash64("doc_id").alias("key"), "text")
    sets = keyed.mapInArrow(_shingles_of(sieve), "id long, n_shingles long, shingles binary")
    sets = stage(sets.join(groups, "id").dropDuplicates(["id"]), "sets")
    sizes = sets.groupBy("group").agg(F.sum("n_shingles").alias("total"))
    cells_of = spread_to_cells(sets.join(sizes, "group"), F.ceil(F.col("total") / CELL_SHINGLES), "id")
    linked = connected_components(stage(cells_of.mapInArrow(_verified, "a long, b long"), "verified"))

    parts = classes.join(linked, classes.set_id == linked.id, "left").withColumn("part", F.coalesce("component", "set_id"))
    least = parts.groupBy("part").agg(F.min("doc_id").alias("component_id"))
    reached = parts.select("set_id", "part").join(least, "part").select("set_id", "component_id")
    out = prints.select("doc_id", "n_shingles", "set_id").join(reached, "set_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.least("component_id", "doc_id")).otherwise(F.col("doc_id"))
    out = out.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
