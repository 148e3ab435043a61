"""Near-duplicate embeddings with equal labels, by search in flat, robustly pruned neighbour graphs.

Equal vectors are one class. Each vector of a label belongs to the cell of its nearest pivot, and also visits the later
cells that may hold a vector within the range, so that every pair to be linked meets in exactly one cell. A task builds
a neighbour graph over its cell, searches it from every vector, and confirms in double precision what it finds. To
measure recall, it also compares some vectors with the whole cell. Where the search missed one of their links, the
whole cell is compared in that way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.pair_cells import CELL_KEYS, Forest, cells
from encore.llm.staging import prepare_workers, stage
from encore.llm.vector_graph import VectorGraph

LEAST_COSINE = 0.98
#: Vectors around a pivot, on average; pivots in all; vectors of a cell that one task compares with as many others.
PIVOT_VECTORS, MAX_PIVOTS, BLOCK_VECTORS = 8192, 8192, 8192
#: Vectors searched for, or compared with their cell, at a time; as many of each cell are audited.
QUERIES = 256
AUDIT = ("n_audited", "n_reached")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    x = flat.reshape(len(values), -1)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def pivot_cells(x: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivot of each unit vector, and which later pivots it must visit to meet all vectors within the range.

    A vector whose nearest pivot is q lies on q's side of the plane between q and any pivot p. From p's side, only
    vectors within the range of that plane can be linked to it.
    """
    like = x @ pivots.T
    home = like.argmax(1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * pivots[home] @ pivots.T))
    reach = np.sqrt(1 - LEAST_COSINE**2) * apart + 1e-6
    return home, (like.max(1, keepdims=True) - like <= reach) & (np.arange(len(pivots)) > home[:, None])


def _deal(members: DataFrame) -> DataFrame:
    """Cut each group's own vectors and its visitors into blocks, and bring each two blocks together unless both are visitors."""
    sizes = members.groupBy("group").agg(*[F.ceil(F.count(F.when(c, 1)) / BLOCK_VECTORS).cast("int").alias(n) for c, n in ((F.col("own"), "homes"), (~F.col("own"), "visits"))])
    dealt = members.join(sizes.filter("homes > 0"), "group")
    hashed = F.xxhash64("id")
    block = F.when(F.col("own"), F.pmod(hashed, F.col("homes"))).otherwise(F.col("homes") + F.pmod(hashed, F.greatest("visits", F.lit(1))))
    last = F.col("homes") - 1 + F.when(F.col("own"), F.col("visits")).otherwise(0)
    dealt = dealt.withColumns({"block": block.cast("int"), "with": F.explode(F.sequence(F.lit(0), last))})
    dealt = dealt.withColumns({"cell_a": F.least("block", "with"), "cell_b": F.greatest("block", "with")}).drop("with", "homes", "visits", "own")
    return dealt.repartition(*CELL_KEYS).sortWithinPartitions(*CELL_KEYS)


class _Cell:
    """The unit vectors of a cell, and which two of them are to be compared here."""

    def __init__(self, cell: pa.Table):
        self.x, self.blocks = _matrix(cell["embedding"]), cell["block"].to_numpy()
        first, second = (cell[c][0].as_py() for c in ("cell_a", "cell_b"))
        self.one_block, self.rows, self.mates = first == second, np.flatnonzero(self.blocks == first), self.blocks == second

    def links(self, rows: np.ndarray, graph: VectorGraph | None) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a vector of `rows` and a linked one, found in the graph or, without it, by comparison with all."""
        if graph:
            q, other = graph.within(rows, LEAST_COSINE)
            sure = np.einsum("nd,nd->n", self.x[rows[q]], self.x[other]) >= LEAST_COSINE
            q, other = q[sure], other[sure]
        else:
            q, other = np.nonzero(self.x[rows] @ self.x.T >= LEAST_COSINE)
        here = self.mates[other] & (other != rows[q])
        return rows[q[here]], other[here]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in cells(batches):
        ids, weight, cell = table["id"].to_numpy(), table["copies"].to_numpy(), _Cell(table)
        rng = np.random.default_rng(len(ids))
        graph = VectorGraph(cell.x, rng)
        audited = rng.permutation(cell.rows)[:QUERIES]
        there, reached = (np.bincount(cell.links(audited, g)[0], minlength=len(ids)) for g in (None, graph))
        if (reached < there).any():
            graph = None
        links, forest = np.zeros(len(ids), np.int64), Forest(cell.blocks, cell.one_block)
        for a in range(0, len(cell.rows), QUERIES):
            row, other = cell.links(cell.rows[a : a + QUERIES], graph)
            if cell.one_block:
                row, other = row[other > row], other[other > row]
            np.add.at(links, row, weight[other])
            np.add.at(links, other, weight[row])
            starts = np.flatnonzero(np.diff(row, prepend=-1))
            for i, partners in zip(row[starts], np.split(other, starts[1:]), strict=False):
                partners = partners[forest.root[partners] != forest.root[i]]
                if len(partners):
                    forest.link(int(i), partners)
        joined = np.array(forest.links, int).reshape(-1, 2)
        some = np.flatnonzero(links + there)
        none = np.zeros(len(joined), int)
        columns = (ids[some], ids[joined[:, 0]]), (ids[some], ids[joined[:, 1]]), (links[some], none), (there[some], none), (reached[some], none)
        yield pa.record_batch([pa.array(np.concatenate(c)) for c in columns], ["a", "b", "n_links", "n_audited", "n_reached"])


def linked_embeddings(vectors: DataFrame, id: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is at least 0.98.

    Returns a row per input row: `vec_id`, `n_links` (other vectors linked directly), `component_id` (the smallest id it
    can reach, its own included), `kept` (it is that vector), and the recall of the graph search on this row: `n_audited`
    (different vectors linked to it by comparison with whole cells; 0 if it was not drawn for that) and `n_reached` (how many of
    them the search found). Vectors that are null, empty or zero, hold a null or non-finite
    component, or lack a label or id link with nothing and are kept. Vectors of another length than most of the
    label's are compared among themselves. Other rows with the same id count as other vectors; other columns are ignored.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    rows = vectors.select(F.col(id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"), F.col(label).alias("label"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v)) & F.exists("embedding", lambda v: v != 0)
    usable = F.coalesce(finite & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    kind = F.xxhash64("label", F.size("embedding"))
    same = F.when(usable, F.xxhash64(kind, "embedding"))
    rows = stage(rows.withColumns({"kind": F.when(usable, kind), "same": same}), "vectors")

    classes = rows.filter("same IS NOT NULL").groupBy("same", "kind").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    classes = stage(classes, "vector-classes")
    sizes = classes.groupBy("kind").agg(F.count("*").alias("n"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    per_pivot = max(PIVOT_VECTORS, total / MAX_PIVOTS)
    wanted = sizes.withColumn("pivots", F.ceil(F.col("n") / per_pivot)).filter("pivots > 2")
    draw = F.pmod(F.xxhash64("same", F.lit("pivot")), F.lit(1 << 30)) < F.col("pivots") / F.col("n") * (1 << 30)
    pivots = classes.join(wanted, "kind").filter(draw).select("kind", "same", "embedding").toPandas()
    shared = spark.sparkContext.broadcast({k: (g["same"].to_numpy(), np.stack(g["embedding"].to_numpy())) for k, g in pivots.groupby("kind")})

    @F.pandas_udf("array<long>")
    def groups(kinds: pd.Series, embeddings: pd.Series) -> pd.Series:
        """The vector's own group, then those it visits."""
        out = pd.Series([[k] for k in kinds])
        for k in set(kinds) & set(shared.value):
            names, centres = shared.value[k]
            centres = centres / np.linalg.norm(centres, axis=1, keepdims=True)
            at = np.flatnonzero(kinds.to_numpy() == k)
            for a in range(0, len(at), QUERIES):
                some = at[a : a + QUERIES]
                x = np.stack(embeddings.to_numpy()[some])
                for i, home, visits in zip(some, *pivot_cells(x / np.linalg.norm(x, axis=1, keepdims=True), centres), strict=True):
                    out[i] = [names[home], *names[visits]]
        return out

    members = stage(classes.select(F.col("same").alias("id"), "copies", "embedding", groups("kind", "embedding").alias("groups")), "pivot-members")
    members = members.select("id", "copies", "embedding", F.posexplode("groups").alias("place", "group")).withColumn("own", F.col("place") == 0).drop("place")
    spread = _deal(members)
    found = stage(spread.mapInArrow(_search, "a long, b long, n_links long, n_audited long, n_reached long"), "vector-links")

    counts = found.groupBy(F.col("a").alias("same")).agg(F.sum("n_links").alias("others"), *[F.sum(c).alias(c) for c in AUDIT])
    linked = connected_components(found.select("a", "b")).select(F.col("id").alias("same"), F.col("component").alias("part"))
    parts = classes.select("same", "least", "copies").join(linked, "same", "left").withColumn("part", F.coalesce("part", "same"))
    least = parts.groupBy("part").agg(F.min("least").alias("component_id"))
    n_links = (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    known = parts.join(least, "part").join(counts, "same", "left").select("same", "component_id", n_links, *AUDIT)
    out = rows.select("vec_id", "same").join(known, "same", "left").withColumn("component_id", F.coalesce("component_id", "vec_id"))
    kept = F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept")
    n_links, *audit = (F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", *AUDIT))
    return out.select("vec_id", n_links, "component_id", kept, *audit)
