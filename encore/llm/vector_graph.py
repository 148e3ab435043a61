"""A flat, robustly pruned neighbour graph over a bounded set of vectors, searched for all vectors within a range."""

from __future__ import annotations

import numpy as np

#: Vectors of a shard, on average half of it members of a neighbouring shard too; closest candidates; links kept of them.
SHARD, CLOSEST, DEGREE = 2048, 24, 12
#: A candidate is left out if a kept one is this much closer to it than the vector itself.
SPREAD = 1.2
#: Nodes this much below the range are still expanded, to cross small gaps; medoids that each search starts from.
SLACK, STARTS = 0.02, 4
#: Pairs of a query and a node looked at together, which bounds memory in large dense groups.
AT_ONCE = 1 << 16


def robust_prune(near: np.ndarray, like: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Of each row's candidates `near`, by decreasing similarity `like`, keep up to DEGREE that lie in different directions.

    Unused places hold -1.
    """
    kept = np.full((len(near), DEGREE), -1)
    open_, rows = np.ones(near.shape, bool), np.arange(len(near))
    to_own = np.sqrt(np.maximum(0, 2 - 2 * like))
    for k in range(min(DEGREE, near.shape[1])):
        some, first = open_.any(1), open_.argmax(1)
        chosen = near[rows, first]
        kept[some, k] = chosen[some]
        between = np.sqrt(np.maximum(0, 2 - 2 * np.matmul(x[near], x[chosen][:, :, None])[:, :, 0]))
        open_ &= SPREAD * between > to_own
        open_[rows, first] = False
    return kept


def _shard_links(part: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each vector of a shard: to its closest ones, and to some of each ring of twice as many, further away.

    The closest vectors of a dense group are all in that group. The rings lead out of it, whatever its size.
    """
    own, n = x[part], len(part)
    like = own @ own.T
    np.fill_diagonal(like, np.inf)
    rings = [r for r in (CLOSEST * 2**k for k in range(20)) if r < n - 1]
    order = np.argpartition(-like, [0, *rings], axis=1)
    near, far = order[:, 1 : CLOSEST + 1], order[:, [r + i for r in rings for i in (0, 1)]]
    links = []
    for found in (near, far):
        close = np.take_along_axis(like, found, 1)
        by_rank = np.argsort(-close, axis=1, kind="stable")
        if found.shape[1]:
            links.append(robust_prune(part[np.take_along_axis(found, by_rank, 1)], np.take_along_axis(close, by_rank, 1), x))
    links = np.concatenate(links, axis=1) if links else np.zeros((n, 0), int)
    source, at = np.nonzero(links >= 0)
    return part[source], links[source, at]


class VectorGraph:
    """The neighbours of each unit vector, from overlapping shards around drawn centres, and each shard's medoid."""

    def __init__(self, x: np.ndarray, rng: np.random.Generator):
        self.x = x.astype(np.float32)
        n = len(x)
        centres = self.x[rng.choice(n, -(-2 * n // SHARD), replace=False)]
        homes = np.argsort(-(self.x @ centres.T), axis=1, kind="stable")[:, :2]
        edges, medoids = [np.zeros(0, int)], []
        for s in range(len(centres)):
            member = np.flatnonzero((homes == s).any(1))
            for part in np.array_split(rng.permutation(member), -(-len(member) // (2 * SHARD))) if len(member) else ():
                medoids.append(part[(self.x[part] @ self.x[part].mean(0)).argmax()])
                source, target = _shard_links(part, self.x)
                edges += [source * n + target, target * n + source]
        united = np.unique(np.concatenate(edges))
        self.first, self.targets = np.searchsorted(united, np.arange(n + 1) * n), united % n
        self.medoids = np.unique(medoids)

    def within(self, rows: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a place in `rows` and another vector that the search takes to be as similar as `least`, but for rounding.

        A search moves greedily from the medoids closest to its vector to ever closer nodes. Around its own node, and
        all others within the range or just below it, it expands until no new node appears.
        """
        x, n = self.x, len(self.x)
        start = self.medoids[np.argsort(-(x[rows] @ x[self.medoids].T), axis=1)[:, :STARTS]]
        pairs = np.unique((np.arange(len(rows))[:, None] * n + np.concatenate([start, rows[:, None]], axis=1)).ravel())
        seen, best, found = np.zeros(len(rows) * n, bool), np.full(len(rows), -1, np.float32), [pairs[:0]]
        while len(pairs):
            seen[pairs] = True
            new = np.zeros_like(seen)
            for some in np.array_split(pairs, -(-len(pairs) // AT_ONCE)):
                q, node = np.divmod(some, n)
                like = np.einsum("nd,nd->n", x[rows[q]], x[node])
                other = node != rows[q]
                found.append(some[other & (like >= least - 1e-5)])
                before = best[q]
                np.maximum.at(best, q[other], like[other])
                go = (like >= least - SLACK) | ((like > before) & (like == best[q]))
                q, node = q[go], node[go]
                degree = self.first[node + 1] - self.first[node]
                at = np.arange(degree.sum()) + np.repeat(self.first[node] - np.cumsum(degree) + degree, degree)
                new[np.repeat(q * n, degree) + self.targets[at]] = True
            pairs = np.flatnonzero(new & ~seen)
        return np.divmod(np.sort(np.concatenate(found)), n)
