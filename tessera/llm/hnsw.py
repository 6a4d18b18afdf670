"""A hierarchical navigable small-world graph over unit vectors, built and searched in batches."""

from __future__ import annotations

import numpy as np

LINKS = 16
BUILD_BEAM = 64
BATCH = 512


class SmallWorld:
    """Layers of links between vectors, each layer over the first vectors of the next one.

    Vectors should come in random order. A layer starts with the links of the one above; the rest
    join in batches that search what is there so far, and also look at each other.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        sizes = [len(vectors)]
        while sizes[-1] > 2 * LINKS:
            sizes.append(-(-sizes[-1] // LINKS))
        self.layers: list[np.ndarray] = []
        first = np.tile(np.arange(sizes[-1]), (sizes[-1], 1))
        width = max(2 * LINKS, sizes[-1])
        above = np.full((sizes[-1], width), -1)
        above[:, :sizes[-1]] = np.where(first == np.arange(sizes[-1])[:, None], -1, first)
        self.layers.append(above)
        for before, size in zip(sizes[::-1], sizes[-2::-1]):
            layer = np.full((size, width), -1)
            layer[:before] = self.layers[-1]
            self.layers.append(layer)
            start = before
            while start < size:
                end = min(size, start + min(BATCH, start))
                self.join(np.arange(start, end))
                start = end

    def join(self, new: np.ndarray) -> None:
        """Link new vectors into the lowest layer so far."""
        layer, own = self.layers[-1], self.vectors[new]
        known, near = self.search(own, BUILD_BEAM)
        among = own @ own.T
        np.fill_diagonal(among, -2)
        top = np.argsort(-among, axis=1)[:, :LINKS]
        ids = np.hstack([known, new[top]])
        sims = np.hstack([near, np.take_along_axis(among, top, axis=1)])
        chosen = self.diverse(ids, sims, LINKS)
        layer[new, :LINKS] = chosen
        # Links back: each vector chosen gets its nearest new ones beside the links that it has.
        row, column = np.nonzero(chosen >= 0)
        target, source = chosen[row, column], new[row]
        sim = np.einsum("ij,ij->i", self.vectors[target], self.vectors[source])
        order = np.lexsort((-sim, target))
        target, source = target[order], source[order]
        nodes, start = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(start, np.diff(np.append(start, len(target))))
        width = layer.shape[1]
        fits = place < width
        added = np.full((len(nodes), width), -1)
        added[np.searchsorted(nodes, target[fits]), place[fits]] = source[fits]
        ids = np.hstack([layer[nodes], added])
        for some in range(0, len(nodes), BATCH):
            part = slice(some, some + BATCH)
            sims = np.einsum("ikd,id->ik", self.vectors[ids[part]], self.vectors[nodes[part]])
            layer[nodes[part]] = self.diverse(ids[part], np.where(ids[part] < 0, -2, sims), width)

    def diverse(self, ids: np.ndarray, sims: np.ndarray, width: int) -> np.ndarray:
        """Up to ``width`` neighbours of each vector: first those nearer to it than to a neighbour
        taken before, then the nearest of the others."""
        order = np.argsort(-sims, axis=1)
        ids, sims = np.take_along_axis(ids, order, axis=1), np.take_along_axis(sims, order, axis=1)
        taken = self.vectors[ids]
        between = taken @ taken.transpose(0, 2, 1)
        keep = np.zeros(ids.shape, bool)
        valid = ids >= 0
        valid[:, 1:] &= ~((ids[:, 1:, None] == ids[:, None, :]) & np.tri(ids.shape[1], k=-1, dtype=bool)[1:]).any(axis=2)
        for i in range(ids.shape[1]):
            blocked = (keep[:, :i] & (between[:, i, :i] > sims[:, i:i + 1])).any(axis=1)
            keep[:, i] = valid[:, i] & ~blocked
        ranked = np.argsort(np.where(keep, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :width]
        out = np.where(np.take_along_axis(valid, ranked, axis=1), np.take_along_axis(ids, ranked, axis=1), -1)
        return np.pad(out, ((0, 0), (0, width - out.shape[1])), constant_values=-1)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids (-1: none) and cosines of up to ``beam`` vectors near each query."""
        ids = np.zeros((len(queries), 1), np.int64)
        for layer in self.layers[:-1]:
            ids = self.walk(layer, queries, ids, 4)[0][:, :1]
        return self.walk(self.layers[-1], queries, ids, beam)

    def walk(self, layer: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Beam search of a layer for all queries at once, best first."""
        n, rows = len(queries), np.arange(len(queries))
        ids = np.full((n, beam), -1)
        sims = np.full((n, beam), -3.0, np.float32)
        ids[:, :1] = start
        sims[:, 0] = np.einsum("id,id->i", self.vectors[start[:, 0]], queries)
        fresh = ids >= 0
        seen = np.zeros((n, len(layer) + 1), bool)
        seen[:, -1] = True
        seen[rows, start[:, 0]] = True
        active = rows
        while len(active):
            at = np.where(fresh[active], sims[active], -4).argmax(axis=1)
            fresh[active, at] = False
            found = layer[ids[active, at]]
            found = np.where(seen[active[:, None], found], -1, found)
            seen[active[:, None], found] = True
            near = np.where(found < 0, -3, np.einsum("ikd,id->ik", self.vectors[found], queries[active]))
            all_sims = np.hstack([sims[active], near])
            best = np.argpartition(-all_sims, beam - 1, axis=1)[:, :beam]
            sims[active] = np.take_along_axis(all_sims, best, axis=1)
            ids[active] = np.take_along_axis(np.hstack([ids[active], found]), best, axis=1)
            fresh[active] = np.take_along_axis(np.hstack([fresh[active], found >= 0]), best, axis=1)
            active = active[fresh[active].any(axis=1)]
        order = np.argsort(-sims, axis=1)
        return np.take_along_axis(ids, order, axis=1), np.take_along_axis(sims, order, axis=1)
