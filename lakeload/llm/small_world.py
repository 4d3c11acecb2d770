"""A hierarchical navigable small-world graph over unit vectors, searched for many queries at once."""

from __future__ import annotations

import numpy as np


class SmallWorld:
    """Layers of links between near vectors; each layer holds a sixteenth of the one below.

    A search starts at the best vector of the top layer and walks down; on each
    layer it keeps a beam of the best vectors met and follows their links until
    all have been followed. All steps work on whole batches of queries.
    """

    def __init__(self, vectors: np.ndarray, degree: int = 16, beam: int = 32, seed: int = 5):
        self.vectors, self.degree = vectors, degree
        n = len(vectors)
        level = np.minimum(np.random.default_rng(seed).geometric(1 - 1 / 16, n) - 1, 8)
        while level.any() and np.count_nonzero(level == level.max()) < 16:
            level = np.minimum(level, level.max() - 1)
        self.layers = [np.full((n, 2 * degree if k == 0 else degree), -1, np.int32) for k in range(int(level.max()) + 1)]
        order = np.argsort(-level, kind="stable")  # the top layers first, so that they can lead to the rest
        top = order[:max(1, np.count_nonzero(level == level.max()))]
        done = 0
        while done < n:
            new = order[done:done + max(64, min(1024, done))]
            self.top = top[:max(1, done)]  # a search can only start where links are
            for k, links in enumerate(self.layers):
                own = new[level[new] >= k]
                if len(own):
                    self._insert(own, k, links, beam if done else 0)
            done += len(new)
        self.top = top

    def packed_links(self) -> tuple[np.ndarray, np.ndarray]:
        """The links of all vectors in a row, those of all layers together, and where each vector's begin and end.

        Most vectors are on the lowest layer only, so empty places at the end are left out.
        """
        wide = np.hstack(self.layers)
        used = np.where(wide >= 0, np.arange(1, wide.shape[1] + 1), 0).max(axis=1)
        return wide[np.arange(wide.shape[1]) < used[:, None]], np.concatenate([[0], np.cumsum(used)]).astype(np.int32)

    @classmethod
    def from_packed_links(cls, vectors: np.ndarray, links: np.ndarray, counts: np.ndarray, top: np.ndarray, degree: int = 16) -> SmallWorld:
        """The graph over ``vectors`` with the given links, ``counts`` of them for each vector; searches start at ``top``."""
        graph = cls.__new__(cls)
        graph.vectors, graph.degree, graph.top = vectors, degree, top
        upper = max(0, -(-(int(counts.max()) - 2 * degree) // degree))
        wide = np.full((len(vectors), (2 + upper) * degree), -1, np.int32)
        wide[np.arange(wide.shape[1]) < counts[:, None]] = links
        graph.layers = [np.ascontiguousarray(x) for x in np.split(wide, range(2 * degree, wide.shape[1], degree), axis=1)]
        return graph

    def _insert(self, new: np.ndarray, layer: int, links: np.ndarray, beam: int) -> None:
        points = self.vectors[new]
        among = points @ points.T
        np.fill_diagonal(among, -2)
        close = np.argsort(-among, axis=1)[:, :self.degree]
        ids, sims = new[close], np.take_along_axis(among, close, 1)
        if beam:
            found, near = self.search(points, beam, layer)
            ids, sims = np.hstack([found, ids]), np.hstack([near, sims])
            ids[ids == new[:, None]] = -1
        links[new, :self.degree] = self._spread(new, ids, sims, self.degree)
        # link back; a node whose row is full keeps a well spread choice
        source, place = np.nonzero(links[new, :self.degree] >= 0)
        target, source = links[new[source], place], new[source]
        order = np.argsort(target, kind="stable")
        target, source = target[order], source[order]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        wide = np.full((len(nodes), links.shape[1] + min(int(counts.max(initial=0)), 4 * self.degree)), -1, np.int32)
        wide[:, :links.shape[1]] = links[nodes]
        turn = np.arange(len(target)) - np.repeat(first, counts)
        fits = turn < wide.shape[1] - links.shape[1]
        wide[np.repeat(np.arange(len(nodes)), counts)[fits], links.shape[1] + turn[fits]] = source[fits]
        for i in range(0, len(nodes), 1024):
            part, own = wide[i:i + 1024], nodes[i:i + 1024]
            near = np.einsum("nd,nkd->nk", self.vectors[own], self.vectors[part])
            links[own] = self._spread(own, part, near, links.shape[1])

    def _spread(self, own: np.ndarray, ids: np.ndarray, sims: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` of the candidates: near ones, but first those not nearer to one chosen before."""
        ids = np.where((ids == own[:, None]) | (ids < 0), -1, ids)
        order = np.argsort(np.where(ids < 0, np.inf, -sims), axis=1)
        ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
        points = self.vectors[ids]
        between = points @ points.transpose(0, 2, 1)
        rank = np.full(ids.shape, 1)  # 0 chosen, 1 hidden behind a chosen one, 2 unusable
        hidden = np.zeros(ids.shape, bool)
        same = np.zeros(ids.shape, bool)
        for j in range(ids.shape[1]):
            free = ~hidden[:, j] & (ids[:, j] >= 0)
            rank[free, j] = 0
            hidden |= free[:, None] & (between[:, j] > sims)
            later = ids[:, j + 1:] == ids[:, j:j + 1]
            same[:, j + 1:] |= later
        rank[(ids < 0) | same] = 2
        take = np.argsort(rank, axis=1, kind="stable")[:, :most]
        out = np.where(np.take_along_axis(rank, take, 1) < 2, np.take_along_axis(ids, take, 1), -1)
        return np.pad(out, ((0, 0), (0, most - out.shape[1])), constant_values=-1)

    def search(self, queries: np.ndarray, beam: int, layer: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest vectors that a search finds for each query, best first, and their cosines (-1 and -2: none)."""
        start = self.top[np.argmax(queries @ self.vectors[self.top].T, axis=1)][:, None]
        ids = start
        for k in range(len(self.layers) - 1, layer - 1, -1):
            ids, sims = self._walk(queries, ids, self.layers[k], beam if k == layer else 4)
        return ids, sims

    def _walk(self, queries: np.ndarray, start: np.ndarray, links: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        n = len(queries)
        ids = np.full((n, beam), -1, np.int64)
        ids[:, :min(beam, start.shape[1])] = start[:, :beam]
        sims = np.where(ids < 0, -2, np.einsum("nd,nkd->nk", queries, self.vectors[ids]))
        followed = ids < 0
        active = np.arange(n)
        while len(active):
            own, near, past = ids[active], sims[active], followed[active]
            pick = np.argsort(np.where(past, 2, -near), axis=1)[:, :4]
            real = ~np.take_along_axis(past, pick, 1)
            np.put_along_axis(past, pick, True, 1)
            more = np.where(real[:, :, None], links[np.take_along_axis(own, pick, 1)], -1).reshape(len(active), -1)
            more = np.sort(more, axis=1)
            more[:, 1:][more[:, 1:] == more[:, :-1]] = -1
            more[(more[:, :, None] == own[:, None, :]).any(2)] = -1
            fresh = np.where(more < 0, -2, np.einsum("nd,nkd->nk", queries[active], self.vectors[more]))
            own, near, past = np.hstack([own, more]), np.hstack([near, fresh]), np.hstack([past, more < 0])
            best = np.argsort(-near, axis=1)[:, :beam]
            ids[active], sims[active], followed[active] = (np.take_along_axis(x, best, 1) for x in (own, near, past))
            active = active[~followed[active].all(1)]
        return ids, sims
