"""A bulk-loaded M-tree over Euclidean points (Ciaccia, Patella and Zezula), with best-first search.

A page holds up to `page_size` entries. Each stores a point and its distance to the page's routing point; an
internal entry also stores a child page and the covering radius of that subtree.
"""

from typing import NamedTuple

import numpy as np

_NONE = -1
# Distances use rounded squared norms. Bounds are relaxed by this fraction of the norms, well above the rounding error.
_TOLERANCE = 1e-6


class NearestNeighbours(NamedTuple):
    """Query and point index pairs with their dot products, plus the number of distances computed by the search."""

    queries: np.ndarray
    points: np.ndarray
    dots: np.ndarray
    distances_computed: int


class MTree:
    """A nearest-neighbour index over the rows of a matrix, which must have at least one row."""

    def __init__(self, points: np.ndarray, page_size: int):
        if page_size < 2:
            raise ValueError("a page must hold at least two entries")
        self._points, self._page_size = points, page_size
        self._squares = np.einsum("ij,ij->i", points, points)
        point_ids = np.arange(len(points))
        self._root_router = self._most_central(point_ids)
        pages: list[tuple] = []
        self._root = self._load(point_ids, self._root_router, pages)

        shape = (len(pages), page_size)
        self._entries = np.full(shape, _NONE)
        self._children = np.full(shape, _NONE)
        self._radii = np.zeros(shape)
        self._parent_distances = np.zeros(shape)
        for page, fields in enumerate(pages):
            for table, values in zip(
                (self._entries, self._parent_distances, self._children, self._radii),
                fields,
            ):
                table[page, : len(values)] = values

    def nearest(self, queries: np.ndarray, k: int) -> NearestNeighbours:
        """Return each query's `k` nearest neighbours, plus ties and any points within the rounding tolerance.

        Each query has its own priority queue of pages, keyed by a lower bound on distance. Every iteration expands
        the best page of each active query, so the search is vectorized across queries.
        """
        squared_norms = np.einsum("ij,ij->i", queries, queries)
        tolerance = _TOLERANCE * (np.sqrt(squared_norms) + np.sqrt(self._squares.max()))

        def compute_distances(
            query_ids: np.ndarray, points: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            dots = np.einsum(
                "ij,ij->i",
                queries.take(query_ids, axis=0),
                self._points.take(points, axis=0),
            )
            return (
                np.sqrt(
                    (squared_norms[query_ids] + self._squares[points] - 2 * dots).clip(
                        0
                    )
                ),
                dots,
            )

        all_query_ids = np.arange(len(queries))
        page_queue = np.full((len(queries), len(self._entries)), np.inf)
        router_distances = np.zeros(page_queue.shape)
        page_queue[:, self._root] = 0
        router_distances[:, self._root], _ = compute_distances(
            all_query_ids, np.full(len(queries), self._root_router)
        )
        top_k_distances = np.full((len(queries), k), np.finfo(float).max / 2)
        candidates, distances_computed = [], len(queries)
        while True:
            pages = page_queue.argmin(axis=1)
            search_radius = top_k_distances[:, -1] + tolerance
            active = np.flatnonzero(page_queue[all_query_ids, pages] <= search_radius)
            if not len(active):
                break
            pages = pages[active]
            page_queue[active, pages] = np.inf

            # Prune entries with the triangle inequality on stored distances before computing new ones.
            lower_bounds = (
                np.abs(
                    router_distances[active, pages][:, None]
                    - self._parent_distances[pages]
                )
                - self._radii[pages]
            )
            rows, slots = np.nonzero(
                (self._entries[pages] != _NONE)
                & (lower_bounds <= search_radius[active, None])
            )
            query_ids, entries = active[rows], (pages[rows], slots)
            points, children = self._entries[entries], self._children[entries]
            distances, dots = compute_distances(query_ids, points)
            distances_computed += len(points)

            is_internal = children != _NONE
            page_queue[query_ids[is_internal], children[is_internal]] = (
                distances - self._radii[entries]
            )[is_internal]
            router_distances[query_ids[is_internal], children[is_internal]] = distances[
                is_internal
            ]
            is_candidate = ~is_internal & (distances <= search_radius[query_ids])
            candidates.append(
                (
                    query_ids[is_candidate],
                    points[is_candidate],
                    dots[is_candidate],
                    distances[is_candidate],
                )
            )
            candidate_distances = np.full((len(active), self._page_size), np.inf)
            candidate_distances[rows[is_candidate], slots[is_candidate]] = distances[
                is_candidate
            ]
            top_k_distances[active] = np.sort(
                np.hstack([top_k_distances[active], candidate_distances]), axis=1
            )[:, :k]

        query_ids, points, dots, distances = map(np.concatenate, zip(*candidates))
        within_radius = distances <= search_radius[query_ids]
        return NearestNeighbours(
            query_ids[within_radius],
            points[within_radius],
            dots[within_radius],
            distances_computed,
        )

    def _load(self, point_ids: np.ndarray, router: int, pages: list[tuple]) -> int:
        """Bulk-load a subtree for these points into `pages` and return the index of its root page."""
        if len(point_ids) <= self._page_size:
            pages.append((point_ids, self._distances(point_ids, self._points[router])))
            return len(pages) - 1
        child_capacity = self._page_size
        while child_capacity * self._page_size < len(point_ids):
            child_capacity *= self._page_size
        groups = self._split(point_ids, -(-len(point_ids) // child_capacity))
        routers = np.array([self._most_central(group) for group in groups])
        children = [
            self._load(group, child_router, pages)
            for group, child_router in zip(groups, routers)
        ]
        radii = [
            self._distances(group, self._points[child_router]).max()
            for group, child_router in zip(groups, routers)
        ]
        pages.append(
            (routers, self._distances(routers, self._points[router]), children, radii)
        )
        return len(pages) - 1

    def _split(self, point_ids: np.ndarray, num_groups: int) -> list[np.ndarray]:
        """Split points into balanced groups by relative distance to two distant pivots. Duplicates may be separated."""
        if num_groups == 1:
            return [point_ids]
        pivot = point_ids[
            self._distances(point_ids, self._points[point_ids[0]]).argmax()
        ]
        pivot_distances = self._distances(point_ids, self._points[pivot])
        distance_diffs = pivot_distances - self._distances(
            point_ids, self._points[point_ids[pivot_distances.argmax()]]
        )
        left, right = np.split(
            point_ids[np.argsort(distance_diffs)],
            [len(point_ids) * (num_groups // 2) // num_groups],
        )
        return self._split(left, num_groups // 2) + self._split(
            right, num_groups - num_groups // 2
        )

    def _most_central(self, point_ids: np.ndarray) -> int:
        return point_ids[
            self._distances(point_ids, self._points[point_ids].mean(axis=0)).argmin()
        ]

    def _distances(self, point_ids: np.ndarray, origin: np.ndarray) -> np.ndarray:
        offsets = self._points[point_ids] - origin
        return np.sqrt(np.einsum("ij,ij->i", offsets, offsets))
