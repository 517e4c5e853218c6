"""The inverted multi-index of Babenko and Lempitsky (2012), for unit vectors.

Each half of a vector has its own codebook. A pair of codewords defines a cell, so two small
codebooks give a fine grid. The distance to a cell is the sum of the distances of the two halves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

from pagejury.llm.clustering import k_means, relative_distances, normalize_rows

CALIBRATION_PAIRS = 2000


@dataclass(frozen=True)
class ProductGrid:
    """One codebook per vector half. Codewords ``i`` and ``j`` form cell ``i * len(second) + j``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, codebook_size: int) -> ProductGrid:
        """Train a k-means codebook independently for each vector half of a shuffled sample."""
        first, second = np.array_split(sample, 2, axis=1)
        return cls(k_means(first, codebook_size), k_means(second[::-1], codebook_size))

    @property
    def cell_count(self) -> int:
        return len(self.first) * len(self.second)

    def nearest_cells(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return the ``count`` nearest cells for each vector, starting with its assigned cell."""
        return np.column_stack(list(islice(self.traverse(vectors), count)))

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield every vector's next nearest cell at each step, using the multi-sequence algorithm.

        With both codebooks sorted by distance, the visited cells form a prefix of each grid row.
        The frontier holds the first unvisited cell of each row, and the nearest of these is next.
        """
        halves = zip(
            np.array_split(vectors, 2, axis=1), (self.first, self.second), strict=True
        )
        distances = [relative_distances(half, codebook) for half, codebook in halves]
        row_order, col_order = (
            np.argsort(dists, axis=1, kind="stable") for dists in distances
        )
        row_dists, col_dists = (np.sort(dists, axis=1) for dists in distances)
        col_dists = np.pad(col_dists, [(0, 0), (0, 1)], constant_values=np.inf)
        vector_idx = np.arange(len(vectors))
        visited = np.zeros(row_dists.shape, int)
        frontier = row_dists + col_dists[:, :1]
        for step in range(self.cell_count):
            row = frontier[:, : step + 1].argmin(axis=1)
            col = visited[vector_idx, row]
            yield row_order[vector_idx, row] * len(self.second) + col_order[
                vector_idx, col
            ]
            visited[vector_idx, row] += 1
            frontier[vector_idx, row] = (
                row_dists[vector_idx, row] + col_dists[vector_idx, col + 1]
            )

    def cells_for_recall(self, sample: np.ndarray, cosine: float, recall: float) -> int:
        """Estimate how many cells to probe to reach ``recall`` on pairs at exactly ``cosine``.

        Pairs at the similarity threshold are the hardest to find. The sample may not contain any,
        so they are synthesized by rotating sampled vectors towards random combinations of others.
        """
        rng = np.random.default_rng(0)
        queries, *others = sample[
            rng.integers(len(sample), size=(4, CALIBRATION_PAIRS))
        ]
        noise = sum(other * rng.normal(size=(len(other), 1)) for other in others)
        noise += 0.1 * normalize_rows(rng.normal(size=queries.shape))
        tangents = normalize_rows(
            noise - queries * (noise * queries).sum(axis=1, keepdims=True)
        )
        return self._cells_to_meet(
            queries, cosine * queries + np.sqrt(1 - cosine**2) * tangents, recall
        )

    def cells_for_links(self, sample: np.ndarray, cosine: float, recall: float) -> int:
        """Estimate how many cells to probe to find ``recall`` of a shuffled sample's similar pairs.

        Pairs are sampled rather than vectors, because the number of pairs in a group is quadratic
        in its size. If the sample has few similar pairs, its closest pairs indicate where the full
        table has more, and are rotated towards each other until they reach ``cosine``.
        """
        sample = sample[:CALIBRATION_PAIRS]
        if len(sample) < 2:
            return 1
        rows, columns = np.triu_indices(len(sample), 1)
        cosines = (sample @ sample.T)[rows, columns]
        cutoff = min(cosine, np.sort(cosines)[-CALIBRATION_PAIRS:][0])
        pair_idx = np.random.default_rng(0).choice(
            np.flatnonzero(cosines >= cutoff), CALIBRATION_PAIRS
        )
        left = sample[rows[pair_idx]]
        right = sample[columns[pair_idx]]
        half_angles = np.arccos(np.clip(cosines[pair_idx, None], cosine, 1)) / 2
        midpoints = np.cos(half_angles) * normalize_rows(left + right)
        offsets = np.sin(half_angles) * normalize_rows(left - right)
        return self._cells_to_meet(midpoints + offsets, midpoints - offsets, recall)

    def _cells_to_meet(self, left: np.ndarray, right: np.ndarray, recall: float) -> int:
        """Return the number of probes needed to find ``recall`` of the given pairs.

        A pair is found once either vector probes the other's assigned cell.
        """
        vectors = np.concatenate([left, right])
        target_cells = np.roll(next(self.traverse(vectors)), len(left))
        is_found = np.zeros(len(left), bool)
        for probe_count, cells in enumerate(self.traverse(vectors), 1):
            is_found |= (cells == target_cells).reshape(2, -1).any(axis=0)
            if is_found.mean() >= recall:
                return probe_count
        return self.cell_count
