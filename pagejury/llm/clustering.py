"""In-memory k-means for the bounded samples used to fit models and indexes."""

from __future__ import annotations

import numpy as np

ITERATIONS = 12

_PRUNE_BATCH_ROWS = 1024


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def relative_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute squared point-to-centroid distances, minus each point's squared norm."""
    return np.square(centroids).sum(axis=1) - 2 * (points @ centroids.T)


def prune_similar_vectors(unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Keep, in order, vectors with cosine similarity below ``threshold`` to all retained so far."""
    retained = []
    for batch in np.array_split(
        unit_vectors, 1 + len(unit_vectors) // _PRUNE_BATCH_ROWS
    ):
        for prior_batch in retained:
            batch = batch[(batch @ prior_batch.T < threshold).all(axis=1)]
        is_similar = np.triu(batch @ batch.T >= threshold, 1)
        keep_mask = np.ones(len(batch), bool)
        for row in np.flatnonzero(is_similar.any(axis=1)):
            if keep_mask[row]:
                keep_mask &= ~is_similar[row]
        if keep_mask.any():
            retained.append(batch[keep_mask])
    return np.concatenate([unit_vectors[:0], *retained])


def k_means(
    points: np.ndarray, num_clusters: int, spherical: bool = False
) -> np.ndarray:
    """Fit up to ``num_clusters`` centroids, L2-normalized if ``spherical``.

    Centroids are initialized from the first points, so the input should be in random order.
    """
    centroids = points[:num_clusters].copy()
    for _ in range(ITERATIONS):
        sums = np.zeros_like(centroids)
        counts = np.zeros(len(centroids))
        for batch in np.array_split(points, 1 + len(points) // 4096):
            assignments = relative_distances(batch, centroids).argmin(axis=1)
            membership = assignments == np.arange(len(centroids))[:, None]
            sums += membership @ batch
            counts += membership.sum(axis=1)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
        centroids = normalize_rows(centroids) if spherical else centroids
    return centroids[counts > 0]
