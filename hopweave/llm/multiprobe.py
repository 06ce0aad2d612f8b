"""Gaussian p-stable hashing (Datar et al., 2004) with query-directed probing (Lv et al., "Multi-probe LSH", 2007).

The hash family targets Euclidean distance. For inner product search, vectors are scaled into the unit ball and mapped
onto the unit sphere by appending a coordinate, and queries are L2-normalised. A larger inner product then corresponds
to a smaller distance.
"""

import heapq
import math
from itertools import product

import numpy as np

from hopweave.llm.words import extend_hash

MAX_PROBES = 512

# Tuning grid: hashes per table, and bucket widths as multiples of the distance to a neighbour.
HASH_COUNTS = (1, 4, 6, 8, 12, 16)
BUCKET_WIDTHS = (1, 1.5, 2, 3, 4, 8, 64)

# Generating and sending a probe costs about as much as scoring this many candidates.
PROBE_COST = 4


class MultiprobeIndex:
    """Multi-probe LSH index for vectors with a norm of at most ``radius``.

    Each of the ``tables`` hash tables uses ``hashes`` random projections, quantised into slots of size ``width``.
    """

    def __init__(
        self,
        dimensions: int,
        radius: float,
        tables: int,
        hashes: int,
        width: float,
        probes: int,
        seed: int = 0,
    ):
        rng = np.random.default_rng(seed)
        self.radius = radius
        self.tables = tables
        self.hashes = hashes
        self.width = width
        self.probes = probes
        self._directions = rng.normal(size=(dimensions + 1, tables * hashes)) / width
        self._shifts = rng.random((tables, hashes))
        # A bucket key is linear in its slot indices, so perturbing one slot adds or subtracts that slot's factor.
        self._factors = rng.integers(1 << 62, size=(tables, hashes))
        self._origins = rng.integers(1 << 62, size=tables)
        self._moves = perturbation_sets(hashes, math.ceil(2 * probes / tables))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket keys as a ``[vector, table]`` array."""
        return _rehash_keys(
            self._locate(transform_index_vectors(vectors, self.radius))[0]
        )

    def probe_sequence(self, queries: np.ndarray) -> np.ndarray:
        """Return ``[query, probe]`` bucket keys across all tables, ranked by probability of containing a neighbour.

        The probability decreases with the sum of squared distances from the query to the slot boundaries crossed.
        """
        base_keys, slot_offsets = self._locate(transform_query_vectors(queries))
        boundary_distances = np.concatenate([slot_offsets, 1 - slot_offsets], axis=2)
        boundary_order = np.argsort(boundary_distances, axis=2)
        key_deltas = np.broadcast_to(
            np.concatenate([-self._factors, self._factors], axis=1),
            boundary_distances.shape,
        )
        scores = (
            np.take_along_axis(boundary_distances, boundary_order, 2) ** 2 @ self._moves
        )
        keys = (
            base_keys[..., None]
            + np.take_along_axis(key_deltas, boundary_order, 2) @ self._moves
        )
        probe_order = np.argsort(
            scores.reshape(len(queries), -1), axis=1, kind="stable"
        )[:, : self.probes]
        return _rehash_keys(
            np.take_along_axis(keys.reshape(len(queries), -1), probe_order, 1)
        )

    def _locate(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's key per table and its fractional offset (0 to 1) within each slot."""
        projected = (points @ self._directions).reshape(
            -1, self.tables, self.hashes
        ) + self._shifts
        slots = np.floor(projected)
        return (slots.astype(np.int64) * self._factors).sum(
            axis=2
        ) + self._origins, projected - slots


def transform_index_vectors(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Map index vectors onto the unit sphere by scaling them and appending a coordinate."""
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )


def transform_query_vectors(queries: np.ndarray) -> np.ndarray:
    """Map queries onto the unit sphere by L2-normalising them and appending a zero coordinate."""
    return np.column_stack(
        [
            queries / np.linalg.norm(queries, axis=1, keepdims=True),
            np.zeros(len(queries)),
        ]
    )


def perturbation_sets(hashes: int, count: int) -> np.ndarray:
    """Return a ``[boundary, set]`` indicator matrix of the ``count`` perturbation sets with the lowest expected score.

    The empty set comes first. Boundaries are numbered from nearest to farthest, so boundary ``j`` and the ``j``-th
    from the end belong to the same slot.
    """
    last_boundary = 2 * hashes - 1
    expected_scores = ((np.arange(last_boundary + 1) + 1) / (last_boundary + 2)) ** 2
    selected = [()]
    heap = [(expected_scores[0], (0,))]
    while heap and len(selected) < count:
        score, boundaries = heapq.heappop(heap)
        highest = boundaries[-1]
        is_valid = last_boundary - highest not in boundaries
        if is_valid:
            selected.append(boundaries)
        if highest < last_boundary:
            heapq.heappush(
                heap,
                (
                    score - expected_scores[highest] + expected_scores[highest + 1],
                    (*boundaries[:-1], highest + 1),
                ),
            )
            if is_valid:
                heapq.heappush(
                    heap,
                    (score + expected_scores[highest + 1], (*boundaries, highest + 1)),
                )
    return np.array(
        [
            [boundary in boundaries for boundaries in selected]
            for boundary in range(last_boundary + 1)
        ],
        np.int64,
    )


def tune_index(
    queries: np.ndarray,
    neighbours: list[np.ndarray],
    sample: np.ndarray,
    num_rows: int,
    radius: float,
    tables: int,
    target_recall: float,
) -> MultiprobeIndex:
    """Grid-search for the cheapest index that achieves ``target_recall`` on the true ``neighbours`` of ``queries``.

    The cost combines the number of probes with the number of candidates, extrapolated from ``sample`` to ``num_rows``.
    """
    deltas = [
        transform_index_vectors(vectors, radius) - query
        for query, vectors in zip(transform_query_vectors(queries), neighbours)
    ]
    distance = max(
        float(np.quantile(np.linalg.norm(np.concatenate(deltas), axis=1), 0.75)), 1e-3
    )
    trials = []
    for hashes, width in product(HASH_COUNTS, BUCKET_WIDTHS):
        index = MultiprobeIndex(
            queries.shape[1], radius, tables, hashes, width * distance, MAX_PROBES
        )
        sequences = index.probe_sequence(queries)
        hits = [
            (index.buckets(vectors)[..., None] == probes).any(axis=1)
            for probes, vectors in zip(sequences, neighbours)
        ]
        recall_curve = np.logical_or.accumulate(np.concatenate(hits), axis=1).mean(
            axis=0
        )
        probes = max(
            tables,
            min(
                int(np.searchsorted(recall_curve, target_recall)) + 1, len(recall_curve)
            ),
        )
        sample_keys = np.sort(index.buckets(sample), axis=None)
        probed_keys = sequences[:, :probes]
        avg_candidates = (
            np.searchsorted(sample_keys, probed_keys, "right")
            - np.searchsorted(sample_keys, probed_keys)
        ).sum() / len(queries)
        recall_gap = max(target_recall - recall_curve[-1], 0)
        trials.append(
            (
                recall_gap,
                avg_candidates * num_rows / len(sample) + PROBE_COST * probes,
                hashes,
                index.width,
                probes,
            )
        )
    return MultiprobeIndex(queries.shape[1], radius, tables, *min(trials)[2:])


def _rehash_keys(keys: np.ndarray) -> np.ndarray:
    return extend_hash(keys.view(np.uint64), np.uint64(0)).view(np.int64)
