"""In-memory routines for nearest-neighbour search: training the inverted lists and scanning a list segment."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

BLOCK_WIDTH = 16

_SCAN_BATCH_ROWS = 128
_ASSIGN_BATCH_ROWS = 2048
_KMEANS_ITERATIONS = 10
_ROWS_PER_CENTROID = 20
_TUNING_QUERIES = 400
_TUNING_NEIGHBOURS = 10
# Rotated vectors are stored as float32. Radii are widened by this relative tolerance so rounding does not drop ties.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True, eq=False)
class IndexLayout:
    """IVF index parameters: a centre and random rotation, the list centroids, and the number of probes per query."""

    centre: np.ndarray
    rotation: np.ndarray
    centroids: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, row_count: int, target_recall: float, seed: int
    ) -> Self:
        """Run k-means on a sample that is already in random order, and tune the probe count on held-out rows.

        Selects the smallest probe count that reaches ``target_recall`` against brute-force nearest neighbours.
        """
        rng = np.random.default_rng(seed)
        rotation = np.linalg.qr(rng.standard_normal((sample.shape[1],) * 2)).Q
        holdout, train = np.split(sample, [min(_TUNING_QUERIES, len(sample) // 4)])

        centroids = train[
            : max(1, min(math.isqrt(row_count), len(train) // _ROWS_PER_CENTROID))
        ].copy()
        for _ in range(_KMEANS_ITERATIONS):
            list_ids = nearest(train, centroids)
            counts = np.bincount(list_ids, minlength=len(centroids))
            sums = np.column_stack(
                [np.bincount(list_ids, column, len(centroids)) for column in train.T]
            )
            centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]

        list_ids, norms, required_probes = (
            nearest(train, centroids),
            _squared_norms(train),
            [np.ones(1)],
        )
        for query, distances in zip(
            holdout, squared_distances(holdout, centroids), strict=True
        ):
            k = min(_TUNING_NEIGHBOURS, len(train))
            neighbours = np.argpartition(norms - 2 * (train @ query), k - 1)[:k]
            required_probes.append(
                distances.argsort().argsort()[list_ids[neighbours]] + 1
            )
        probes = int(
            np.quantile(np.concatenate(required_probes), target_recall, method="higher")
        )
        return cls(np.median(sample, axis=0), rotation, centroids, probes)

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        """Centre and rotate the vectors into an array of shape (block, row, column), zero-padding the last block."""
        padded = np.pad(
            (vectors - self.centre) @ self.rotation,
            [(0, 0), (0, -len(self.centre) % BLOCK_WIDTH)],
        )
        float32_max = np.finfo(np.float32).max
        blocks = (
            padded.clip(-float32_max, float32_max)
            .reshape(len(vectors), -1, BLOCK_WIDTH)
            .transpose(1, 0, 2)
        )
        return np.ascontiguousarray(blocks, np.float32)


class VectorBatch(NamedTuple):
    """A batch of ids with their original vectors and the column blocks from ``IndexLayout.rotated``."""

    ids: np.ndarray
    originals: np.ndarray
    blocks: np.ndarray


class ScanResult(NamedTuple):
    """Query and neighbour indices, their distances, and the total number of column blocks read."""

    queries: np.ndarray
    candidates: np.ndarray
    distances: np.ndarray
    blocks_read: int


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between the rows of two matrices."""
    return _squared_norms(left)[:, None] - 2 * (left @ right.T) + _squared_norms(right)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each vector."""
    batches = np.array_split(vectors, len(vectors) // _ASSIGN_BATCH_ROWS + 1)
    return np.concatenate(
        [
            (batch @ centroids.T - _squared_norms(centroids) / 2).argmax(axis=1)
            for batch in batches
        ]
    )


def scan_segment(
    queries: VectorBatch,
    radii: np.ndarray,
    segment: VectorBatch,
    k: int,
    significance: float,
) -> ScanResult:
    """Find each query's ``k`` nearest candidates within its radius. ``segment`` must be sorted by id.

    After a random rotation, the squared distance over ``d`` of ``D`` dimensions estimates ``d / D`` of the total. A
    candidate is pruned once its estimated distance exceeds the radius by a factor of ``1 + significance / sqrt(d)``.
    The probability of pruning a true neighbour decays like ``exp(-significance ** 2)``. Candidates that pass every
    block get an exact distance, and each query's radius shrinks to its ``k``-th best distance as the scan proceeds.
    """
    top_distances = np.full((len(radii), k), np.inf)
    top_indices = np.zeros((len(radii), k), np.int64)
    query_blocks = queries.blocks.astype(np.float64)
    query_norms = np.sqrt(_squared_norms(query_blocks).sum(axis=0))
    thresholds = list(_pruning_thresholds(queries.originals.shape[1], significance))
    blocks_read = 0

    for start in range(0, len(segment.ids), _SCAN_BATCH_ROWS):
        batch = segment.blocks[:, start : start + _SCAN_BATCH_ROWS].astype(np.float64)
        batch_indices = start + np.arange(batch.shape[1])
        radii = np.minimum(radii, top_distances[:, -1])
        squared_radii = (
            radii
            + _ROUNDING_TOLERANCE * (radii + query_norms)
            + np.finfo(np.float32).tiny
        ) ** 2

        partial_sums = squared_distances(query_blocks[0], batch[0])
        blocks_read += partial_sums.size
        is_not_self = queries.ids[:, None] != segment.ids[batch_indices]
        query_idx, candidate_idx = np.nonzero(
            is_not_self & (partial_sums <= thresholds[0] * squared_radii[:, None])
        )
        partial_sums = partial_sums[query_idx, candidate_idx]
        for query_block, block, threshold in zip(
            query_blocks[1:], batch[1:], thresholds[1:], strict=True
        ):
            blocks_read += len(partial_sums)
            partial_sums += _squared_norms(
                query_block.take(query_idx, axis=0) - block.take(candidate_idx, axis=0)
            )
            mask = partial_sums <= threshold * squared_radii[query_idx]
            query_idx = query_idx[mask]
            candidate_idx = candidate_idx[mask]
            partial_sums = partial_sums[mask]

        exact = np.sqrt(
            _squared_norms(
                queries.originals[query_idx] - segment.originals[start + candidate_idx]
            )
        )
        matched_queries, query_idx = np.unique(query_idx, return_inverse=True)
        distances = np.full((len(matched_queries), len(batch_indices)), np.inf)
        distances[query_idx, candidate_idx] = np.where(
            exact <= radii[matched_queries][query_idx], exact, np.inf
        )
        distances = np.hstack([top_distances[matched_queries], distances])
        order = np.argsort(distances, axis=1, kind="stable")[:, :k]
        top_distances[matched_queries] = np.take_along_axis(distances, order, axis=1)
        merged_indices = np.hstack(
            [
                top_indices[matched_queries],
                np.tile(batch_indices, (len(matched_queries), 1)),
            ]
        )
        top_indices[matched_queries] = np.take_along_axis(merged_indices, order, axis=1)

    has_match = np.isfinite(top_distances)
    return ScanResult(
        np.nonzero(has_match)[0],
        top_indices[has_match],
        top_distances[has_match],
        blocks_read,
    )


def _pruning_thresholds(dimensions: int, significance: float) -> Iterator[float]:
    """Yield each block's pruning threshold for the partial squared distance, as a multiple of the squared radius."""
    for scanned_dims in range(BLOCK_WIDTH, dimensions, BLOCK_WIDTH):
        yield min(
            1.0,
            scanned_dims
            / dimensions
            * (1 + significance / math.sqrt(scanned_dims)) ** 2,
        )
    yield 1.0


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)
