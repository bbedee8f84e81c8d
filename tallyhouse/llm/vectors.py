"""Cosine similarity within bounded groups of vectors held by a single task."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.workers import flatten, run_starts

# Maximum number of vectors and of cosine similarities that a task processes per batch.
VECTORS_AT_ONCE, COSINES_AT_ONCE = 2048, 1 << 20

_PATH_BITS = 62


class Comparisons(NamedTuple):
    """Cosine similarities between each of `rows` and a fixed number of candidates (`others`)."""

    rows: np.ndarray
    others: np.ndarray
    cosines: np.ndarray

    def nearest(self, k: int) -> "Comparisons":
        """Return each row's `k` most similar candidates, in arbitrary order."""
        cutoff = max(self.cosines.shape[1] - k, 0)
        top_indices = self.cosines.argpartition(cutoff)[:, cutoff:]
        top_k = (
            np.take_along_axis(array, top_indices, axis=1)
            for array in (self.others, self.cosines)
        )
        return Comparisons(self.rows, *top_k)

    def pairs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, candidate and cosine similarity of each entry selected by `mask`."""
        indices = np.nonzero(mask)
        return self.rows[indices[0]], self.others[indices], self.cosines[indices]


def compare_within_groups(
    matrix: np.ndarray, rows: np.ndarray, groups: np.ndarray, classes: np.ndarray
) -> Iterator[Comparisons]:
    """Yield pairwise cosine similarities of the `rows` of `matrix` in each run of equal `groups`.

    `classes` has one entry per matrix row. Pairs in the same class are masked with `-inf`.
    """
    starts = run_starts(groups)
    sizes = np.diff(starts, append=len(groups))
    for size in np.unique(sizes[sizes > 1]):
        group_starts = starts[sizes == size]
        groups_per_batch = max(
            1, min(VECTORS_AT_ONCE // size, COSINES_AT_ONCE // size**2)
        )
        for offset in range(0, len(group_starts), groups_per_batch):
            members = rows[
                group_starts[offset : offset + groups_per_batch, None] + np.arange(size)
            ]
            stacked = matrix[members]
            stacked_classes = classes[members]
            similarities = cosines(stacked, stacked)
            similarities[stacked_classes[:, :, None] == stacked_classes[:, None, :]] = (
                -np.inf
            )
            yield Comparisons(
                members.ravel(), members.repeat(size, 0), similarities.reshape(-1, size)
            )


def group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of vectors for each distinct vector length.

    Rows are scaled by a power of two, which preserves cosine similarity and avoids overflow when
    values are squared.
    """
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        matrix = flatten(vectors.take(rows))[0].reshape(-1, length).astype(np.float64)
        _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
        yield rows, np.ldexp(matrix, -exponents, out=matrix)


def cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise cosine similarities between the rows of two matrices or matrix stacks."""
    left_norms, right_norms = (
        np.linalg.norm(matrix, axis=-1) for matrix in (left, right)
    )
    return (
        left
        @ right.swapaxes(-1, -2)
        / (left_norms[..., None] * right_norms[..., None, :])
    )


def tree_paths(matrix: np.ndarray, seed: Sequence[int]) -> np.ndarray:
    """Hash each row to an integer with random hyperplanes. Similar rows tend to sort together."""
    planes = np.random.default_rng(seed).normal(size=(matrix.shape[1], _PATH_BITS))
    return (matrix @ planes > 0) @ (1 << np.arange(_PATH_BITS))
