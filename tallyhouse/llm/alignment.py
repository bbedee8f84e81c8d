"""Vectorized local alignment (Smith and Waterman, 1981) for batches of word sequence pairs."""

import numpy as np
import pyarrow as pa

from tallyhouse.llm.workers import flatten, slice_by_size

MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell packs its score into the upper bits and its alignment's start index into the lower
# bits, so taking a maximum propagates the start and no traceback is needed.
_SCORE_UNIT = 1 << 32
_MAX_CELLS_PER_BATCH = 1 << 16


def align(
    items: pa.Array, passages: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pair's best alignment score and its start and end word offsets in the passage.

    The end is exclusive. Pairs of similar lengths are padded and batched. Their scoring matrices
    are computed one row at a time, so memory scales with passage length rather than matrix size.
    """
    item_lengths, passage_lengths = (
        lists.value_lengths().to_numpy() for lists in (items, passages)
    )
    _, length_buckets = np.unique(
        np.frexp([item_lengths, passage_lengths])[1], axis=1, return_inverse=True
    )
    results = np.zeros((3, len(items)), np.int64)
    for bucket in np.unique(length_buckets):
        bucket_pair_ids = np.flatnonzero(length_buckets == bucket)
        for batch in slice_by_size(
            passage_lengths[bucket_pair_ids], _MAX_CELLS_PER_BATCH
        ):
            pair_ids = bucket_pair_ids[batch]
            results[:, pair_ids] = _align_padded(
                _pad_lists(items.take(pair_ids), _SCORE_UNIT),
                _pad_lists(passages.take(pair_ids), -_SCORE_UNIT),
            )
    return tuple(results)


def score_upper_bounds(items: pa.Array, passages: pa.Array) -> np.ndarray:
    """Compute a cheap upper bound on the `align` score for each pair of lists.

    The bound is the score of the best passage span, counting every word that appears anywhere in
    the item as a match. Any other word costs a mismatch or a gap in every alignment.
    """
    sizes = items.value_lengths().to_numpy() + passages.value_lengths().to_numpy()
    bounds = np.zeros(len(items), np.int64)
    for batch in slice_by_size(sizes, _MAX_CELLS_PER_BATCH):
        (_, item_words), (pair_ids, words) = _encode_words_by_pair(
            items[batch]
        ), _encode_words_by_pair(passages[batch])
        item_words = np.r_[np.sort(item_words), np.iinfo(np.int64).max]
        scores = np.where(
            item_words[np.searchsorted(item_words, words)] == words,
            MATCH,
            max(MISMATCH, GAP),
        )
        # Offset each pair's prefix sums far below the previous pair's to reset the running minimum.
        prefix_sums = np.cumsum(scores) - pair_ids * _SCORE_UNIT
        np.maximum.at(
            bounds[batch],
            pair_ids,
            prefix_sums - np.minimum.accumulate(prefix_sums - scores),
        )
    return bounds


def _encode_words_by_pair(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's list index and an integer key that encodes `(list index, word)`."""
    words, lengths = flatten(lists)
    pair_ids = np.repeat(np.arange(len(lists)), lengths)
    return pair_ids, pair_ids * _SCORE_UNIT + words


def _pad_lists(lists: pa.Array, pad_value: int) -> np.ndarray:
    values, lengths = flatten(lists)
    matrix = np.full((len(lists), lengths.max()), pad_value, np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _align_padded(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, ...]:
    initial_row = np.arange(passages.shape[1] + 1)
    gap_penalties = GAP * _SCORE_UNIT * initial_row
    row = np.tile(initial_row, (len(passages), 1))
    best = row.copy()
    for words in items.T:
        diagonal = row[:, :-1] + np.where(
            passages == words[:, None], MATCH * _SCORE_UNIT, MISMATCH * _SCORE_UNIT
        )
        row[:, 1:] = np.maximum(diagonal, row[:, 1:] + GAP * _SCORE_UNIT)
        # The gap penalty is linear, so skipping passage words reduces to a running maximum.
        row = (
            np.maximum.accumulate(np.maximum(row, initial_row) - gap_penalties, axis=1)
            + gap_penalties
        )
        np.maximum(best, row, out=best)
    ends = (best // _SCORE_UNIT).argmax(axis=1)
    scores, starts = np.divmod(best[np.arange(len(best)), ends], _SCORE_UNIT)
    return scores, starts, ends
