"""Utilities for operators whose tasks process Arrow batches with NumPy."""

import io
import weakref
import zipfile
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import SparkSession

from tallyhouse.sources.files import Location
from tallyhouse.sources.scratch import create_scratch_folder

_PACKAGE = Path(__file__).resolve().parents[1]
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors, which may not have it installed.

    This is a no-op if it was imported from an archive, since `--py-files` already distributed it.
    """
    if spark.sparkContext in _shipped_contexts or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    target = (
        Location(spark, create_scratch_folder(spark, "library"))
        / f"{_PACKAGE.name}-tasks.zip"
    )
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.path)
    _shipped_contexts.add(spark.sparkContext)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices whose sizes sum to at most `limit`. An oversized row gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        max_offset = end_offsets[start] - sizes[start] + limit
        stop = max(
            start + 1, int(np.searchsorted(end_offsets, max_offset, side="right"))
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that no run of equal keys spans batches. The caller must bound the run length."""
    pending = None
    for batch in batches:
        if pending is not None:
            batch = pa.concat_batches([pending, batch])
        if not batch.num_rows:
            continue
        last_run_start = run_starts(batch[key].to_numpy())[-1]
        if last_run_start:
            yield batch.slice(0, last_run_start)
        pending = batch.slice(last_run_start)
    if pending is not None:
        yield pending


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])


def flatten(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of non-null lists and the length of each list."""
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths. Inverse of `flatten`."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge union-find sets in place. Invariant: `roots[i]` is the smallest member of i's set."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
