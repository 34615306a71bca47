"""NumPy and Arrow helpers for code that runs on executors.

A ragged array is stored as flat ``values`` plus row offsets, ``bounds``: row ``i`` is
``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return _reduce_rows(np.add, values, bounds)


def row_maxima(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the maximum of each row, or 0 for an empty row."""
    return _reduce_rows(np.maximum, values, bounds)


def _reduce_rows(ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    result = np.zeros(len(bounds) - 1)
    non_empty_rows = np.flatnonzero(np.diff(bounds))
    result[non_empty_rows] = ufunc.reduceat(
        values[: bounds[-1]], bounds[non_empty_rows]
    )
    return result


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever a key differs from its previous value."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def get_run_offsets(is_start: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(is_start), len(is_start))


def search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the queries found, and their indices (valid only where the mask is true)."""
    if not len(sorted_values):
        return np.zeros(len(queries), bool), np.zeros(len(queries), np.int64)
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return sorted_values[indices] == queries, indices


def search_sorted_sparse(
    sorted_hashes: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matches in ``queries`` and in ``sorted_hashes``. Fast if most miss."""
    prefilter = np.zeros(1 << 16, bool)
    prefilter[sorted_hashes.astype(np.uint16)] = True
    candidates = np.flatnonzero(prefilter[queries.astype(np.uint16)])
    found, indices = search_sorted(sorted_hashes, queries[candidates])
    return candidates[found], indices[found]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Pack each row's values into a single binary value."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_binary_array(
    array: pa.BinaryArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into flat values and row offsets. Inverse of ``to_binary_array``."""
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(array) + 1, 4 * array.offset).astype(
        np.int64
    )
    values = np.frombuffer((data or b"")[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1 if len(lists) else 0)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices covering about ``target_bytes`` of text each, to limit memory usage."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    bounds = get_run_offsets(
        is_run_start(lengths_to_offsets(lengths)[:-1] // target_bytes)
    ).tolist()
    return map(slice, bounds[:-1], bounds[1:])


def split_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones with about ``target_bytes`` of ``text`` each."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], target_bytes)
    )


def records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (record for batch in batches for record in batch.to_pylist())
