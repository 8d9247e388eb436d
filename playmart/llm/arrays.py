"""Small numpy and Arrow helpers for the work inside a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into 64-bit hashes, one to one (SplitMix64; Steele et al., OOPSLA 2014)."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def position_multipliers(count: int) -> np.ndarray:
    """Return an odd random factor for each place in a sequence, so that order changes a hash."""
    return splitmix64(~np.arange(count)) | np.uint64(1)


def window_hashes(
    hashes: np.ndarray, owners: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the start and the hash of every run of `width` values that have the same owner."""
    count = max(len(hashes) - width + 1, 0)
    sums = np.zeros(count, np.uint64)
    for place, factor in enumerate(position_multipliers(width)):
        sums += hashes[place : place + count] * factor
    starts = np.flatnonzero(owners[:count] == owners[width - 1 :])
    return starts, sums[starts]


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return where consecutive runs of the given sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the runs of consecutive integers that have the given starts and sizes."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Mark each row that differs from the row before it in any column."""
    heads = np.ones(len(columns[0]), bool)
    heads[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return heads


def lookup_indices(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Return where each value stands among some known ones, or -1."""
    return pc.index_in(values, pa.array(known)).fill_null(-1).to_numpy()


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equally long columns into one column of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Cut a column into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Return the rows of a matrix as a column of lists."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Cut an array into consecutive runs of the given sizes, and return the bytes of each."""
    offsets = pa.array(sizes_to_offsets(sizes) * values.itemsize, pa.int32()).buffers()[
        1
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets, pa.py_buffer(values.tobytes())]
    )


def matrix_to_binary_array(matrix: np.ndarray) -> pa.BinaryArray:
    """Return the bytes of each row of a matrix."""
    return to_binary_array(matrix, np.full(len(matrix), matrix.shape[1]))


def binary_array_to_matrix(rows: pa.BinaryArray, dtype: type, width: int) -> np.ndarray:
    """Undo `binary_rows`."""
    return np.frombuffer(b"".join(rows.to_pylist()), dtype).reshape(-1, width)
