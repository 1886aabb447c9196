"""Binary packing for efficiently shuffling billions of small records.

With one row per shingle, row overhead would far exceed the payload. Instead, each task emits all its
records for a bucket as a single row (a cell), with one binary column of packed values per field.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import lengths_to_offsets, is_run_start


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each 64-bit hash to a bucket. The mapping is monotonic and uses only the upper 32 bits."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).astype(
        np.min_scalar_type(num_buckets)
    )


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values into a binary column with one segment per row."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def unpack_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a binary column into a flat array of values."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def packed_offsets(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Return the row offsets into the array that ``unpack_column`` returns for this column."""
    return lengths_to_offsets(
        pc.binary_length(column).to_numpy() // np.dtype(dtype).itemsize
    )


def pack_cells(buckets: np.ndarray, tag: int, **fields: np.ndarray) -> pa.Table:
    """Pack records into one row per bucket, with columns ``bucket``, ``tag`` and the fields in the given order."""
    order = np.argsort(buckets, kind="stable")
    starts = np.flatnonzero(is_run_start(buckets[order]))
    columns = {
        "bucket": buckets[order[starts]].astype(np.int32),
        "tag": np.full(len(starts), tag, np.int32),
    }
    offsets = np.append(starts, len(order))
    return pa.table(
        columns
        | {name: pack(values[order], offsets) for name, values in fields.items()}
    )
