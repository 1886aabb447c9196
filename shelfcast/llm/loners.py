"""Cheap prefilter that identifies singletons: documents that provably have no near duplicate.

At a threshold of 0.8, a document cannot match any other if more than 20% of its shingles are unique to it.
The unique shingle count is a lower bound: only shingles with an even hash are counted, they are compared by
a short fingerprint, and fingerprint collisions make them appear shared. Documents that cannot be ruled out
go on to the full join, so no match is lost. Shingles are deduplicated map-side before the shuffle, so
common passages and duplicate documents do not create hot keys.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from shelfcast.functions.hashing import mix64
from shelfcast.llm.arrays import (
    distinct_per_segment,
    is_run_start,
    offsets_to_segment_ids,
)
from shelfcast.llm.cells import assign_buckets, pack_cells, unpack_column
from shelfcast.llm.tables import get_shuffle_partitions
from shelfcast.llm.words import (
    NON_WHITESPACE,
    ROW_BYTES,
    Words,
    hash_shingles,
    iter_text_chunks,
    sanitized_text,
)

# Bytes of text whose shingles are processed at a time, on both the map and reduce sides.
BUCKET_TEXT_BYTES = 16 * 2**20
CELLS = "bucket int, tag int, owners binary, values binary"
# Tags that identify what a cell's values represent for the documents in ``owners``.
SET_SIZES, FINGERPRINTS, PRIVATE_COUNTS = range(3)
# Sentinel set size for duplicate ids, which must never be classified as singletons.
AMBIGUOUS = np.iinfo(np.uint32).max


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text as a flat array with offsets."""
    words = Words.split(texts, NON_WHITESPACE)
    return distinct_per_segment(*hash_shingles(words.hashes(), words.bounds, width))


def flag_singletons(documents: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return an ``is_loner`` flag per distinct ``doc_id``, with ``n_shingles`` valid only for flagged rows."""
    texts_df = documents.select(col("doc_id").cast("long"), sanitized_text())
    total_bytes = (
        texts_df.agg(F.sum(octet_length("text").cast("long") + ROW_BYTES)).first()[0]
        or 0
    )
    buckets = max(
        get_shuffle_partitions(documents.sparkSession),
        math.ceil(total_bytes / BUCKET_TEXT_BYTES),
    )
    cells_df = texts_df.mapInArrow(partial(_partition_shingles, width, buckets), CELLS)
    counts_df = cells_df.groupBy("bucket").applyInArrow(
        lambda cells: _count_unshared_shingles(buckets, cells), CELLS
    )
    output_schema = "doc_id long, n_shingles long, is_loner boolean"
    return counts_df.groupBy("bucket").applyInArrow(
        lambda cells: _classify_singletons(threshold, cells), output_schema
    )


def _partition_shingles(
    width: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for chunk in iter_text_chunks(batches):
        hashes, offsets = build_shingle_sets(chunk["text"], width)
        ids = chunk["doc_id"].fill_null(0).to_numpy()
        has_id = np.array(chunk["doc_id"].is_valid())
        even_idx = np.flatnonzero(hashes & 1 == 0)
        row_idx = offsets_to_segment_ids(offsets)[even_idx]
        buffer.append(
            (
                ids[has_id],
                np.diff(offsets)[has_id],
                hashes[even_idx] | ~has_id[row_idx],
                ids[row_idx],
            )
        )
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= BUCKET_TEXT_BYTES:
            yield from _build_cell_batches(
                buckets, *map(np.concatenate, zip(*buffer, strict=True))
            )
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from _build_cell_batches(
            buckets, *map(np.concatenate, zip(*buffer, strict=True))
        )


def _build_cell_batches(
    buckets: int,
    ids: np.ndarray,
    sizes: np.ndarray,
    hashes: np.ndarray,
    owners: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    ids, first_idx, n_rows = np.unique(ids, return_index=True, return_counts=True)
    yield from _pack_by_document(
        buckets, SET_SIZES, ids, np.where(n_rows == 1, sizes[first_idx], AMBIGUOUS)
    ).to_batches()
    keep_mask, hashes = _flag_shared_hashes(hashes)
    cells = pack_cells(
        assign_buckets(hashes, buckets),
        FINGERPRINTS,
        owners=owners[keep_mask],
        values=hashes.astype(np.uint32),
    )
    yield from cells.to_batches()


def _flag_shared_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate hashes, returning a keep mask and the retained values with the lowest bit set if shared."""
    order = np.argsort(hashes)
    is_first = is_run_start(hashes[order] >> 1)
    flagged_hashes = hashes.copy()
    flagged_hashes[order[:-1][~is_first[1:]]] |= 1
    keep_mask = np.ones(len(hashes), bool)
    keep_mask[order[~is_first]] = False
    return keep_mask, flagged_hashes[keep_mask]


def _pack_by_document(
    buckets: int, tag: int, owners: np.ndarray, values: np.ndarray
) -> pa.Table:
    bucket_ids = assign_buckets(mix64(owners.view(np.uint64)), buckets)
    return pack_cells(bucket_ids, tag, owners=owners, values=values.astype(np.uint32))


def _records(cells: pa.Table, tag: int) -> tuple[np.ndarray, np.ndarray]:
    cells = cells.filter(pc.equal(cells["tag"], tag))
    return unpack_column(cells["owners"], np.int64), unpack_column(
        cells["values"], np.uint32
    )


def _count_unshared_shingles(buckets: int, cells: pa.Table) -> pa.Table:
    owners, fingerprints = _records(cells, FINGERPRINTS)
    keep_mask, fingerprints = _flag_shared_hashes(fingerprints)
    counts = _pack_by_document(
        buckets,
        PRIVATE_COUNTS,
        *np.unique(owners[keep_mask][fingerprints & 1 == 0], return_counts=True)
    )
    return pa.concat_tables(
        [counts, _pack_by_document(buckets, SET_SIZES, *_records(cells, SET_SIZES))]
    )


def _classify_singletons(threshold: Fraction, cells: pa.Table) -> pa.Table:
    ids, sizes = _records(cells, SET_SIZES)
    ids, first_idx, n_rows = np.unique(ids, return_index=True, return_counts=True)
    sizes = sizes[first_idx].astype(np.int64)
    owners, counts = _records(cells, PRIVATE_COUNTS)
    n_unshared = np.bincount(np.searchsorted(ids, owners), counts, len(ids)).astype(
        np.int64
    )
    below_threshold = (
        sizes - n_unshared
    ) * threshold.denominator < sizes * threshold.numerator
    is_singleton = (
        (n_rows == 1) & (sizes != AMBIGUOUS) & (below_threshold | (sizes == 0))
    )
    return pa.table({"doc_id": ids, "n_shingles": sizes, "is_loner": is_singleton})
