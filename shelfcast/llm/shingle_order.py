"""Sort shingle sets by a global token order, rarest shingle first.

Sets are hash-partitioned into blocks. Each block sends one frequency request per distinct shingle, the
bucket that owns the shingle sums the counts from all blocks, and the responses come back in request
order. A shingle that occurs in every set therefore costs its bucket only one record per block.

Shingles are counted by a short fingerprint. Colliding shingles get the same frequency level and home.
The order is still consistent across all sets, which is all that the join requires.
"""

import hashlib
import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from shelfcast.llm.cells import (
    assign_buckets,
    pack,
    packed_offsets,
    pack_cells,
    unpack_column,
)
from shelfcast.llm.tables import get_shuffle_partitions

BLOCK_SHINGLES = 2**20
# A token packs a shingle's log-scaled frequency level into the top byte, followed by 56 bits of its hash.
LEVELS_PER_DOUBLING = 4
ORDERED_SETS_SCHEMA = "digest binary, twin_digest binary, copies long, size long, tokens binary, prefix_homes array<int>"


def compute_digest(content: bytes | np.ndarray) -> bytes:
    """Return the SHA-256 digest of ``content``, truncated to 128 bits."""
    return hashlib.sha256(content).digest()[:16]


def order_sets(sets: DataFrame, shingle_count: int, threshold: Fraction) -> DataFrame:
    """Sort the shingles of the distinct ``sets`` (digest, copies, shingles) for prefix filtering.

    ``shingle_count`` is an upper bound on the total number of shingles.

    ``tokens`` holds the shingles that a set shares with any other set, in global order. If two sets meet
    the similarity threshold, their first common token is in both prefixes. ``prefix_homes`` holds the
    home of each prefix token: the minimum label of any set that contains it. Near-duplicates have few
    distinct homes, and every matching pair has one in common. Sets with an empty prefix are dropped.

    Matching sets of equal size that differ only in shingles unique to each, such as pages generated from
    one template, match the same other sets and share a ``twin_digest``.
    """
    num_blocks = max(
        get_shuffle_partitions(sets.sparkSession),
        math.ceil(shingle_count / BLOCK_SHINGLES),
    )
    block = pmod(xxhash64("digest"), lit(num_blocks)).cast("int")
    by_block = sets.withColumns({"block": block, "label": F.hash("digest")}).groupBy(
        "block"
    )
    request_schema = (
        "bucket int, tag int, fingerprints binary, counts binary, homes binary"
    )
    requests_df = by_block.applyInArrow(
        lambda group: _build_frequency_requests(num_blocks, group), request_schema
    )
    responses_df = requests_df.groupBy("bucket").applyInArrow(
        _build_frequency_responses, "bucket int, tag int, levels binary, homes binary"
    )
    cogrouped = by_block.cogroup(responses_df.groupBy("tag"))
    return cogrouped.applyInArrow(
        lambda group, responses: _order_tokens(threshold, group, responses),
        ORDERED_SETS_SCHEMA,
    )


def _min_by_group(
    group_ids: np.ndarray, labels: np.ndarray, num_groups: int
) -> np.ndarray:
    min_labels = np.full(num_groups, np.iinfo(np.int32).max, np.int32)
    np.minimum.at(min_labels, group_ids, labels)
    return min_labels


def _build_frequency_requests(num_buckets: int, sets: pa.Table) -> pa.Table:
    distinct, inverse, counts = np.unique(
        unpack_column(sets["shingles"], np.uint64),
        return_inverse=True,
        return_counts=True,
    )
    labels = np.repeat(
        sets["label"].to_numpy(), np.diff(packed_offsets(sets["shingles"], np.uint64))
    )
    return pack_cells(
        assign_buckets(distinct, num_buckets),
        sets["block"][0].as_py(),
        fingerprints=distinct.astype(np.uint32),
        counts=counts.astype(np.uint32),
        homes=_min_by_group(inverse, labels, len(distinct)),
    )


def _build_frequency_responses(cells: pa.Table) -> pa.Table:
    distinct, inverse = np.unique(
        unpack_column(cells["fingerprints"], np.uint32), return_inverse=True
    )
    frequencies = np.bincount(inverse, unpack_column(cells["counts"], np.uint32))
    levels = (LEVELS_PER_DOUBLING * np.log2(frequencies)).astype(np.uint8)
    homes = _min_by_group(
        inverse, unpack_column(cells["homes"], np.int32), len(distinct)
    )
    offsets = packed_offsets(cells["fingerprints"], np.uint32)
    responses = {
        "levels": pack(levels[inverse], offsets),
        "homes": pack(homes[inverse], offsets),
    }
    return pa.table({"bucket": cells["bucket"], "tag": cells["tag"], **responses})


def _order_tokens(threshold: Fraction, sets: pa.Table, responses: pa.Table) -> pa.Table:
    hashes = unpack_column(sets["shingles"], np.uint64)
    offsets = packed_offsets(sets["shingles"], np.uint64)
    _, inverse = np.unique(hashes, return_inverse=True)
    responses = responses.sort_by("bucket")
    levels = unpack_column(responses["levels"], np.uint8)[inverse]
    homes = unpack_column(responses["homes"], np.int32)[inverse]
    tokens = levels.astype(np.uint64) << 56 | hashes >> 8

    shared_tokens = []
    prefix_homes = []
    twin_digests = []
    for start, end in pairwise(offsets.tolist()):
        order = start + np.argsort(tokens[start:end])
        num_unshared = int(np.count_nonzero(levels[start:end] == 0))
        shared_tokens.append(tokens[order[num_unshared:]].tobytes())
        prefix_homes.append(
            homes[
                order[num_unshared : len(order) - math.ceil(threshold * len(order)) + 1]
            ]
        )
        can_collapse = len(order) - num_unshared >= threshold * (
            len(order) + num_unshared
        )
        twin_digests.append(
            compute_digest(
                b"%d:%b" % (num_unshared, shared_tokens[-1])
                if can_collapse
                else hashes[start:end]
            )
        )
    columns = {
        "digest": sets["digest"],
        "twin_digest": pa.array(twin_digests, pa.binary()),
        "copies": sets["copies"],
        "size": np.diff(offsets),
        "tokens": pa.array(shared_tokens, pa.binary()),
        "prefix_homes": pa.array(prefix_homes, pa.list_(pa.int32())),
    }
    return pa.table(columns).filter([len(prefix) > 0 for prefix in prefix_homes])
