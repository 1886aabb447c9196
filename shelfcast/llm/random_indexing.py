"""Random-indexing word vectors, with pooling into one feature vector per text.

Each word has a fixed, sparse index vector with a few randomly placed +1/-1 entries. Its context vector is
the sum of its neighbours' index vectors across the corpus. Words are hashed into a fixed number of slots, so
model size is independent of the corpus. Tokenization is case-sensitive and treats a punctuation run as a word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm.arrays import is_run_start, offsets_to_segment_ids
from shelfcast.llm.cells import pack
from shelfcast.llm.words import (
    WITH_PUNCTUATION,
    Words,
    iter_text_chunks,
    sanitized_text,
)

SLOT_BITS = 15
DIMENSIONS = 64
INDEX_SIGNS = (1, -1, 1, -1)
# Each task splits its partial sums into this many stripes, so they can be merged in parallel after the shuffle.
STRIPES = 1024
# Quantization scale. Vectors are stored as small integers so that pooling is exact in any summation order.
UNIT = 60
POOL_WORDS = 4096
POOLED_WIDTH = DIMENSIONS + 4


def _slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slot and text index of every word in the texts."""
    words = Words.split(texts, WITH_PUNCTUATION, keep_case=True)
    return (words.hashes() >> (64 - SLOT_BITS)).view(np.int64), offsets_to_segment_ids(
        words.bounds
    )


@dataclass(frozen=True)
class WordVectors:
    """One vector per hash slot: the sum of its context vector and index vector, each scaled to norm ``UNIT``."""

    vectors: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame, seed: int = 0) -> "WordVectors":
        """Fit word vectors by summing the contexts of all words in a single pass over the documents."""
        rng = np.random.default_rng(seed)
        block_size = DIMENSIONS // len(INDEX_SIGNS)
        index_dims = [
            rng.integers(low, low + block_size, 2**SLOT_BITS, np.uint8)
            for low in range(0, DIMENSIONS, block_size)
        ]
        schema = "stripe int, dtype string, sums binary"
        partial_sums = documents.select(sanitized_text()).mapInArrow(
            partial(_sum_contexts, index_dims), schema
        )
        totals = (
            partial_sums.repartition("stripe")
            .mapInArrow(_merge_stripes, schema)
            .toArrow()
        )
        contexts = (
            _sum_stripes(totals.to_batches())[0]
            .reshape(-1, DIMENSIONS)
            .astype(np.float64)
        )

        vectors = contexts / np.maximum(
            np.linalg.norm(contexts, axis=1, keepdims=True), 1
        )
        for dims, sign in zip(index_dims, INDEX_SIGNS, strict=True):
            vectors[np.arange(len(vectors)), dims] += sign / np.sqrt(len(INDEX_SIGNS))
        return cls(np.rint(UNIT * vectors).astype(np.int8))

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return one feature vector per text, all zeros for a text with no words.

        The features are the centroid of the word vectors, their mean squared distance from the centroid,
        the mean squared distance between vectors at lags 1 and 2, and ``log1p`` of the word count.
        """
        slots, text_ids = _slots(texts)
        sums = np.zeros((len(texts), DIMENSIONS))
        dot_products = np.zeros((3, len(slots)))
        for start in range(0, len(slots), POOL_WORDS):
            vectors = self.vectors.take(
                slots[start : start + POOL_WORDS + 2], axis=0
            ).astype(np.float32)
            for lag in range(3):
                num_pairs = max(len(vectors) - lag, 0)
                dot_products[lag, start : start + num_pairs] = np.einsum(
                    "ij,ij->i", vectors[:num_pairs], vectors[lag:]
                )
            chunk_text_ids = text_ids[start : start + POOL_WORDS]
            unique_ids = chunk_text_ids[is_run_start(chunk_text_ids)]
            sums[unique_ids] += (unique_ids[:, None] == chunk_text_ids).astype(
                np.float32
            ) @ vectors[:POOL_WORDS]

        def mean_by_text(ids: np.ndarray, values: np.ndarray) -> np.ndarray:
            return np.bincount(ids, values, len(texts)) / np.maximum(
                np.bincount(ids, minlength=len(texts)), 1
            )

        word_counts = np.bincount(text_ids, minlength=len(texts))
        centroids = sums / np.maximum(word_counts, 1)[:, None]
        distances = [
            mean_by_text(text_ids, dot_products[0]) - (centroids**2).sum(axis=1)
        ]
        for lag in (1, 2):
            squared_distances = (
                dot_products[0, :-lag]
                + dot_products[0, lag:]
                - 2 * dot_products[lag, :-lag]
            )
            same_text = text_ids[:-lag] == text_ids[lag:]
            distances.append(
                mean_by_text(text_ids[lag:][same_text], squared_distances[same_text])
            )
        return np.column_stack(
            [centroids / UNIT, *np.divide(distances, UNIT**2), np.log1p(word_counts)]
        )


def _sum_contexts(
    places: list[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(2**SLOT_BITS * DIMENSIONS, np.int64)
    for chunk in iter_text_chunks(batches):
        slots, text_ids = _slots(chunk["text"])
        same_text = text_ids[:-1] == text_ids[1:]
        left = slots[:-1][same_text]
        right = slots[1:][same_text]
        for row_offsets, neighbours in (
            (left * DIMENSIONS, right),
            (right * DIMENSIONS, left),
        ):
            for dims, sign in zip(places, INDEX_SIGNS, strict=True):
                np.add.at(sums, row_offsets + dims[neighbours], sign)
    sums = sums.reshape(STRIPES, -1)
    yield _pack_stripes(sums, sums.any(axis=1))


def _merge_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield _pack_stripes(*_sum_stripes(batches))


def _pack_stripes(sums: np.ndarray, mask: np.ndarray) -> pa.RecordBatch:
    """Serialize the stripes selected by ``mask``, using the smallest integer dtype that fits their values."""
    stripe_ids = np.flatnonzero(mask).astype(np.int32)
    sums = sums[mask]
    dtype = np.min_scalar_type(-1 - np.abs(sums).max(initial=0))
    packed = pack(
        sums.astype(dtype).reshape(-1), np.arange(len(stripe_ids) + 1) * sums.shape[1]
    )
    return pa.record_batch(
        {
            "stripe": stripe_ids,
            "dtype": pa.repeat(dtype.str, len(stripe_ids)),
            "sums": packed,
        }
    )


def _sum_stripes(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Return the totals per stripe and a mask of the stripes present in the input."""
    sums = np.zeros((STRIPES, 2**SLOT_BITS * DIMENSIONS // STRIPES), np.int64)
    seen = np.zeros(STRIPES, bool)
    for batch in batches:
        for row in batch.to_pylist():
            sums[row["stripe"]] += np.frombuffer(row["sums"], row["dtype"])
            seen[row["stripe"]] = True
    return sums, seen
