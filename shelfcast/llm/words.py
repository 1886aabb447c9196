"""Vectorized tokenization of text batches, as NumPy arrays over a single UTF-8 byte buffer.

Texts are processed in small chunks and never split across chunks, so the longest text bounds a task's memory use.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfcast.functions.hashing import mix64
from shelfcast.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    offsets_to_segment_ids,
)

CHUNK_BYTES = 2**19
# Per-row overhead added to the text size, so that chunks of very short texts are also bounded.
ROW_BYTES = 64


def _build_byte_class_table(*patterns: bytes) -> bytes:
    """Build a lookup table mapping each byte to the 1-based index of its first matching pattern, or 0 if none."""
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


# Byte class tables for tokenization. A word is a maximal run of bytes of the same nonzero class.
NON_WHITESPACE = _build_byte_class_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")
WITH_PUNCTUATION = _build_byte_class_table(
    rb"[0-9A-Za-z\x80-\xFF]", rb"[^\x20\x09-\x0D]"
)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` spans word indices ``bounds[t]:bounds[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, class_table: bytes, keep_case: bool = False
    ) -> "Words":
        """Tokenize non-null texts. ASCII letters are lowercased unless ``keep_case`` is set."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        data = b" ".join([b"", *encoded, b" " * 8])
        byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
        transitions = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
        start_indices = np.flatnonzero(byte_classes[transitions])
        starts = transitions[start_indices]
        bounds = np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in encoded])
        )
        return cls(
            data if keep_case else data.lower(),
            starts,
            transitions[start_indices + 1],
            bounds,
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        masks = np.array([256**size - 1 for size in range(9)], np.uint64)
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & masks[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)

        long_word_ids = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, extra_blocks)
        offsets = 8 * concat_ranges(1, extra_blocks)
        blocks = (
            uint64_view[self.starts[word_ids] + offsets]
            & masks[np.minimum(lengths[word_ids] - offsets, 8)]
        )
        np.add.at(hashes, word_ids, mix64(mix64(blocks) + offsets.view(np.uint64)))
        return mix64(hashes)


def hash_shingles(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every shingle of ``width`` consecutive words, returning the hashes and their per-text offsets.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    padding = width - 1
    padded = np.zeros(len(hashes) + padding * len(bounds), np.uint64)
    padded[np.arange(len(hashes)) + padding * offsets_to_segment_ids(bounds)] = hashes
    rolling_hashes = np.zeros(len(padded) - padding, np.uint64)
    for offset in range(width):
        rolling_hashes *= np.uint64(0xD1342543DE82EF95)
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
    word_counts = np.diff(bounds)
    shingle_counts = np.maximum(word_counts - padding, np.minimum(word_counts, 1))
    return mix64(
        rolling_hashes[
            concat_ranges(
                bounds[:-1] + padding * np.arange(len(word_counts)), shingle_counts
            )
        ]
    ), lengths_to_offsets(shingle_counts)


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices that each cover about ``CHUNK_BYTES`` of the texts."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES)
        // CHUNK_BYTES
    )
    for start, end in pairwise(
        [*np.flatnonzero(is_run_start(chunk_ids)).tolist(), len(texts)]
    ):
        yield slice(start, end)


def iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a partition's record batches into chunks based on the size of the ``text`` column."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            yield batch[chunk]


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def apply_text_udf(func: Callable[[pa.Array], Sequence], result_type: str) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF. It takes a chunk of texts and returns one value per text."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(texts[chunk]), arrow_type) for chunk in chunk_slices(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return apply_in_chunks(sanitized_text())
