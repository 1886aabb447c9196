"""Tests for tokenization and token hashing against regex reference implementations."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import words
from shelfcast.llm.words import Words, chunk_slices, hash_shingles

TEXTS_STRATEGY = st.lists(
    st.text("aAbÄ9_! \t\n\x1c\x00\xa0😀", max_size=40), max_size=6
)


@pytest.mark.parametrize(
    ("classes", "pattern"),
    [
        (words.NON_WHITESPACE, rb"[^\x20\x09-\x0D]+"),
        (words.ALPHANUMERIC, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
        (
            words.WITH_PUNCTUATION,
            rb"[0-9a-z\x80-\xFF]+|[^0-9a-z\x80-\xFF\x20\x09-\x0D]+",
        ),
    ],
    ids=["between_spaces", "alphanumeric", "with_punctuation"],
)
@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_tokens_match_regex_and_hash_without_collisions(classes, pattern, texts):
    tokens = Words.split(pa.array(texts, pa.string()), classes)
    expected = [re.findall(pattern, text.encode().lower()) for text in texts]
    actual = [tokens.data[start:end] for start, end in zip(tokens.starts, tokens.ends)]
    assert actual == sum(expected, []) and tokens.counts.tolist() == list(
        map(len, expected)
    )
    assert (
        len(set(actual))
        == len(set(tokens.hashes()))
        == len(set(zip(actual, tokens.hashes())))
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from("ab"), max_size=9), max_size=6), st.integers(1, 5)
)
def test_shingles_do_not_cross_text_boundaries(texts, width):
    tokens = Words.split(
        pa.array(map(" ".join, texts), pa.string()), words.NON_WHITESPACE
    )
    hashes, _ = hash_shingles(tokens.hashes(), tokens.bounds, width)
    expected = [
        tuple(text[i : i + width])
        for text in texts
        if text
        for i in range(max(len(text) - width + 1, 1))
    ]
    assert (
        len(set(expected))
        == len(set(hashes))
        == len(set(zip(expected, hashes, strict=True)))
    )


def test_chunks_are_bounded_and_cover_all_texts():
    texts = pa.array(["x" * 100_000] * 20 + ["y" * 2_000_000] + [""] * 30_000)
    chunks = [texts[row_slice] for row_slice in chunk_slices(texts)]
    assert (
        pa.concat_arrays(chunks) == texts
        and max(map(len, chunks)) <= words.CHUNK_BYTES // words.ROW_BYTES
    )
