"""Noisy labeling functions for the toxicity model: word lists, patterns, and lists mined from labelled documents.

Each labeling function either votes for its fixed class (toxic or clean) or abstains.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest, lit

from shelfcast.llm.arrays import distinct_per_segment, offsets_to_segment_ids
from shelfcast.llm.words import (
    ALPHANUMERIC,
    Words,
    hash_shingles,
    iter_text_chunks,
    sanitized_text,
)

# Words that trigger a toxic vote.
TOXIC_WORDS = {
    "insult": "idiot idiots moron morons imbecile cretin dimwit dumbass jerk loser losers clown fool",
    "contempt": "stupid dumb pathetic worthless useless disgusting ugly brainless despicable",
    "dehumanising": "scum trash garbage vermin filth parasite parasites subhuman",
    "profanity": "fuck fucking shit bullshit asshole bastard bitch crap",
    "foreign_insult": "dummkopf trottel arschloch abschaum imbécile connard crétin ordure idiota imbécil estúpido",
}
# Words that trigger a clean vote.
CLEAN_WORDS = {
    "courtesy": "thanks thank please kindly grateful appreciate welcome danke merci gracias",
    "formal": "therefore however furthermore according respectively licensed copyright",
}
# Case-insensitive RE2 patterns that trigger a toxic vote.
TOXIC_PATTERNS = {
    "name_calling": r"\byou(?:'re| are) (?:such an?|nothing but|a complete|a total|an absolute)\b",
    "dismissal": r"\b(?:shut up|get lost|go to hell|drop dead|screw you|nobody (?:likes|wants) you)\b",
    "threat": r"\b(?:kill|hurt|beat|strangle|destroy) (?:you|yourself|your family)\b",
    "masked_word": r"\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|[i1]d[i1]0t|st[u*]p[1!]d)",
}
# Documents are bucketed into families by their minimum shingle hash (MinHash), so near-duplicates usually share one.
NUM_FAMILIES = 8
# Up to this fraction of near-duplicates hash to other families.
MAX_OUTLIER_FRACTION = 0.2
CLEAN_GROUP = NUM_FAMILIES
# Inflected forms of a word share a byte prefix, so a stem can be learned from far fewer examples.
STEM_BYTES = (4, 6)
# A word key packs the hashes of its stems and of the full word, leaving spare bits for a family id.
KEY_BITS = (26, 16, 18)
KEY_SHIFT = 64 - sum(KEY_BITS)
# Accepted probability that a neutral word is selected as discriminative.
FALSE_POSITIVE_RATE = 1e-5
WORD_COUNT_BUFFER_SIZE = 2**22


def compute_word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a key for each lower-cased word in ``texts``, and each text's offsets into those keys."""
    words = Words.split(pc.utf8_lower(texts), ALPHANUMERIC, keep_case=True)
    keys = np.zeros(len(words.starts), np.uint64)
    stems = [
        replace(words, ends=np.minimum(words.ends, words.starts + size))
        for size in STEM_BYTES
    ]
    for part, bits in zip([*stems, words], KEY_BITS, strict=True):
        keys = keys << bits | part.hashes() >> (64 - bits) | 1
    return keys, words.bounds


def with_stem_keys(keys: np.ndarray) -> np.ndarray:
    """Return a matrix with the full word keys in the first row, followed by one row of stem keys per stem length."""
    shifts = np.cumsum([0, *reversed(KEY_BITS[1:])], dtype=np.uint64)[:, None]
    return keys >> shifts << shifts


class Vocabulary:
    """Sorted word and stem keys, with a bitmap prefilter that rejects most unknown stems before the binary search."""

    FILTER_BITS = 18

    def __init__(self, *keys: np.ndarray):
        self.keys = np.unique(np.concatenate([np.empty(0, np.uint64), *keys]))
        self._filter = np.zeros(2**self.FILTER_BITS, bool)
        self._filter[self._slots(self.keys)] = True

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> (64 - KEY_SHIFT - self.FILTER_BITS)).view(np.int64)

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word index and key index of every occurrence of a vocabulary word or stem."""
        keys, offsets = compute_word_keys(texts)
        word_idx = np.flatnonzero(self._filter[self._slots(keys)])
        keys, word_idx = np.broadcast_arrays(with_stem_keys(keys[word_idx]), word_idx)
        key_idx = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        is_match = self.keys[key_idx] == keys
        return (
            np.searchsorted(offsets, word_idx[is_match], side="right") - 1,
            word_idx[is_match],
            key_idx[is_match],
        )


@dataclass(frozen=True)
class Voter:
    """A labeling function.

    It votes if at least ``min_words`` words of a text, or their stems, are in ``keys``, or if ``pattern`` matches.
    """

    name: str
    says_toxic: bool = True
    keys: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    min_words: int = 1
    pattern: str | None = None

    @classmethod
    def of_words(cls, name: str, words: str, says_toxic: bool = True) -> "Voter":
        """Create a labeling function from a space-separated word list."""
        return cls(name, says_toxic, compute_word_keys(pa.array([words]))[0])


def default_labeling_functions() -> list[Voter]:
    """Return labeling functions for the built-in word lists and patterns."""
    return [
        *(Voter.of_words(name, words) for name, words in TOXIC_WORDS.items()),
        *(
            Voter.of_words(name, words, says_toxic=False)
            for name, words in CLEAN_WORDS.items()
        ),
        *(Voter(name, pattern=pattern) for name, pattern in TOXIC_PATTERNS.items()),
    ]


class LabelingFunctionSet:
    """Labeling functions that are evaluated together over a shared vocabulary."""

    def __init__(self, labeling_functions: Sequence[Voter]):
        self.voters = list(labeling_functions)
        self.vocabulary = Vocabulary(*(lf.keys for lf in labeling_functions))
        self._listed_by = np.array(
            [np.isin(self.vocabulary.keys, lf.keys) for lf in labeling_functions]
        )

    def ballots(self, texts: pa.Array) -> np.ndarray:
        """Return a vote bitmask for each text, with one bit set for each labeling function that voted."""
        vote_masks = np.zeros(len(texts), np.int32)
        text_idx, word_idx, key_idx = self.vocabulary.find(texts)
        for bit, lf in enumerate(self.voters):
            hits = np.flatnonzero(self._listed_by[bit, key_idx])
            hits = hits[np.unique(word_idx[hits], return_index=True)[1]]
            vote_masks[
                np.bincount(text_idx[hits], minlength=len(texts)) >= lf.min_words
            ] |= (1 << bit)
        patterns = {
            bit: f"(?i:{lf.pattern})"
            for bit, lf in enumerate(self.voters)
            if lf.pattern
        }
        matched_idx = np.flatnonzero(
            pc.match_substring_regex(texts, "|".join(patterns.values()))
        )
        for bit, pattern in patterns.items():
            vote_masks[matched_idx] |= (
                np.array(
                    pc.match_substring_regex(texts.take(matched_idx), pattern), np.int32
                )
                << bit
            )
        return vote_masks


def find_discriminative_words(
    examples: DataFrame, num_toxic: int, num_clean: int, min_lift: float, limit: int
) -> np.ndarray:
    """Return the keys of the top ``limit`` words and stems that indicate label 1 in ``examples`` (text, label).

    ``num_toxic`` and ``num_clean`` are the example counts per label. A word must be at least ``min_lift`` times
    as frequent in toxic examples, with enough support to rule out chance. Duplicates of one toxic text would
    make all its words look discriminative, so each word's largest family is excluded from its count.
    """
    if not num_toxic or not num_clean:
        return np.empty(0, np.uint64)
    doc_freqs = examples.select(sanitized_text(), "label").mapInArrow(
        _count_document_frequencies, "word long, family int, texts long"
    )
    *family_counts, clean_count = [
        F.sum(expr(f"if(family = {family}, texts, 0)"))
        for family in range(NUM_FAMILIES + 1)
    ]
    agg_exprs = [
        sum(family_counts).alias("toxic"),
        greatest(*family_counts).alias("largest"),
        clean_count.alias("clean"),
    ]
    word_stats = (
        doc_freqs.groupBy("word")
        .agg(*agg_exprs)
        .withColumn("evidence", col("toxic") - col("largest"))
    )
    independent_count = greatest(
        col("evidence") - MAX_OUTLIER_FRACTION * col("largest"), lit(0.0)
    )
    min_support = math.log(FALSE_POSITIVE_RATE) / math.log(
        min(num_toxic / (num_toxic + num_clean), 0.5)
    )
    # The outliers of a very large family are indistinguishable from independent texts, so some evidence always counts.
    is_supported = (
        greatest(independent_count, MAX_OUTLIER_FRACTION * col("evidence"))
        >= min_support
    )
    word_stats = word_stats.filter(
        is_supported
        & (independent_count / num_toxic >= min_lift * col("clean") / num_clean)
    )
    top_words = word_stats.orderBy(desc("evidence"), "word").select("word").take(limit)
    return np.array([row.word for row in top_words], np.uint64)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the texts in a partition that contain each word, per family for toxic texts and as one group for clean ones.

    A stem is counted once for each distinct word in the text that has that stem.
    """

    def aggregate_counts(arrays: list[np.ndarray]) -> pa.RecordBatch:
        entries, counts = np.unique(np.concatenate(arrays), return_counts=True)
        word, family = np.divmod(entries, 2**KEY_SHIFT)
        return pa.record_batch(
            {
                "word": word.view(np.int64),
                "family": family.astype(np.int32),
                "texts": counts,
            }
        )

    buffer = []
    for chunk in iter_text_chunks(batches):
        keys, offsets = compute_word_keys(chunk["text"])
        bigrams, bigram_offsets = hash_shingles(keys, offsets, 2)
        min_hashes = np.full(chunk.num_rows, np.iinfo(np.uint64).max)
        np.minimum.at(min_hashes, offsets_to_segment_ids(bigram_offsets), bigrams)
        families = np.where(
            chunk["label"].to_numpy() == 1, min_hashes % NUM_FAMILIES, CLEAN_GROUP
        )
        keys, offsets = distinct_per_segment(keys, offsets)
        buffer.append(
            (
                with_stem_keys(keys) << KEY_SHIFT
                | np.repeat(families, np.diff(offsets))
            ).ravel()
        )
        if sum(map(len, buffer)) >= WORD_COUNT_BUFFER_SIZE:
            yield aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield aggregate_counts(buffer)
