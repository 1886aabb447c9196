"""Candidate segment generation and segment-level feature extraction for PII tagging.

The supported PII kinds contain a digit or an at sign, or follow a cue word such as a title. The text
around each such trigger is tokenized, and token sequences that contain or closely follow a trigger
become candidate segments.
"""

import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np

from shelfcast.functions.hashing import mix64
from shelfcast.llm.semi_markov import FEATURE_BITS, MAX_ENTITY_TOKENS, Segments
from shelfcast.llm.spans import Span

# Cue words that typically precede a person's name.
NAME_CUES = "Mr Mrs Ms Dr Prof Herr Frau Mme Monsieur Sr Sra Dear Name name Regards regards Sincerely Signed signed"
TRIGGER_PATTERN = re.compile(
    rf"[0-9@]+|[\[(]at[\])]|\b(?:{'|'.join(NAME_CUES.split())})\b", re.ASCII
)
TOKEN_PATTERN = re.compile(r"[^\W_]+|\n|\S")
CONTEXT_CHARACTERS = 64
# Maximum distance, in tokens, from a trigger to the start of a segment that follows it.
CUE_WINDOW = 3
TOKENS_PER_BATCH = 4096


def _find_trigger_windows(text: str) -> list[list[int]]:
    """Return the character ranges around the triggers in a text, merging ranges that overlap."""
    windows = []
    for trigger in TRIGGER_PATTERN.finditer(text):
        start = max(0, trigger.start() - CONTEXT_CHARACTERS)
        end = trigger.end() + CONTEXT_CHARACTERS
        if windows and start <= windows[-1][1]:
            windows[-1][1] = end
        else:
            windows.append([start, end])
    return windows


def _extract_token_features(token: str) -> tuple[int, ...]:
    """Return a token's word hash, shape hash, digit count, and flags for trigger, segment start and segment end."""
    num_digits = sum(map(str.isdigit, token))
    if token.isalpha():
        shape = (
            "x"
            if token.islower()
            else "X" if len(token) == 1 else "Xx" if token.istitle() else "XX"
        )
    else:
        shape = "9" if token.isdigit() else "x9" if token.isalnum() else token
    word_hash = zlib.crc32(token.lower().encode())
    shape_hash = zlib.crc32(shape.encode())
    is_trigger = token == "at" or TRIGGER_PATTERN.search(token) is not None
    can_start = token.isalnum() or token in "+("
    can_end = token.isalnum()
    return (
        shape_hash if num_digits else word_hash,
        shape_hash,
        num_digits,
        is_trigger,
        can_start,
        can_end,
    )


class Tokens:
    """The tokens of all trigger windows in a batch of texts, concatenated with newline padding between windows."""

    def __init__(self, texts: Sequence[str], base: Sequence[Sequence[Span]]):
        vocabulary = {"\n": 0}
        rows = [(0, 0, 0, 0)] * CUE_WINDOW
        for text_idx, text in enumerate(texts):
            for start, end in _find_trigger_windows(text):
                for token in TOKEN_PATTERN.finditer(text, start, end):
                    rows.append(
                        (
                            text_idx,
                            *token.span(),
                            vocabulary.setdefault(token[0], len(vocabulary)),
                        )
                    )
                rows += [(text_idx, end, end, 0)] * CUE_WINDOW
        self.text, self.starts, self.ends, token = np.array(rows).T
        token_features = np.array(
            [_extract_token_features(token) for token in vocabulary], np.uint64
        )[token]
        self._word, shape, self._digits, is_trigger, can_start, can_end = (
            token_features.T
        )
        # The low bit of the shape is set when no whitespace separates a token from the previous one.
        self._shape = 2 * shape + (self.starts == np.roll(self.ends, 1))
        self._opens = can_start > 0
        self._closes = can_end > 0
        self._is_break = token == 0
        self._triggers_before = np.cumsum(is_trigger) - is_trigger

        self._base_end = np.zeros(len(rows), np.int64)
        self._base_kind = np.zeros(len(rows), np.uint64)
        for (start, end), span in self.locate(base):
            self._base_end[start], self._base_kind[start] = end, zlib.crc32(
                span.kind.encode()
            )

    def locate(
        self, spans: Sequence[Sequence[Span]]
    ) -> Iterator[tuple[tuple[int, int], Span]]:
        """Yield ``(token_range, span)`` for the spans of each text, skipping spans that overlap no tokens."""
        start_keys = self.text << 32 | self.starts
        end_keys = self.text << 32 | self.ends
        for text_idx, text_spans in enumerate(spans):
            for span in text_spans:
                start = int(
                    end_keys.searchsorted(text_idx << 32 | span.start, side="right")
                )
                end = int(start_keys.searchsorted(text_idx << 32 | span.end))
                if start < end:
                    yield (start, end), span

    def segments(self) -> Iterator[Segments]:
        """Yield all candidate segments in batches of bounded size."""
        for batch_start in range(0, len(self.text), TOKENS_PER_BATCH):
            starts = batch_start + np.flatnonzero(
                self._opens[batch_start : batch_start + TOKENS_PER_BATCH]
            )
            # Running hashes of the shape sequence, with and without per-token digit counts, and the total digit count.
            state = np.zeros((3, len(starts)), np.uint64)
            for length in range(1, MAX_ENTITY_TOKENS + 1):
                is_single_line = ~self._is_break[starts + length - 1]
                starts = starts[is_single_line]
                state = state[:, is_single_line]
                last = starts + length - 1
                shape = self._shape[last] >> (length == 1)
                num_digits = self._digits[last]
                state = np.stack(
                    [
                        mix64(mix64(state[0] + shape) + num_digits),
                        mix64(state[1] + shape),
                        state[2] + num_digits,
                    ]
                )
                has_trigger = (
                    self._triggers_before[last + 1]
                    > self._triggers_before[starts - CUE_WINDOW]
                )
                is_candidate = self._closes[last] & has_trigger
                features = self._features(
                    starts[is_candidate], last[is_candidate], *state[:, is_candidate]
                )
                yield Segments(starts[is_candidate], last[is_candidate] + 1, features)

    def _features(
        self,
        first: np.ndarray,
        last: np.ndarray,
        fine_shape: np.ndarray,
        coarse_shape: np.ndarray,
        num_digits: np.ndarray,
    ) -> np.ndarray:
        word, shape = self._word, self._shape
        length = (last - first).astype(np.uint64)
        templates = [
            (np.zeros_like(length),),
            (length,),
            (num_digits,),
            (fine_shape,),
            (coarse_shape,),
            (coarse_shape, num_digits),
            (self._base_kind[first] * (self._base_end[first] == last + 1),),
            (word[first],),
            (word[last],),
            (word[first - 1],),
            (word[first - 2],),
            (word[first - 2], word[first - 1]),
            (word[first - 2], word[first - 1], shape[first]),
            (word[first - 1], coarse_shape),
            (word[first - 2], shape[first - 1], coarse_shape),
            (shape[first], shape[last]),
            (shape[first - 1], shape[first]),
            (shape[last], shape[last + 1]),
            (
                shape[first] & 1,
                shape[first - 1] & 1,
                shape[last + 1] & 1,
                shape[last + 2] & 1,
            ),
            (shape[last + 1], shape[last + 2]),
        ]
        features = np.empty((len(first), len(templates)), np.int32)
        for template_idx, parts in enumerate(templates):
            feature_hash = np.full(len(first), template_idx, np.uint64)
            for part in parts:
                feature_hash = mix64(mix64(feature_hash) + part)
            features[:, template_idx] = feature_hash >> (64 - FEATURE_BITS)
        return features
