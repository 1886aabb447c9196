"""PII detection with a semi-Markov conditional random field (CRF).

The CRF scores segment-level features (``personal_segments``) and jointly predicts entity boundaries
and kinds (``semi_markov``). It extends the base patterns with PII they cannot detect: national phone
numbers, obfuscated email addresses, social security numbers, dates of birth, names that follow a cue
word, and street addresses. The model has a fixed size of 4 MB, and tagging requires no shuffle.
"""

import random
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, regexp_instr, substring, when

from shelfcast.llm.learning import sample_by_hash, presample_by_hash
from shelfcast.llm.personal_examples import inject_synthetic_pii
from shelfcast.llm.personal_patterns import BASE_KINDS, find_base_spans
from shelfcast.llm.personal_segments import TRIGGER_PATTERN, Tokens
from shelfcast.llm.semi_markov import OUTSIDE, TOKENS_PER_ROW, Segments, SemiMarkovModel
from shelfcast.llm.spans import SPANS_SCHEMA, Span, sort_spans, masked
from shelfcast.llm.words import apply_text_udf, sanitized_text

PII_KINDS = (*BASE_KINDS, "ssn", "birthdate", "name", "address")
EXCERPT_CHARACTERS = 120


@dataclass(frozen=True)
class PersonalDataTagger:
    """Tags text spans with the PII kinds in ``PII_KINDS``."""

    model: SemiMarkovModel

    @classmethod
    def from_corpus(
        cls, documents: DataFrame, examples: int = 2_000, seed: int = 0
    ) -> "PersonalDataTagger":
        """Train on ``examples`` short document excerpts, annotated by ``personal_examples``.

        Each excerpt is taken around the text's first digit or at sign, if any. Excerpts are reused when
        the corpus is small. With an empty corpus, the model trains on synthetic data only.
        """
        start = greatest(
            regexp_instr("text", lit("[0-9@]")) - EXCERPT_CHARACTERS // 3, lit(1)
        )
        texts = presample_by_hash(
            documents.select("text"), documents.count(), examples, seed
        ).select(sanitized_text())
        excerpts = texts.select(
            substring("text", start, EXCERPT_CHARACTERS).alias("text")
        )
        sample = [
            row.text
            for row in sample_by_hash(excerpts.distinct(), examples, seed).collect()
        ] or [""]
        rng = random.Random(seed)
        return cls.fit(
            [
                inject_synthetic_pii(sample[i % len(sample)], rng)
                for i in range(examples)
            ],
            seed,
        )

    @classmethod
    def fit(
        cls, examples: Sequence[tuple[str, Sequence[Span]]], seed: int = 0
    ) -> "PersonalDataTagger":
        """Train on texts in which every PII span is annotated.

        If a span is not a candidate segment or overlaps an earlier span, its tokens are excluded from training.
        """
        texts = [text for text, _ in examples]
        tokens = Tokens(texts, [find_base_spans(text) for text in texts])
        segments = _concat_segments(tokens.segments())
        segments = segments.take(
            segments.starts // TOKENS_PER_ROW == (segments.ends - 1) // TOKENS_PER_ROW
        )
        token_ranges = zip(
            segments.starts.tolist(), segments.ends.tolist(), strict=True
        )
        index_by_range = {token_range: i for i, token_range in enumerate(token_ranges)}

        labels = np.full(len(index_by_range), OUTSIDE)
        annotated, excluded = np.zeros((2, len(tokens.text)), bool)
        for (start, end), span in tokens.locate([spans for _, spans in examples]):
            if (start, end) in index_by_range and not annotated[start:end].any():
                labels[index_by_range[start, end]] = PII_KINDS.index(span.kind)
            else:
                excluded[start:end] |= ~annotated[start:end]
            annotated[start:end] = True
        excluded_before = np.cumsum(excluded) - excluded
        train_mask = excluded_before[segments.ends] == excluded_before[segments.starts]
        return cls(
            SemiMarkovModel.fit(
                segments.take(train_mask), labels[train_mask], len(PII_KINDS), seed
            )
        )

    def scan(self, documents: DataFrame) -> DataFrame:
        """Add or replace the ``spans`` column with the PII found in each document's full text.

        Base spans are always kept; CRF entities are added unless base spans already cover them. Spans with
        the same start offset follow the order of ``PII_KINDS``. Null or empty text has no spans. Every row
        is scanned, including duplicates.
        """
        return documents.withColumn("spans", apply_text_udf(self.spans, SPANS_SCHEMA))

    def redact(self, documents: DataFrame) -> DataFrame:
        """Replace each PII span in ``text`` with the name of its kind. Null text stays null."""
        redacted = apply_text_udf(
            lambda texts: [*map(masked, texts.to_pylist(), self.spans(texts))], "string"
        )
        return documents.withColumn("text", when(col("text").isNotNull(), redacted))

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return the PII spans for each text."""
        triggered = np.flatnonzero(
            pc.match_substring_regex(texts, TRIGGER_PATTERN.pattern)
        )
        results = [[] for _ in range(len(texts))]
        for text_idx, spans in zip(
            triggered, self._tag(texts.take(triggered).to_pylist()), strict=True
        ):
            results[text_idx] = sort_spans(spans, PII_KINDS)
        return results

    def _tag(self, texts: list[str]) -> list[list[Span]]:
        spans_by_text = [find_base_spans(text) for text in texts]
        tokens = Tokens(texts, spans_by_text)
        in_base_span = np.zeros(len(tokens.text), bool)
        for (start, end), _ in tokens.locate(spans_by_text):
            in_base_span[start:end] = True
        for start, end, kind_idx in self.model.decode(
            _concat_segments(map(self.model.hopeful, tokens.segments()))
        ):
            if not in_base_span[start:end].all():
                span = Span(
                    PII_KINDS[kind_idx],
                    int(tokens.starts[start]),
                    int(tokens.ends[end - 1]),
                    False,
                )
                spans_by_text[tokens.text[start]].append(span)
        return spans_by_text


def _concat_segments(batches: Iterable[Segments]) -> Segments:
    return Segments(*map(np.concatenate, zip(*batches, strict=True)))
