"""Secret detection using a keyword prefilter, regexes anchored at keyword hits, and checksum validation.

A single Aho-Corasick automaton searches for the keywords of all rules. A rule's regex runs only at offsets
where one of its keywords starts, and each match must then pass the rule's validator. The scan makes one
linear-time pass over each text and requires no shuffle.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from shelfcast.llm.checksums import (
    has_crc32_suffix,
    has_jwt_header,
    is_base58check,
    is_bech32,
)
from shelfcast.llm.spans import SPANS_SCHEMA, Span, sort_spans, masked
from shelfcast.llm.words import apply_text_udf

# Keyword matching any 16 lowercase hex digits. The automaton also scans each text with these digits mapped to '#'.
HEX_RUN = "#" * 16
_HEX_MASK_TABLE = bytes(
    ord("#") if chr(byte) in "0123456789abcdef" else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret. ``pattern`` matches must start with one of the ``keywords``.

    Keywords are lowercase and matched case-insensitively. ``is_valid`` receives the pattern's last capture
    group, or the full match if there is none.
    """

    kind: str
    keywords: Sequence[str]
    pattern: str
    is_valid: Callable[[str], bool] = bool
    base: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        lambda value: len(value) >= 12,
        base=True,
    ),
    SecretRule(
        "access", ("akia",), r"AKIA[A-Z0-9]+", lambda key: len(key) >= 18, base=True
    ),
    SecretRule("hex", (HEX_RUN,), r"[0-9a-f]{16,}", base=True),
)
# Rules for the published formats of widely used credentials.
FORMAT_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_[A-Za-z0-9]{36}\b",
        has_crc32_suffix,
    ),
    SecretRule("npm", ("npm_",), r"\bnpm_[A-Za-z0-9]{36}\b", has_crc32_suffix),
    SecretRule(
        "age",
        ("age-secret-key-1",),
        r"\bAGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}\b",
        is_bech32,
    ),
    SecretRule(
        "wallet", ("xprv",), r"\bxprv[1-9A-HJ-NP-Za-km-z]{107}\b", is_base58check
    ),
    SecretRule(
        "jwt",
        ("eyj",),
        r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{2,}+\.[\w-]{16,}+",
        has_jwt_header,
    ),
    SecretRule("slack", ("xox",), r"\bxox[abprs]-[0-9]{8,}+-[A-Za-z0-9-]{12,}"),
    SecretRule("stripe", ("sk_live_", "rk_live_"), r"\b[sr]k_live_[A-Za-z0-9]{24,}"),
    SecretRule("google", ("aiza",), r"\bAIza[\w-]{35}(?![\w-])"),
    SecretRule(
        "pem",
        ("-----begin ",),
        r"-----BEGIN [A-Z ]{0,12}PRIVATE KEY-----[\w\s+/=]{32,}+-----END [A-Z ]{11,23}-----",
    ),
    SecretRule("login", ("://",), r"://[\w.%+-]{1,64}:[^\s/@:]{4,128}@"),
)


class SecretScanner:
    """Scans text for secrets using a precompiled set of rules."""

    def __init__(self, rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES):
        self._rules = list(rules)
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._automaton = ahocorasick.Automaton()
        for keyword in {keyword for rule in rules for keyword in rule.keywords}:
            rule_indices = [
                rule_idx
                for rule_idx, rule in enumerate(rules)
                if keyword in rule.keywords
            ]
            self._automaton.add_word(keyword, (len(keyword), rule_indices))
        self._automaton.make_automaton()

    def scan(self, documents: DataFrame) -> DataFrame:
        """Add or replace the ``spans`` column with the secrets found in each document's full text.

        Matches of the same kind are leftmost and non-overlapping. A match that fails validation is dropped,
        and its text is not rescanned. Different kinds may overlap; spans with the same start offset follow
        rule order. Null or empty text has no spans. Every row is scanned, including duplicates.
        """
        return documents.withColumn(
            "spans",
            apply_text_udf(
                lambda texts: [*map(self.spans, texts.to_pylist())], SPANS_SCHEMA
            ),
        )

    def redact(self, documents: DataFrame) -> DataFrame:
        """Replace each secret in ``text`` with the name of its kind. Null text stays null."""
        redacted = apply_text_udf(
            lambda texts: [
                masked(text, self.spans(text)) for text in texts.to_pylist()
            ],
            "string",
        )
        return documents.withColumn("text", when(col("text").isNotNull(), redacted))

    def spans(self, text: str) -> list[Span]:
        """Return the spans of the secrets in a single text."""
        findings = []
        resume_offsets = [0] * len(self._rules)
        for start, rule_idx in sorted(self._hits(text)):
            match = start >= resume_offsets[rule_idx] and self._patterns[
                rule_idx
            ].match(text, start)
            if match:
                rule, resume_offsets[rule_idx] = self._rules[rule_idx], match.end()
                if rule.is_valid(match[match.lastindex or 0]):
                    findings.append(Span(rule.kind, start, match.end(), rule.base))
        return sort_spans(findings, [rule.kind for rule in self._rules])

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield ``(start_offset, rule_index)`` for each keyword hit and each rule that uses the keyword."""
        ascii_bytes = text.encode("ascii", "replace")
        for normalized in (ascii_bytes.lower(), ascii_bytes.translate(_HEX_MASK_TABLE)):
            for last_idx, (length, rule_indices) in self._automaton.iter(
                normalized.decode()
            ):
                yield from (
                    (last_idx + 1 - length, rule_idx) for rule_idx in rule_indices
                )
