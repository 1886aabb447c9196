"""Text spans detected by a scan, with helpers to sort, summarise and mask them."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, base: boolean>>"


class Span(NamedTuple):
    """A range of code points, end exclusive. ``base`` is true for matches of a scan's fixed base patterns."""

    kind: str
    start: int
    end: int
    base: bool


def sort_spans(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """Sort spans by start offset, then by the order of ``kinds``, then by end offset."""
    return sorted(
        spans, key=lambda span: (span.start, kinds.index(span.kind), span.end)
    )


def span_summary_columns(base_kinds: Sequence[str]) -> list[Column]:
    """Build flat audit columns from the ``spans`` column.

    The columns are ``n_<kind>``, the number of base spans of each kind; ``base_sha256``, the digest of the base
    spans serialised as comma-separated ``kind:start:end``; and ``spans``, all spans in that same format.
    """

    def serialize(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_kind(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span.base)
    digest = sha2(serialize(base_spans), 256).alias("base_sha256")
    return [
        *map(count_kind, base_kinds),
        digest,
        serialize(col("spans")).alias("spans"),
    ]


def masked(text: str, spans: Sequence[Span]) -> str:
    """Replace each of the sorted ``spans`` with ``[KIND]``. Overlapping spans are merged into the first one's mask."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
