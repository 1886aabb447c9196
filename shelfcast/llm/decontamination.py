"""Detect benchmark contamination in a corpus using Wu-Manber multi-pattern search.

The corpus is scanned without a shuffle. The benchmark is sized first and shipped to the tasks in parts
of bounded size. Each additional part costs one more corpus scan, from which only the hits are materialized.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    flatten,
    greatest,
    inline,
    octet_length,
    sha2,
    shiftright,
    size,
    struct,
    unhex,
    xxhash64,
)

from shelfcast.llm.tables import unpack_document, with_prefix_sums
from shelfcast.llm.words import (
    ALPHANUMERIC,
    ROW_BYTES,
    Words,
    apply_text_udf,
    sanitized_text,
)
from shelfcast.llm.wu_manber import WindowSearch
from shelfcast.operators.lookups import Lookup
from shelfcast.sources.scratch import materialize

HITS_SCHEMA = "n_words long, hit_spans array<struct<start: long, end: long>>, item_ids array<string>"


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    part_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with ``benchmark`` (item_id, text).

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A window is
    ``window`` consecutive words of a benchmark item, or the whole item if it is shorter. Adds these columns:

    - ``n_words``: the number of words in the document;
    - ``n_hit``: the number of words covered by at least one matching window;
    - ``hit_spans``: sorted, end-exclusive ranges of word indices that cover exactly those words;
    - ``item_ids``: the ids of the matching items, as sorted strings;
    - ``contaminated``: whether at least one word, and at least ``min_percent`` percent of all words, matched.

    Null or empty text has no words in either input, and an empty benchmark matches nothing. Every
    document row gets a result, including duplicates and rows with a null id. Benchmark rows with the same
    id count as one item. Items with a null id still match but are omitted from ``item_ids``. Input columns
    are preserved unless they share a name with a new column, in which case they are overwritten.
    """
    docs_df = documents.select(struct("*").alias("document"), sanitized_text())
    first_part, *other_parts = _split_benchmark(benchmark, part_bytes)
    hits_df = docs_df.withColumn(
        "hits", _search_benchmark_part(first_part, window)
    ).select("document", "text", "hits.*")
    if other_parts:
        hits_df = _merge_hits(
            hits_df,
            docs_df,
            [_materialize_hits(docs_df, part, window) for part in other_parts],
        )
    hits_df = hits_df.withColumn("n_hit", _count_covered_words(col("hit_spans")))
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= min_percent * col("n_words")
    )
    return unpack_document(
        hits_df.withColumn("contaminated", is_contaminated).drop("text")
    )


def decontaminate(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents that ``find_overlaps`` flags as contaminated, preserving the input schema."""
    packed_df = documents.select(struct("*").alias("original"), "text")
    return (
        find_overlaps(packed_df, benchmark, **options)
        .filter(~col("contaminated"))
        .select("original.*")
    )


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> Iterator[DataFrame]:
    """Yield the deduplicated items in one or more parts, each exceeding ``part_bytes`` by at most one item."""
    items_df = benchmark.select(
        col("item_id").cast("string"), sanitized_text()
    ).distinct()
    items_df = items_df.withColumn(
        "bytes", octet_length(concat_ws("", "item_id", "text")).cast("long") + ROW_BYTES
    )
    total_bytes = items_df.agg(F.sum("bytes")).first()[0] or 0
    if total_bytes <= part_bytes:
        yield items_df
        return
    banded_df = items_df.withColumn("band", shiftright(xxhash64("item_id", "text"), 54))
    offsets_df = materialize(
        with_prefix_sums(banded_df, [], ["item_id", "text"], ["bytes"])
    )
    for start in range(0, total_bytes, part_bytes):
        yield offsets_df.filter(
            col("bytes_before").between(start, start + part_bytes - 1)
        )


def _search_benchmark_part(part: DataFrame, window: int) -> Column:
    items = part.select("item_id", "text").toArrow()
    return apply_text_udf(
        partial(
            _hits, WindowSearch(items["text"], window), items["item_id"].to_pylist()
        ),
        HITS_SCHEMA,
    )


def _hits(
    search: WindowSearch, item_ids: list[str | None], texts: pa.Array
) -> list[tuple]:
    words = Words.split(texts, ALPHANUMERIC)
    occurrences = search.occurrences(words)
    results = []
    for text_idx, (start, end) in enumerate(
        pairwise(np.searchsorted(occurrences[:, 0], words.bounds).tolist())
    ):
        spans, matched_ids = [], set()
        if start < end:
            spans = _merge_spans(occurrences[start:end, :2] - words.bounds[text_idx])
            matched_ids = {
                item_ids[item_idx]
                for item_idx in search.items_with(occurrences[start:end, 2])
            } - {None}
        results.append(
            (
                words.bounds[text_idx + 1] - words.bounds[text_idx],
                spans,
                sorted(matched_ids),
            )
        )
    return results


def _merge_spans(spans: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    starts = spans[:, 0]
    max_ends = np.maximum.accumulate(spans[:, 1])
    has_gap = starts[1:] > max_ends[:-1]
    return list(
        zip(
            starts[np.r_[True, has_gap]].tolist(),
            max_ends[np.r_[has_gap, True]].tolist(),
            strict=True,
        )
    )


def _text_digest() -> Column:
    return unhex(sha2("text", 256)).alias("digest")


def _materialize_hits(docs_df: DataFrame, part: DataFrame, window: int) -> DataFrame:
    """Materialize the hits for one benchmark part, with one row per distinct matching text."""
    hits = F.filter(
        array(_search_benchmark_part(part, window)),
        lambda result: size(result.hit_spans) > 0,
    )
    return materialize(docs_df.select(_text_digest(), inline(hits)).distinct())


def _merge_hits(
    hits_df: DataFrame, docs_df: DataFrame, part_hits: list[DataFrame]
) -> DataFrame:
    """Merge the other parts' materialized hits into ``hits_df``.

    Heavily duplicated texts are spread across tasks to avoid join skew.
    """
    array_cols = ("hit_spans", "item_ids")
    agg_exprs = [
        flatten(collect_list(name)).alias(f"more_{name}") for name in array_cols
    ]
    hits_lookup = Lookup.store(
        reduce(DataFrame.union, part_hits).groupBy("digest").agg(*agg_exprs), ["digest"]
    )
    joined_df = hits_lookup.attach(
        hits_df.select("*", _text_digest()), keys_from=docs_df.select(_text_digest())
    )
    merged_cols = {
        name: coalesce(array_sort(array_union(name, f"more_{name}")), name)
        for name in array_cols
    }
    return joined_df.withColumns(merged_cols).select(*hits_df.columns)


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by the sorted spans, counting overlaps only once."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reach, span.end)
        total = acc.total + max_end - greatest(acc.reach, span.start)
        return struct(max_end.alias("reach"), total.alias("total"))

    return aggregate(
        spans,
        expr("named_struct('reach', 0L, 'total', 0L)"),
        add_span,
        lambda acc: acc.total,
    )
