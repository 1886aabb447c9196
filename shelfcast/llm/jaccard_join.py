"""Exact Jaccard similarity self-join on the word shingles of documents, using prefix trees.

1. Filter out singletons: documents that provably have no near duplicate (``loners``).
2. Deduplicate identical shingle sets, so any number of exact duplicates is processed as one set.
3. Apply a global shingle ordering (``shingle_order``). Sets that differ only in shingles unique to them
   are also merged, and the remaining sets are partitioned into the home buckets of their prefix tokens.
4. Split skewed buckets into blocks and process each pair of blocks (a tile) as its own task to bound memory.
   Near duplicates close enough to a common center form a clique and need no pairwise comparison (``crowds``).
5. Join the sets in each task using a trie (``prefix_tree``). Tasks return link counts and a spanning forest
   instead of the matching pairs.
6. Merge the forests into connected components (``components``).

Shingles are compared by hash, so collisions miscount the overlap of two 1,000-word sets once in 7e10 comparisons.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    min_by,
    struct,
    zeroifnull,
)

from shelfcast.llm.arrays import lengths_to_offsets
from shelfcast.llm.components import connected_components
from shelfcast.llm.crowds import (
    TILE_KEY_COLUMNS,
    find_skewed_buckets,
    assign_tiles,
    find_cliques,
    assign_single_tiles,
)
from shelfcast.llm.loners import flag_singletons, build_shingle_sets
from shelfcast.llm.prefix_tree import OrderedSet, tree_join
from shelfcast.llm.shingle_order import compute_digest, order_sets
from shelfcast.llm.tables import broadcast_if_small
from shelfcast.llm.words import apply_text_udf
from shelfcast.operators.lookups import Lookup
from shelfcast.sources.scratch import materialize, new_scratch_path, scratch_scope


def jaccard_join(
    documents: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    block_shingles: int = 2**19,
    count_links: bool = True,
) -> DataFrame:
    """Cluster near duplicates, returning doc_id, n_shingles, component_id and n_links for each input row.

    Text is split on ASCII whitespace, with A to Z lowercased. Each document is represented by its distinct
    shingles of ``width`` words, or by a single shingle if it is shorter. Two documents are linked if their
    Jaccard similarity is at least ``threshold``. ``component_id`` is the smallest id in the document's
    connected component, including its own. Each task holds two blocks of about ``block_shingles`` shingles.
    Disabling ``count_links`` omits ``n_links`` and finds the same components with fewer comparisons.

    Null or blank text has an empty shingle set and no links. Each row is a separate document, so duplicate
    rows link to each other. Rows with a null id link as usual but never supply the ``component_id``.
    Empty input gives an empty result, and other columns are ignored.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("The threshold must lie in (0, 1], and the width be positive")
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    result_path = new_scratch_path(documents.sparkSession)
    with scratch_scope(documents.sparkSession):
        texts_df = documents.select(col("doc_id").cast("long"), "text")
        flags_df = materialize(flag_singletons(texts_df, width, threshold_ratio))
        candidates_df = materialize(_build_candidate_sets(texts_df, flags_df, width))

        shingle_count = candidates_df.agg(F.sum("n_shingles")).first()[0] or 0
        by_digest = candidates_df.filter(col("digest").isNotNull()).groupBy("digest")
        sets_df = by_digest.agg(
            count("*").alias("copies"), first("shingles").alias("shingles")
        )
        ordered_df = materialize(order_sets(sets_df, shingle_count, threshold_ratio))
        candidates_df, merged_df = _merge_equivalent_sets(
            candidates_df.drop("shingles"), ordered_df
        )
        skewed_buckets = find_skewed_buckets(merged_df, block_shingles)
        if skewed_buckets.size.rows:
            cliques = find_cliques(
                ordered_df, skewed_buckets, threshold_ratio, all_linked=count_links
            )
            forests_df = _forests(
                assign_tiles(merged_df, cliques, block_shingles), threshold_ratio
            )
            forests_df = forests_df.unionByName(
                cliques.table.withColumnRenamed("circle", "root")
            )
        else:
            forests_df = _forests(assign_single_tiles(merged_df), threshold_ratio)

        linked_df = Lookup.store(
            _summarize_sets(candidates_df, forests_df), ["digest"]
        ).attach(candidates_df)
        linked_df = linked_df.select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "doc_id"),
            zeroifnull("n_links"),
        )
        singletons_df = (
            flags_df.filter("is_loner")
            .drop("is_loner")
            .selectExpr("*", "doc_id AS component_id", "0L AS n_links")
        )
        result_df = singletons_df.union(linked_df)
        return materialize(
            result_df if count_links else result_df.drop("n_links"), result_path
        )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_join`` component, preserving the input schema.

    Rows with the same id are kept or dropped together, and deduplicated by text if kept. Rows with a null id
    are always kept.
    """
    is_canonical = col("doc_id") == col("component_id")
    by_id = jaccard_join(documents, count_links=False, **options).groupBy("doc_id")
    dupes_df = by_id.agg(
        F.max(is_canonical).alias("stays"), count("*").alias("rows")
    ).filter("NOT stays OR rows > 1")
    dupes_df = broadcast_if_small(dupes_df.filter(col("doc_id").isNotNull()))
    packed_df = documents.select(struct("*").alias("document"), "doc_id")
    deduped_df = packed_df.join(dupes_df, "doc_id", "left_anti").select("document")
    if not dupes_df.filter("stays").isEmpty():
        by_id_and_text = packed_df.join(
            dupes_df.filter("stays"), "doc_id", "left_semi"
        ).groupBy("doc_id", "document.text")
        canonical_row = min_by("document", col("document").cast("string")).alias(
            "document"
        )
        deduped_df = deduped_df.union(
            by_id_and_text.agg(canonical_row).select("document")
        )
    return deduped_df.select("document.*")


def _build_candidate_sets(
    texts: DataFrame, flags_df: DataFrame, width: int
) -> DataFrame:
    """Build the shingle set and its digest for each non-singleton row. Empty sets get a null digest."""

    def shingle_chunk(chunk: pa.Array) -> list[tuple]:
        hashes, offsets = build_shingle_sets(chunk, width)
        shingle_sets = [hashes[start:end] for start, end in pairwise(offsets.tolist())]
        return [
            (len(s), compute_digest(s) if len(s) else None, s.tobytes())
            for s in shingle_sets
        ]

    candidate_ids_df = broadcast_if_small(
        flags_df.filter("NOT is_loner").select("doc_id", "is_loner")
    )
    texts = texts.join(candidate_ids_df, "doc_id", "left").filter(
        "NOT is_loner OR doc_id IS NULL"
    )
    set_col = apply_text_udf(
        shingle_chunk, "n_shingles long, digest binary, shingles binary"
    )
    return texts.select("doc_id", set_col.alias("set")).select("doc_id", "set.*")


def _merge_equivalent_sets(
    rows: DataFrame, ordered_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Map equivalent sets to one digest in both DataFrames, so later stages treat them as copies of one set."""
    mapped_df = Lookup.store(
        ordered_df.select("digest", "twin_digest"), ["digest"]
    ).attach(rows)
    rows = mapped_df.select(
        "doc_id", "n_shingles", coalesce("twin_digest", "digest").alias("digest")
    )
    shared_cols = [
        first(name).alias(name) for name in ("size", "tokens", "prefix_homes")
    ]
    return rows, ordered_df.groupBy(col("twin_digest").alias("digest")).agg(
        F.sum("copies").alias("copies"), *shared_cols
    )


def _forests(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute and materialize the spanning forest of each tile."""
    tiles = tiles.repartition(*TILE_KEY_COLUMNS).sortWithinPartitions(
        *TILE_KEY_COLUMNS, "digest"
    )
    return materialize(
        tiles.mapInArrow(
            partial(_join_tiles, threshold), "digest binary, root binary, links long"
        )
    )


def _join_tiles(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for (home, *blocks), tile in groupby(rows, itemgetter(*TILE_KEY_COLUMNS)):
        members = list(tile)
        build_idx, probe_idx = (
            np.flatnonzero([row["block"] == block for row in members])
            for block in blocks
        )
        clique_ids = _get_clique_ids(members)
        if clique_ids.any() and len(build_idx) and len(probe_idx):
            links = _find_similar_pairs(members, build_idx, probe_idx, home, threshold)
            cross_clique_links = (
                (i, matches[clique_ids[matches] != clique_ids[i]])
                for i, matches in links
            )
            yield from _build_spanning_forest(members, cross_clique_links)


def _get_clique_ids(members: list[dict]) -> np.ndarray:
    """Label each member with the index of its clique's first member, or its own index if it has no clique."""
    first_index = {}
    return np.array(
        [first_index.setdefault(row["circle"] or i, i) for i, row in enumerate(members)]
    )


def _find_similar_pairs(
    members: list[dict],
    build_idx: np.ndarray,
    probe_idx: np.ndarray,
    home: int,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield build-side member indices, each with its probe-side matches.

    Each pair is emitted only once, in the home bucket of its first shared token.
    """
    tokens = [np.frombuffer(row["tokens"], np.uint64) for row in members]
    vocabulary, token_ids = np.unique(np.concatenate(tokens), return_inverse=True)
    is_home_token = np.zeros(len(vocabulary), bool)
    sets = []
    for row, (start, end) in zip(
        members, pairwise(lengths_to_offsets([len(arr) for arr in tokens])), strict=True
    ):
        sets.append(OrderedSet(token_ids[start:end], row["size"]))
        is_home_token[
            token_ids[start + np.flatnonzero(np.equal(row["prefix_homes"], home))]
        ] = True
    is_self_join = build_idx[0] == probe_idx[0]
    for member, matches in tree_join(
        [sets[i] for i in build_idx],
        [sets[i] for i in probe_idx],
        is_home_token,
        threshold,
    ):
        yield build_idx[member], probe_idx[
            matches[matches < member] if is_self_join else matches
        ]


def _build_spanning_forest(
    members: list[dict], links: Iterator[tuple[int, np.ndarray]]
) -> Iterator[pa.RecordBatch]:
    """Yield each linked member's root (the smallest digest in its component) and its count of linked documents."""
    copies = np.array([row["copies"] for row in members])
    link_counts = np.zeros(len(members), np.int64)
    roots = np.arange(len(members))
    for member, neighbors in links:
        link_counts[member] += copies[neighbors].sum()
        link_counts[neighbors] += copies[member]
        merge_mask = np.zeros(len(members), bool)
        merge_mask[roots[neighbors]] = merge_mask[roots[member]] = True
        roots[merge_mask[roots]] = merge_mask.argmax()
    linked_idx = np.flatnonzero(link_counts)
    if len(linked_idx):
        digests = pa.array([row["digest"] for row in members], pa.binary())
        yield pa.record_batch(
            {"digest": digests, "root": digests.take(roots), "links": link_counts}
        ).take(linked_idx)


def _summarize_sets(rows: DataFrame, forests_df: DataFrame) -> DataFrame:
    """Compute the ``component_id`` and ``n_links`` shared by the documents of each shingle set."""
    edges_df = forests_df.filter("digest != root").selectExpr("digest AS node", "root")
    roots_df = connected_components(edges_df).withColumnRenamed("node", "digest")
    # Each row adds one link to every row with the same set. The self-link is subtracted below.
    combined_df = rows.filter(col("digest").isNotNull()).select(
        "digest", "doc_id", lit(1).alias("links")
    )
    for other_df in (forests_df.drop("root"), roots_df):
        combined_df = combined_df.unionByName(other_df, allowMissingColumns=True)
    sets_df = combined_df.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"),
        (F.sum("links") - 1).alias("n_links"),
        coalesce(F.min("root"), "digest").alias("root"),
    )
    component_lookup = Lookup.store(
        sets_df.groupBy("root").agg(F.min("first_id").alias("component_id")), ["root"]
    )
    return component_lookup.attach(sets_df).select("digest", "component_id", "n_links")
