"""Tests for dual-tree top-k search against a brute-force reference that scores all pairs."""

import itertools
import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfcast.llm import queries
from shelfcast.llm.cover_tree import CoverTree, DualTreeSearch
from shelfcast.llm.top_k import quantize, top_inner_products
from shelfcast.sources.tables import create_local_table
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_same_rows


def reference_top_k(query_ids, vectors, k):
    for query_id in query_ids:
        candidate_ids = vectors.keys() - {query_id}
        scores = [
            (sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in candidate_ids
        ]
        for rank, (score, vec_id) in enumerate(
            sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k], 1
        ):
            yield query_id, rank, vec_id, score


def create_vector_table(spark, rows):
    return create_local_table(spark, rows, "vec_id long, vector array<long>")


def generate_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centres = rng.integers(-500, 500, (40, 6))
    return centres[rng.integers(40, size=count)] + rng.integers(-9, 9, (count, 6))


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree(generate_clustered_vectors(3000))
    for node in range(len(tree.centre)):
        members = tree.points_of([node])
        children = tree.children_of([node])
        assert (
            np.linalg.norm(
                tree.points[members] - tree.points[tree.centre[node]], axis=1
            ).max()
            == tree.radius[node]
        )
        if len(children):
            assert tree.centre[children[0]] == tree.centre[node] and sorted(
                tree.points_of(children)
            ) == sorted(members)
            distances = itertools.starmap(
                math.dist, itertools.combinations(tree.points[tree.centre[children]], 2)
            )
            assert min(distances) >= tree.radius[children].max() - 1e-9


def test_pruning_skips_most_pairs_and_returns_exact_results():
    vectors = generate_clustered_vectors(12_000)
    ids = np.arange(12_000)
    search = DualTreeSearch(ids[::6], vectors[::6], ids, vectors, 5).run()
    assert search.pairs_scored < 0.3 * 2000 * 12_000
    for row in range(0, 2000, 7):
        order = np.lexsort((ids, -(vectors @ vectors[6 * row])))
        assert search.ids[row].tolist() == order[order != 6 * row][:5].tolist()


@pytest.mark.parametrize("block_values", [2**21, 400])
def test_handles_ties_duplicates_and_large_scores_across_block_sizes(
    spark, block_values
):
    rng = np.random.default_rng(1)
    vector_list = [
        *rng.integers(-3, 4, (400, 4)).tolist(),
        *[[3, 3, 3, 3]] * 200,
        [],
        [5],
        [0] * 4,
    ]
    vector_list += [[2**30, 2**30, 1, offset] for offset in range(7)]
    vectors = dict(zip(rng.permutation(len(vector_list)).tolist(), vector_list))
    query_ids = [*list(vectors)[:-10:5], *list(vectors)[-10:]]
    df = create_vector_table(spark, vectors.items())
    result_df = top_inner_products(
        df.filter(df.vec_id.isin(query_ids)), df, 5, block_values
    )
    assert_same_rows(result_df, list(reference_top_k(query_ids, vectors, 5)))


def test_handles_invalid_and_duplicate_rows_with_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1e30, 1.0],
    ]
    rows = [
        (0, [0.5, -0.3]),
        (0, [0.5, -0.3]),
        (1, [0.1, 0.1]),
        (1, [1.0, 1.0]),
        (None, [1.0]),
    ]
    df = create_local_table(
        spark,
        [*rows, *enumerate(invalid_vectors, 2)],
        "vec_id long, embedding array<float>",
    )
    df = with_clashing_columns(df.withColumn("vector", quantize("embedding", 4)))
    assert_same_rows(top_inner_products(df, df, 5), [(0, 1, 1, 0), (1, 1, 0, 0)])


def test_empty_tables(spark):
    empty_df = create_vector_table(spark, [])
    single_df = create_vector_table(spark, [(1, [1])])
    assert all(
        top_inner_products(*pair, 5).collect() == []
        for pair in (
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        )
    )


def test_query_on_sample_tables(spark, odd_dir):
    rows = pq.read_table(f"{odd_dir}/embeddings.parquet").to_pylist()
    vectors = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]]
        for row in rows
        if row["embedding"]
    }
    expected = reference_top_k(
        [vec_id for vec_id in vectors if vec_id % 50 == 0], vectors, 5
    )
    assert_same_rows(queries.nearest_vectors(spark, odd_dir), list(expected))
