"""Test the prefix-tree Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import jaccard_join as join_module
from shelfcast.llm import loners, queries
from shelfcast.llm.components import connected_components
from shelfcast.llm.jaccard_join import drop_near_duplicates, jaccard_join
from shelfcast.llm.prefix_tree import OrderedSet, build_tree, tree_join
from shelfcast.sources.tables import create_local_table
from tests.llm.corpora import documents, generate_text, with_clashing_columns
from tests.support import assert_same_rows


def reference_jaccard_join(ids, texts, percent=80, width=5):
    tokenized = [tuple((text or "").encode().lower().split()) for text in texts]
    shingles = [
        {words[i : i + width] for i in range(max(len(words) - width + 1, 1)) if words}
        for words in tokenized
    ]
    degrees = [0] * len(shingles)
    components = [{row} for row in range(len(shingles))]
    for a, b in itertools.combinations(range(len(shingles)), 2):
        if shingles[a] and 100 * min(
            len(shingles[a]), len(shingles[b])
        ) >= percent * max(len(shingles[a]), len(shingles[b])):
            overlap = len(shingles[a] & shingles[b])
            if 100 * overlap >= percent * (
                len(shingles[a]) + len(shingles[b]) - overlap
            ):
                degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
                for row in (
                    (merged := components[a] | components[b])
                    if components[a] is not components[b]
                    else ()
                ):
                    components[row] = merged
    component_ids = [
        min((ids[row] for row in members if ids[row] is not None), default=None)
        for members in components
    ]
    return list(zip(ids, map(len, shingles), component_ids, degrees))


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = generate_text(
            rng, rng.randrange(2), 8
        ).split()
    return " ".join(words)


def generate_near_duplicate_corpus(rng):
    """Generate singletons, an edit chain, a cluster of exact and near duplicates, and texts with a shared passage."""
    passage = generate_text(rng, 60)
    base_text = generate_text(rng, 120)
    chain = [generate_text(rng, 90)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = (
        [generate_text(rng, rng.randrange(1, 80)) for _ in range(40)]
        + chain
        + [base_text] * 60
    )
    texts += [apply_random_edits(rng, base_text, rng.randrange(5)) for _ in range(120)]
    texts += [f"{passage} {generate_text(rng, rng.randrange(30))}" for _ in range(40)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("percent", "width", "block_shingles"), [(80, 5, 20_000), (50, 2, 2**19)]
)
def test_components_and_link_counts_match_brute_force(
    spark, as_if_large, monkeypatch, percent, width, block_shingles
):
    monkeypatch.setattr(loners, "BUCKET_TEXT_BYTES", 30_000)
    rng = random.Random(percent)
    long_text = generate_text(rng, 60_000)
    texts = [
        None,
        "",
        " \n",
        "a b",
        "A\tB ",
        "a b c",
        "Ä",
        "ä",
        long_text,
        apply_random_edits(rng, long_text, 50),
        *generate_near_duplicate_corpus(rng),
    ]
    # Boundary cases: 4 of 5 shared shingles is exactly the 80% threshold, while 3 of 4 is below it.
    texts += [
        "1 2 3 4 5 6 7 8",
        "1 2 3 4 5 6 7 8 9",
        "z y x w v u t",
        "z y x w v u t s",
    ]
    ids = [
        rng.choice([None, 7]) if row % 23 == 0 else 100 - row
        for row in range(len(texts))
    ]
    result_df = jaccard_join(
        documents(spark, texts, ids), percent / 100, width, block_shingles
    )
    assert_same_rows(result_df, reference_jaccard_join(ids, texts, percent, width))


def test_keeps_one_document_per_component_and_preserves_schema(spark):
    text = generate_text(random.Random(0), 100)
    rows = [
        (3, text),
        (1, f"{text} x"),
        (1, f"{text} x"),
        (2, text),
        (4, "alone"),
        (5, None),
        (6, None),
        (None, "x"),
    ]
    ids, texts = zip(*rows)
    df = with_clashing_columns(documents(spark, texts, ids))
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [rows[1], *rows[4:]])


def test_pages_from_one_template_are_joined_as_a_single_set(spark):
    template = generate_text(random.Random(1), 80)
    pages_df = spark.range(30_000).selectExpr(
        "id AS doc_id", f"concat('{template} page', id) AS text"
    )
    # With one set per block, comparing the pages pairwise would create about half a billion tasks.
    result_df = jaccard_join(
        pages_df.union(documents(spark, [template], [-1])), block_shingles=1
    )
    assert_same_rows(
        result_df.groupBy("component_id", "n_links").count(), [(-1, 30_000, 30_001)]
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_clusters_with_outliers_match_brute_force(spark, count_links):
    rng = random.Random(5)
    base_text = generate_text(rng, 150)
    # Two of the clusters overlap at their edges, and each ranges from exact duplicates to texts below the threshold.
    originals = [
        base_text,
        apply_random_edits(rng, base_text, 5),
        generate_text(rng, 40),
    ]
    texts = [
        apply_random_edits(rng, rng.choice(originals), rng.randrange(7))
        for _ in range(700)
    ]
    result_df = jaccard_join(
        documents(spark, texts), block_shingles=25_000, count_links=count_links
    )
    assert_same_rows(
        result_df,
        [
            row if count_links else row[:3]
            for row in reference_jaccard_join(range(len(texts)), texts)
        ],
    )


@pytest.mark.parametrize(("count_links", "edits"), [(True, 2), (False, 4)])
def test_skips_pairwise_comparison_within_dense_cluster(
    spark, monkeypatch, count_links, edits
):
    rng = random.Random(6)
    original = generate_text(rng, 200)
    texts = [original, *(apply_random_edits(rng, original, edits) for _ in range(1500))]
    block_counts = []
    original_forests = join_module._forests

    def forests_spy(tiles, threshold):
        block_counts.append(tiles.where("high_block > 0").count())
        return original_forests(tiles, threshold)

    monkeypatch.setattr(join_module, "_forests", forests_spy)
    result_df = jaccard_join(
        documents(spark, texts), block_shingles=25_000, count_links=count_links
    )
    assert_same_rows(
        result_df.drop("doc_id", "n_shingles").distinct(),
        [(0, 1500) if count_links else (0,)],
    )
    assert block_counts == [0]


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_flags_documents_that_only_share_a_passage_as_singletons(spark):
    rng = random.Random(3)
    passage = generate_text(rng, 50)
    df = documents(
        spark,
        [f"{passage} {generate_text(rng, 300)}" for _ in range(30)] + [passage] * 2,
    )
    assert {
        row.doc_id
        for row in loners.flag_singletons(df, 5, Fraction(4, 5))
        .where("NOT is_loner")
        .collect()
    } == {30, 31}


SETS_STRATEGY = st.lists(
    st.sets(st.sampled_from([0, 1, 2, 63, 64, 65, 130, 199]), min_size=1),
    min_size=1,
    max_size=12,
)


@settings(deadline=None, database=None)
@given(
    SETS_STRATEGY,
    SETS_STRATEGY,
    st.sets(st.sampled_from([0, 2, 64, 130])),
    st.fractions("1/10", 1, max_denominator=10),
)
def test_trie_reports_each_pair_at_its_first_common_token(
    indexed, probes, excluded_tokens, threshold
):
    sides = [
        [OrderedSet(np.array(sorted(tokens)), len(tokens)) for tokens in side]
        for side in (indexed, probes)
    ]
    joined = tree_join(
        *sides, ~np.isin(np.arange(200), list(excluded_tokens)), threshold
    )
    assert sorted(
        (member, probe) for member, matches in joined for probe in matches
    ) == [
        (i, j)
        for (i, a), (j, b) in itertools.product(enumerate(indexed), enumerate(probes))
        if len(a & b) >= threshold * len(a | b) and min(a & b) not in excluded_tokens
    ]


def test_trie_stores_shared_prefix_once():
    root = build_tree(
        [
            OrderedSet(np.array(tokens), len(tokens))
            for tokens in ([1, 2, 3, 9], [1, 2], [1, 2, 3, 4])
        ]
    )
    assert (root.edge.tolist(), root.longest_rest, root.smallest_size) == ([1, 2], 2, 2)
    assert sorted(child.edge.tolist() for child in root.children) == [[], [3]]


def test_path_and_star_graphs_each_form_one_component(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in itertools.pairwise(path)] + [
        (999, leaf) for leaf in range(500, 600)
    ]
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 500) for node in [*range(501, 600), 999]
    ]
    assert_same_rows(
        connected_components(create_local_table(spark, edges, "node long, root long")),
        expected,
    )


def test_query_on_sample_tables(spark, odd_dir):
    pdf = pd.read_parquet(f"{odd_dir}/documents.parquet")
    assert_same_rows(
        queries.near_duplicate_groups(spark, odd_dir),
        reference_jaccard_join(pdf.doc_id.tolist(), pdf.text),
    )
