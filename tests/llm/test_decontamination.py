"""Test Wu-Manber benchmark decontamination against a brute-force n-gram search."""

import hashlib
import random
import re
from collections import defaultdict

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from shelfcast.llm import queries
from shelfcast.llm.decontamination import decontaminate, find_overlaps
from shelfcast.llm.words import ALPHANUMERIC, Words
from shelfcast.llm.wu_manber import WindowSearch
from shelfcast.sources.tables import create_local_table
from tests.llm.corpora import documents, generate_text, with_clashing_columns
from tests.support import assert_same_rows

RESULT_COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_overlaps(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index[words[start : start + 13]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tokenize(text)
        hits = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    hits.update(range(start, start + length))
                    matched_ids |= ngram_index[words[start : start + length]]
        yield doc_id, len(words), len(hits), sorted(
            map(str, matched_ids - {None})
        ), 20 * len(hits) >= max(len(words), 1)


def create_benchmark_table(spark, items):
    return create_local_table(spark, items, "item_id long, text string")


@pytest.mark.parametrize("part_bytes", [2**20, 700])
def test_overlaps_match_brute_force_with_one_or_many_benchmark_parts(spark, part_bytes):
    rng = random.Random(1)
    passages = [
        generate_text(rng, num_words, 40)
        for num_words in (1, 2, 3, 5, 8, 12, 13, 14, 30, 60)
    ]
    passages += ["Ärger: x_y İ", "ho " * 20]
    items = [
        *enumerate(passages),
        (100, passages[8]),
        (9, passages[9]),
        (9, "of its own"),
        (None, "no id"),
        (7, None),
    ]
    texts = [
        None,
        "",
        "?!",
        "ÄRGER x-Y İ",
        "ärger x y İ",
        "NO ID",
        "of its",
        "own",
        "ho " * 50_000,
        passages[8],
    ]
    for _ in range(80):
        words = rng.choice(passages).split()
        start = rng.randrange(3)
        excerpt = rng.choice([" ", ", ", "\n"]).join(
            words[start : start + rng.randint(1, 40)]
        )
        texts.append(
            f"{generate_text(rng, rng.randrange(300), 40)} {excerpt.upper()} {generate_text(rng, 9, 40)}"
        )
    ids = [None, 5, 5, *range(3, len(texts))]
    result_df = find_overlaps(
        documents(spark, texts, ids),
        create_benchmark_table(spark, items),
        part_bytes=part_bytes,
    )
    assert_same_rows(
        result_df.select(RESULT_COLUMNS),
        list(reference_overlaps(zip(ids, texts), items)),
    )


def test_five_percent_threshold_is_inclusive_and_extra_columns_are_preserved(spark):
    df = with_clashing_columns(
        documents(spark, ["w " * 38 + "a b", "w " * 39 + "a b", None, None])
    )
    benchmark_df = with_clashing_columns(create_benchmark_table(spark, [(1, "A, b")]))
    assert decontaminate(df, benchmark_df).collect() == df.collect()[1:]
    result = find_overlaps(df, benchmark_df).first()
    assert (result.contaminated, result.hit_spans, result["a.b"]) == (
        True,
        [(38, 40)],
        "mine",
    )


def test_empty_tables(spark):
    assert (
        find_overlaps(
            documents(spark, []), create_benchmark_table(spark, [(1, "a")])
        ).collect()
        == []
    )
    unmatched_df = find_overlaps(
        documents(spark, ["a"]), create_benchmark_table(spark, [])
    )
    assert_same_rows(unmatched_df.select(RESULT_COLUMNS), [(0, 1, 0, [], False)])


def test_shift_table_skips_most_words_and_hash_collisions_do_not_match(monkeypatch):
    rng = random.Random(2)
    search = WindowSearch(pa.array([generate_text(rng, 30) for _ in range(50)]), 13)
    (shift_table,) = search.tables
    tokens = Words.split(pa.array([generate_text(rng, 20_000)]), ALPHANUMERIC)
    assert (
        shift_table.shifts.mean() > 10 and len(shift_table.stops(tokens.hashes())) < 200
    )

    monkeypatch.setattr(
        Words, "hashes", lambda words: (words.ends - words.starts).astype("uint64")
    )
    matches = WindowSearch(pa.array(["aa bb"]), 13).occurrences(
        Words.split(pa.array(["xx yy aa bb"]), ALPHANUMERIC)
    )
    assert matches.tolist() == [[2, 4, 0]]


def test_query_on_sample_tables(spark, odd_dir):
    rows, items = (
        pd.read_parquet(f"{odd_dir}/{name}.parquet").values[:, :2]
        for name in ("documents", "benchmark")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, ids, contaminated in reference_overlaps(rows, items)
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_overlaps(spark, odd_dir), expected)


def test_duplicate_texts_do_not_skew_partitions_when_benchmark_is_split(
    spark, as_if_large
):
    benchmark_df = create_local_table(
        spark,
        [(1, "one two"), (2, "three four"), (3, "five")],
        "item_id long, text string",
    )
    duplicates_df = with_clashing_columns(
        spark.range(2000).selectExpr(
            "id AS doc_id", "'one two three four five' AS text"
        )
    )
    result = find_overlaps(duplicates_df, benchmark_df, part_bytes=100)
    result = result.select("n_hit", spark_partition_id().alias("task")).toPandas()
    assert (
        result.n_hit.tolist() == [5] * 2000 and result.task.value_counts().max() < 1000
    )
