"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from shelfcast.sources.tables import create_local_table

# Names that the operators use for their output and intermediate columns.
CLASHING_NAMES = (
    "score spans size taken target shard slot bucket draw band ring document original hits digest label "
    "ballot rows bytes n_words contaminated component_id is_loner stays part content has_words laps _salt a.b"
).split()


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 3000) -> str:
    """Generate random lowercase words, with frequencies skewed toward the start of the vocabulary."""
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        str(word_id).translate(str.maketrans("0123456789", "ghjklmnpqr"))
        for word_id in word_ids
    )


def documents(spark, texts, ids=None) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs from 0 unless `ids` is given."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_local_table(spark, rows, "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' own, plus a map column, which does not support equality."""
    extra_columns = [
        lit("mine").alias(name) for name in CLASHING_NAMES if name not in df.columns
    ]
    return df.select("*", *extra_columns, create_map(lit(1), lit(2)).alias("notes"))
