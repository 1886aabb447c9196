"""Render chat logs as training text and deduplicate cumulative snapshots.

A service that logs the full conversation after every reply stores it many times, with each snapshot a
prefix of the next. A rolling hash over the turns detects these snapshots without pairwise comparison:
a conversation is superseded if its full hash equals the hash of a proper prefix of another. Detection
uses only hashes; the text is shuffled once, for rendering.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    expr,
    length,
    lit,
    md5,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.llm.tables import with_prefix_sums
from shelfcast.operators.lookups import Lookup
from shelfcast.sources.scratch import materialize

LAST_TURN = 2**63 - 1
# Prefix sums are partitioned into bands of 2**BAND_BITS turn numbers, so a conversation need not fit in one task.
BAND_BITS = 16
# The rolling hash consists of two independent sums of 64-bit hashes.
LANES = ("hash_0", "hash_1")
TURN_KEY = ("conv_id", "turn", "content")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as opening + role + separator + text + closing. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1024
) -> DataFrame:
    """Deduplicate and render the conversations in a chat log (conv_id, turn, role, text).

    A conversation is dropped if its roles and texts are a prefix of a longer one. Among identical
    conversations, the smallest ``conv_id`` is kept. Turn numbers are used only for ordering. The output
    columns are ``conv_id``, ``part``, ``n_turns``, ``text`` and ``trained_spans``: the end-exclusive code
    point ranges of the trained role's texts, including their closing delimiters. A conversation with more
    than ``part_turns`` turns is split across rows, whose texts concatenate in ``part`` order.

    Null text becomes an empty string and a null role becomes ``unknown``. Duplicate rows count once.
    Distinct rows with the same turn number are all kept and ordered deterministically by content; rows
    with a null turn number sort last. Rows with a null ``conv_id`` are dropped. Other columns are
    ignored, and empty input returns an empty result.
    """
    turns = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(LAST_TURN)).alias("turn"),
        coalesce(col("role").cast("string"), lit("unknown")).alias("role"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    turns = turns.withColumn(
        "content", unhex(md5(concat_ws(":", length("role"), "role", "text")))
    )
    hashed_df = materialize(_hash_turns(turns))

    superseded_lookup = Lookup.store(
        _find_superseded_ids(hashed_df).withColumn("superseded", lit(True)), ["conv_id"]
    )
    overflow_df = hashed_df.filter(col("position") >= part_turns)
    part_lookup = Lookup.store(
        overflow_df.select(*TURN_KEY, expr(f"position DIV {part_turns} AS part")),
        TURN_KEY,
    )
    deduped_df = part_lookup.attach(
        superseded_lookup.attach(turns).filter(col("superseded").isNull()),
        keys_from=turns,
    )

    sorted_turns = sort_array(collect_set(struct("turn", "content", "role", "text")))
    parts_df = deduped_df.groupBy("conv_id", zeroifnull("part").alias("part")).agg(
        sorted_turns.alias("turns")
    )
    return parts_df.select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        *_render_turns(col("turns"), template),
    )


def _hash_turns(turns: DataFrame) -> DataFrame:
    """Return each distinct turn with its ``position`` and (position, content) hashes, which sum to prefix hashes."""
    # Turns with a null turn number are ordered by content, so the content hash also determines their band.
    band_offset = when(
        col("turn") == LAST_TURN,
        conv(F.hex(substring("content", 1, 2)), 16, 10).cast("long"),
    )
    band = shiftright("turn", BAND_BITS) + zeroifnull(band_offset)
    keys_df = (
        turns.select(*TURN_KEY).distinct().withColumns({"band": band, "turns": lit(1)})
    )
    indexed_df = with_prefix_sums(keys_df, ["conv_id"], ["turn", "content"], ["turns"])
    hash_cols = [
        xxhash64(lit(lane), "turns_before", "content").cast("decimal(20)").alias(lane)
        for lane in LANES
    ]
    return indexed_df.select(
        *TURN_KEY, "band", col("turns_before").alias("position"), *hash_cols
    )


def _find_superseded_ids(hashed_df: DataFrame) -> DataFrame:
    """Return the ids of conversations that are a proper prefix of another or duplicate one with a smaller id."""
    rolling_df = with_prefix_sums(
        hashed_df, ["conv_id"], ["turn", "content"], LANES
    ).filter(col("position") > 0)
    prefix_hashes_df = rolling_df.select(
        *[col(f"{lane}_before").alias(lane) for lane in LANES]
    ).distinct()
    full_hashes_df = hashed_df.groupBy("conv_id").agg(
        *[F.sum(lane).alias(lane) for lane in LANES]
    )
    maximal_df = (
        full_hashes_df.groupBy(*LANES)
        .agg(F.min("conv_id").alias("conv_id"))
        .join(prefix_hashes_df, list(LANES), "left_anti")
    )
    return (
        hashed_df.filter(col("position") == 0)
        .select("conv_id")
        .join(maximal_df, "conv_id", "left_anti")
    )


def _render_turns(turns: Column, template: ChatTemplate) -> tuple[Column, Column]:
    def render_header(turn: Column) -> Column:
        return concat(lit(template.opening), turn.role, lit(template.separator))

    def render_body(turn: Column) -> Column:
        return concat(turn.text, lit(template.closing))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.length + length(render_header(turn))
        end = start + length(render_body(turn))
        extended_spans = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn.role == template.trained_role, extended_spans).otherwise(
            acc.spans
        )
        return struct(end.alias("length"), spans.alias("spans"))

    initial = expr(
        "named_struct('length', 0L, 'spans', CAST(array() AS array<struct<start: long, end: long>>))"
    )
    text = array_join(
        transform(turns, lambda turn: concat(render_header(turn), render_body(turn))),
        "",
    )
    return text.alias("text"), aggregate(
        turns, initial, accumulate_spans, lambda acc: acc.spans
    ).alias("trained_spans")
