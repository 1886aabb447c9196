"""Test conversation formatting and snapshot deduplication against a brute-force reference. Test turns are synthetic."""

import random

import pandas as pd

from shelfcast.llm import chat, queries
from shelfcast.llm.chat import ChatTemplate, format_conversations
from shelfcast.sources.tables import create_local_table
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_same_rows


def create_chat_log(spark, rows):
    return create_local_table(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_drops_duplicate_and_prefix_conversations(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(chat, "BAND_BITS", 3)
    rng = random.Random(0)
    choices = [("user", "hi"), ("assistant", "hi"), ("user", "bye")]
    convs = [rng.choices(choices, k=rng.randint(1, 6)) for _ in range(200)]
    rows = [
        (conv_id, turn_number, *turn)
        for conv_id, conv in enumerate(convs)
        for turn_number, turn in zip(
            sorted(rng.sample(range(-20, 20), len(conv))), conv
        )
    ]
    expected = [
        (conv_id, len(conv), render_chatml(conv))
        for conv_id, conv in enumerate(convs)
        if convs.index(conv) == conv_id
        and not any(other != conv and other[: len(conv)] == conv for other in convs)
    ]
    result_df = format_conversations(
        create_chat_log(spark, rng.sample(rows, len(rows)) + rows[::5])
    )
    assert_same_rows(result_df.select("conv_id", "n_turns", "text"), expected)


def test_handles_nulls_ties_long_texts_and_extra_columns(spark):
    long_text = "é" * 1_000_000
    rows = [
        (1, None, "user", "last"),
        (1, 5, None, None),
        (None, 0, "user", "lost"),
        (2, 0, "user", long_text),
    ]
    rows += [
        (conv_id, 0, "user", text)
        for conv_id, texts in ((3, "ab"), (4, "ba"))
        for text in texts
    ]
    actual = {
        row.conv_id: row.text
        for row in format_conversations(
            with_clashing_columns(create_chat_log(spark, rows))
        ).collect()
    }
    assert actual.pop(3) in {
        render_chatml(("user", text) for text in texts) for texts in ("ab", "ba")
    }
    assert actual == {
        1: render_chatml([("unknown", ""), ("user", "last")]),
        2: render_chatml([("user", long_text)]),
    }


def test_trained_spans_cover_assistant_replies(spark):
    rows = [
        (1, 0, "user", "😀?"),
        (1, 1, "bot", "😀!"),
        (1, 2, "user", "and"),
        (1, 3, "bot", ""),
    ]
    result = format_conversations(
        create_chat_log(spark, rows), ChatTemplate("[", "] ", "</s>", "bot")
    ).first()
    assert result.text == "[user] 😀?</s>[bot] 😀!</s>[user] and</s>[bot] </s>"
    assert [result.text[start:end] for start, end in result.trained_spans] == [
        "😀!</s>",
        "</s>",
    ]


def test_splits_long_conversation_into_parts_and_drops_its_snapshot(spark):
    turns = [("user", str(i)) for i in range(250)]
    rows = [
        (conv_id, i, *turns[i])
        for conv_id, length in ((1, 249), (2, 250))
        for i in range(length)
    ]
    parts = (
        format_conversations(create_chat_log(spark, rows), part_turns=100)
        .orderBy("part")
        .collect()
    )
    assert [row[:3] for row in parts] == [(2, 0, 100), (2, 1, 100), (2, 2, 50)]
    assert "".join(row.text for row in parts) == render_chatml(turns)


def test_splits_null_turn_numbers_into_full_parts_in_consistent_order(spark):
    df = create_chat_log(
        spark,
        [(1, None, "user", str(i)) for i in range(250)] + [(1, 9, "system", "first")],
    )
    parts = format_conversations(df, part_turns=100).orderBy("part").collect()
    assert [row.n_turns for row in parts] == [100, 100, 51]
    assert "".join(row.text for row in parts) == format_conversations(df).first().text


def test_empty_log(spark):
    assert format_conversations(create_chat_log(spark, [])).collect() == []


def test_query_on_sample_tables(spark, sample_dir):
    pdf = pd.read_parquet(f"{sample_dir}/conversations.parquet").sort_values("turn")
    texts = {
        render_chatml(zip(turns.role, turns.text))
        for _, turns in pdf.groupby("conv_id")
    }
    expected = [
        (text,)
        for text in texts
        if not any(other != text and other.startswith(text) for other in texts)
    ]
    assert_same_rows(
        queries.formatted_chats(spark, sample_dir).select("text"), expected
    )
