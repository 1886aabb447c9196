"""Test the PII tagger against reference regexes and exhaustive enumeration of labellings. All PII is synthetic."""

import hashlib
import itertools
import random
import re
import time

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.personal_data import PersonalDataTagger
from shelfcast.llm.personal_examples import inject_synthetic_pii
from shelfcast.llm.personal_patterns import find_base_spans
from shelfcast.llm.semi_markov import Segments, SemiMarkovModel
from tests.llm.corpora import documents, generate_text, with_clashing_columns
from tests.support import assert_same_rows


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return 12 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
]


def plain_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, is_valid) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(0)
    texts = [
        ". ".join(generate_text(rng, rng.randint(1, 9)).capitalize() for _ in range(9))
        for _ in range(300)
    ]
    return PersonalDataTagger.from_corpus(
        with_clashing_columns(documents(spark, [*texts, None, ""]))
    )


@settings(deadline=None, database=None, max_examples=1500)
@given(
    st.lists(
        st.sampled_from(
            "a|@|@b.c|.|1.|0255.|256.|1.2.3|0000|4242|4242 4242|7|+1| |-|(|)|é|٣".split(
                "|"
            )
        )
    )
)
def test_base_spans_match_reference_regexes(fragments):
    assert [
        span[:3] for span in find_base_spans("".join(fragments * 2))
    ] == plain_spans("".join(fragments * 2))


@pytest.mark.parametrize("seed", range(8))
def test_viterbi_and_forward_backward_match_exhaustive_enumeration(seed):
    rng = np.random.default_rng(seed)
    bounds = [
        (start, end)
        for start in range(6)
        for end in range(start + 1, min(start + 4, 7))
    ]
    segments = Segments(*np.array(bounds).T, np.arange(len(bounds))[:, None])
    model = SemiMarkovModel(
        rng.normal(-1, 2, (len(bounds), 2)), rng.normal(size=(2, 2))
    )

    def enumerate_labellings(position):
        yield []
        for (start, end), kind in itertools.product(bounds, range(2)):
            if start >= position:
                yield from (
                    [(start, end, kind), *rest] for rest in enumerate_labellings(end)
                )

    segment_totals = np.zeros((len(bounds), 2))
    transition_totals = np.zeros((2, 2))
    weights = {}
    for entities in enumerate_labellings(0):
        features = [(bounds.index(entity[:2]), entity[2]) for entity in entities]
        transitions = [
            (a[2], b[2]) for a, b in itertools.pairwise(entities) if a[1] == b[0]
        ]
        weight = np.exp(
            sum(model.weights[feature] for feature in features)
            + sum(model.touching[pair] for pair in transitions)
        )
        weights[tuple(entities)] = weight
        for totals, indices in (
            (segment_totals, features),
            (transition_totals, transitions),
        ):
            for index in indices:
                totals[index] += weight
    assert tuple(model.decode(model.hopeful(segments))) == max(weights, key=weights.get)
    for actual, expected in zip(
        model.expectations(segments), (segment_totals, transition_totals)
    ):
        assert actual == pytest.approx(expected / sum(weights.values()))


def test_predicts_span_boundaries_and_kinds_on_held_out_examples(tagger):
    rng = random.Random(99)
    texts, gold_spans = zip(
        *(inject_synthetic_pii(generate_text(rng, 30), rng) for _ in range(500))
    )
    actual, expected = (
        {(row, *span[:3]) for row, spans in enumerate(spans_per_text) for span in spans}
        for spans_per_text in (tagger.spans(pa.array(texts)), gold_spans)
    )
    assert len(actual & expected) > 0.95 * max(len(actual), len(expected))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Please ask Dr. Jane Doe about it.", [("name", "Jane Doe")]),
        ("My number is (555) 010-4477 until May", [("phone", "(555) 010-4477")]),
        (
            "was born on 03/04/1975 and moved to 12 Elm Street then",
            [("birthdate", "03/04/1975"), ("address", "12 Elm Street")],
        ),
        (
            "😀 mail jdoe [at] example [dot] com soon",
            [("email", "jdoe [at] example [dot] com")],
        ),
        ("it lists 000-12-3456 as well", [("ssn", "000-12-3456")]),
        ("version 2.4.1 came out on 03/04/1975 and cost $129.99 at 10:30", []),
    ],
)
def test_crf_detects_pii_missed_by_regexes_without_false_positives(
    tagger, text, expected
):
    assert [
        (span.kind, text[span.start : span.end])
        for span in tagger.spans(pa.array([text]))[0]
    ] == expected


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a@", "+1", "1 ", "@a-"])
def test_scans_adversarial_input_in_linear_time(tagger, unit):
    start_time = time.process_time()
    tagger.spans(pa.array([unit * 30_000 + "@"]))
    assert time.process_time() - start_time < 10


def test_scans_and_redacts_edge_case_rows(spark, tagger):
    texts = [
        None,
        "",
        "😀 " * 500_000 + "see jo@example.org now",
        "host 192.0.2.1",
        "host 192.0.2.1",
    ]
    df = with_clashing_columns(documents(spark, texts, [1, None, 2, 3, 3]))
    assert [
        [span[:3] for span in row.spans] for row in tagger.scan(df).collect()
    ] == list(map(plain_spans, texts))
    redacted = [row.text and row.text[-15:] for row in tagger.redact(df).collect()]
    assert redacted == [None, "", "see [EMAIL] now", "host [IP]", "host [IP]"]


def test_empty_table(spark):
    assert (
        PersonalDataTagger.from_corpus(documents(spark, []), examples=20)
        .scan(documents(spark, []))
        .collect()
        == []
    )


def test_query_includes_base_spans_and_does_not_flag_clean_documents(spark, odd_dir):
    pdf = pd.read_parquet(f"{odd_dir}/documents.parquet")
    expected = []
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data_findings(spark, odd_dir).collect()
    }
    for doc_id, text in zip(pdf.doc_id, pdf.text):
        spans = plain_spans(text)
        serialized = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = [sum(span[0] == rule[0] for span in spans) for rule in REFERENCE_RULES]
        expected.append(
            (doc_id, *counts, hashlib.sha256(",".join(serialized).encode()).hexdigest())
        )
        assert set(serialized) <= set(rows_by_id[doc_id].spans.split(","))
        assert not rows_by_id[doc_id].spans or re.search("[0-9]{3}|@", text) or spans
    assert_same_rows([row[:-1] for row in rows_by_id.values()], expected)
