"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_documents_df, edge_case_rows, prose
from tests.support.builders import read_table_rows
from tests.support.comparison import assert_same_rows
from tremorlake.llm.corpus import read_corpus
from tremorlake.llm.pii.crf import viterbi_decode
from tremorlake.llm.pii.examples import generate_synthetic_examples
from tremorlake.llm.pii.network import Network
from tremorlake.llm.pii.patterns import Span, pattern_spans
from tremorlake.llm.pii.runs import find_values_in_runs
from tremorlake.llm.pii.spans import (
    find_personal_data,
    fit_corpus_tagger,
    redact_personal_data,
)
from tremorlake.llm.pii.tagger import tag_spans

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@.-+ (é1٣",
    "b@c.d",
    "0255",
    "256",
    "1.2.",
    "+49 30",
    "4111 1111",
    "1111-1111",
]


def reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
        luhn = sum(
            sum(map(int, str(digit * (1 + i % 2)))) for i, digit in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def score_all_paths(scores: np.ndarray, transitions: np.ndarray) -> dict[tuple, float]:
    return {
        path: scores[range(len(path)), path].sum()
        + transitions[path[:-1], path[1:]].sum()
        for path in product(range(len(transitions)), repeat=len(scores))
    }


@pytest.fixture(scope="module")
def tagger(spark, data_dir):
    return fit_corpus_tagger(read_corpus(spark, data_dir))


@settings(max_examples=1_500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert pattern_spans(text) == reference_spans(text)


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(5, 3, 40))
    transitions = rng.normal(size=(3, 3))
    scores[:, 0] += 1.5
    for window, path in enumerate(viterbi_decode(scores, transitions).T):
        path_scores = score_all_paths(scores[:, :, window], transitions)
        assert tuple(path) == max(path_scores, key=path_scores.get)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    network = Network(*(param.astype(float) for param in Network.random(3, 2, 2, rng)))
    codes = rng.integers(60, 64, (4, 2))
    tags = rng.integers(3, size=(4, 2))

    def loss(model: Network) -> float:
        total = 0.0
        for scores, path in zip(np.moveaxis(model.scores(codes), 2, 0), tags.T):
            path_scores = score_all_paths(scores, model.transitions)
            total += (
                np.logaddexp.reduce(list(path_scores.values()))
                - path_scores[tuple(path)]
            )
        return total

    for name, param, gradient in zip(
        Network._fields, network, network.gradients(codes, tags)
    ):
        delta = 1e-6 * rng.normal(size=param.shape)
        loss_plus, loss_minus = (
            loss(network._replace(**{name: param + sign * delta})) for sign in (1, -1)
        )
        assert (gradient * delta).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-5
        )


def test_tagger_exact_match_accuracy_on_held_out_examples(tagger):
    examples = generate_synthetic_examples(
        [prose(100, seed) for seed in range(50)], 1_000, seed=77
    )
    predicted = tag_spans(tagger, [text for text, _ in examples])
    assert (
        np.mean(
            [spans == expected for spans, (_, expected) in zip(predicted, examples)]
        )
        > 0.9
    )


def test_spans_are_independent_of_window_boundaries(tagger):
    secret = "9c8b45435718dcc700c184a7e303cdc64c6a8f7f"
    prefixes = [f'{prose(200, 1)[:length]} token = "' for length in range(330, 420)]
    predicted = tag_spans(
        tagger, [f'{prefix}{secret}" {prose(90, 2)}' for prefix in prefixes]
    )
    assert predicted == [
        [("secret", len(prefix), len(prefix) + len(secret))] for prefix in prefixes
    ]


def test_tagger_adds_only_secrets_and_cards_missed_by_patterns_in_corpus(
    spark, data_dir, tagger
):
    spans_by_doc = dict(
        find_personal_data(read_corpus(spark, data_dir), tagger).collect()
    )
    for row in read_table_rows(data_dir, "documents"):
        text, spans = row["text"] or "", spans_by_doc[row["doc_id"]]
        assert [span[:3] for span in spans if span.by_pattern] == reference_spans(text)
        cards = [
            number
            for number in re.finditer(r"\b\d+\b", text)
            if reference_spans(number[0])
        ]
        missed = [
            card[0]
            for card in cards
            if ("card", *card.span()) not in reference_spans(text)
        ]
        missed += re.findall(r'(?<=token = ")\w+|AKIA\w{16}|(?<=\w=)\w+', text)
        assert [
            text[span.start : span.end] for span in spans if not span.by_pattern
        ] == missed


def test_redaction_handles_edge_case_rows_and_formats_missed_by_patterns(spark, tagger):
    long_text = prose(70_000, 3)
    cases = [
        (
            "\U0001f30b mail ada.l@example.org or 10.0.0.1",
            "\U0001f30b mail [EMAIL] or [IP]",
        ),
        ("write to ada [at] example [dot] org today", "write to [EMAIL] today"),
        ("call (974) 555-3436 on 2020-03-14", "call [PHONE] on 2020-03-14"),
        ("both +4222222222222 at once", "both [PHONE] at once"),
        (f"{long_text} 4111 1111 1111 1111", f"{long_text} [CARD]"),
    ]
    input_df, expected_df = (
        make_documents_df(spark, [*edge_case_rows(), *enumerate(texts)]).selectExpr(
            "*", "length(text) n_chars"
        )
        for texts in zip(*cases)
    )
    assert_same_rows(redact_personal_data(input_df, tagger), expected_df)


@pytest.mark.parametrize(
    "values",
    [
        [
            ("phone", "+49 30 1234 5678"),
            ("card", "4111 1111 1111 1111"),
            ("phone", "974-555-3436"),
        ],
        [("card", "4111111111111111"), (None, "2020"), ("ip", "10.20.30.40")],
        [("email", "ada [at] example [dot] org"), ("secret", "9c8b45435718dcc700c1")],
        [(None, str(year)) for year in range(1990, 2030)],
        [(None, "0.5 0.25 0.75 0.125 0.375 2020-03-14 4111111111111112")],
    ],
)
def test_tagged_span_is_split_into_individual_values(values):
    text = " ".join(value for _, value in values)
    spans = find_values_in_runs(
        text, [Span("card", 0, len(text))], bytearray(len(text))
    )
    actual = [
        (kind, text[start:end])
        for kind, start, end in sorted(spans, key=lambda s: s[1])
    ]
    assert actual == [value for value in values if value[0]]


def test_partial_span_is_extended_to_full_value():
    text = "write to ada [at] example [dot] org today"
    partial_span = Span("email", text.index("at]"), text.index("] org"))
    [(_, start, end)] = find_values_in_runs(text, [partial_span], bytearray(len(text)))
    assert text[start:end] == "ada [at] example [dot] org"


def test_redacts_adjacent_values(spark, tagger):
    placeholders = {
        "+1 (706) 555-3138": "[PHONE]",
        "+49 30 1234 5678": "[PHONE]",
        "4111 1111 1111 1111": "[CARD]",
        "4012888888881881": "[CARD]",
        "10.20.30.40": "[IP]",
        "ada.l@example.org": "[EMAIL]",
    }
    triples = list(product(placeholders, (" ", ", ", "\n"), placeholders))
    input_df, expected_df = (
        make_documents_df(
            spark, enumerate(f"{prose(9, 1)} {text} {prose(9, 2)}" for text in texts)
        )
        for texts in (
            map("".join, triples),
            (placeholders[a] + sep + placeholders[b] for a, sep, b in triples),
        )
    )
    assert_same_rows(redact_personal_data(input_df, tagger), expected_df)


def test_does_not_redact_timestamps_or_isbns(spark, tagger):
    texts = [
        "it began on 2020-03-14 12:30:45 sharp",
        "see ISBN 978-3-16-148410-1 for more",
    ]
    documents = make_documents_df(spark, enumerate(texts))
    assert_same_rows(redact_personal_data(documents, tagger), documents)


def test_fits_tagger_on_empty_corpus(spark):
    empty_df = make_documents_df(spark, [])
    assert find_personal_data(empty_df, fit_corpus_tagger(empty_df)).collect() == []
