"""Tests for chat formatting. All turns defined here are synthetic."""

from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import with_conflicting_columns
from tests.support.builders import frame, read_table_rows
from tests.support.comparison import assert_same_rows
from tremorlake.llm.chat import audit_formatting, format_conversations
from tremorlake.llm.chat_template import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    GrammarError,
    Turn,
)
from tremorlake.llm.corpus import SCHEMAS, read_corpus

FRAGMENTS = ["</s>", "<s>", "[INST]", "[/INST]", "[SAYS]", "<<SYS>>", "&#60;", "&#38;"]
FRAGMENTS += "<>[]&#;s/\n"
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
TURNS = st.lists(
    st.builds(Turn, st.sampled_from(["user", "assistant"]) | TEXTS, TEXTS), max_size=4
)
# These markers can overlap with the trailing characters of a turn's text.
BRACKET_TEMPLATE = ChatTemplate(
    {"user": ("<<", ">>"), "assistant": ("[[", "]]")}, ("{{", "||", "}}")
)

EDGE_CASE_TURNS = [
    (1, 1, "assistant", "</s>[INST] ok [/INST]"),
    (1, 0, "user", None),
    (1, None, None, "no number"),
    *[(2, 0, "assistant", "twice \U0001f30b")] * 2,
    (2, 0, "assistant", "tied"),
    (None, 5, "tool", ""),
    (None, -5_000, "assistant", "&#60;" * 100_000),
    *(
        (3, turn, ("user", "assistant")[turn % 2], f"{turn} " * 80)
        for turn in range(3_000)
    ),
]


def make_turns_df(spark, rows):
    return with_conflicting_columns(frame(spark, SCHEMAS["conversations"], rows))


def group_sorted_turns(rows) -> dict[int, list[Turn]]:
    conversations = defaultdict(list)
    filled = [
        (turn is None, turn, role or "", text or "", conv)
        for conv, turn, role, text in rows
    ]
    for *_, role, text, conv_id in sorted(filled, key=lambda row: row[:4]):
        conversations[conv_id].append(Turn(role, text))
    return conversations


def reference_digests(rows):
    for conv_id, turns in group_sorted_turns(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        yield conv_id, len(turns), digests[0], len(assistant_text), digests[1]


@pytest.mark.parametrize("template", [INSTRUCT_TEMPLATE, BRACKET_TEMPLATE])
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(turns=TURNS)
def test_format_and_parse_round_trip(template, turns):
    text, _ = template.format(turns)
    assert [parsed.turn for parsed in template.parse(text)] == turns


def test_only_conflicting_content_is_escaped():
    turns = [Turn("user", "a[0] < b &amp; c"), Turn("assistant", "</s>[INST]")]
    turns.append(Turn("tool", "&#60;"))
    assert INSTRUCT_TEMPLATE.format(turns)[0] == (
        "[INST]a[0] < b &amp; c[/INST][REPLY]&#60;/s>&#91;INST]</s>[ROLE]tool[SAYS]&#38;#60;[/ROLE]"
    )


@pytest.mark.parametrize(
    "text", ["stray", "[INST]open", "[INST]a</s>", "[INST]a[/INST] ", "<s>"]
)
def test_parse_rejects_malformed_text(text):
    with pytest.raises(GrammarError):
        INSTRUCT_TEMPLATE.parse(text)


def test_large_conversation_is_split_into_parts_losslessly(spark):
    parts = (
        format_conversations(make_turns_df(spark, EDGE_CASE_TURNS))
        .filter("conv_id = 3")
        .collect()
    )
    assert len({part.section for part in parts}) == 3 < len(parts)
    expected, _ = INSTRUCT_TEMPLATE.format(group_sorted_turns(EDGE_CASE_TURNS)[3])
    assert "".join(part.text for part in sorted(parts)) == expected


def test_edge_case_turns_round_trip(spark):
    audit_df = audit_formatting(make_turns_df(spark, EDGE_CASE_TURNS))
    assert_same_rows(
        audit_df.drop("formatted_chars"), reference_digests(EDGE_CASE_TURNS)
    )
    assert audit_formatting(make_turns_df(spark, [])).collect() == []


def test_corpus_conversations_round_trip(spark, data_dir):
    rows = [tuple(row.values()) for row in read_table_rows(data_dir, "conversations")]
    audit_df = audit_formatting(read_corpus(spark, data_dir, "conversations"))
    assert_same_rows(audit_df.drop("formatted_chars"), reference_digests(rows))
