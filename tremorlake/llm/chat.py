"""Format conversations as training text with round-trip validation.

Each rendered text is parsed and compared with its source turns. Turns whose content conflicts with
the template are escaped until they round-trip exactly. The loss mask is derived from that parse.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, expr, lit

from tremorlake.llm.chat_template import INSTRUCT_TEMPLATE, ChatTemplate, Turn
from tremorlake.llm.tasks import map_rows
from tremorlake.storage.scratch import materialize

TRAINED_ROLE = "assistant"
SECTION_TURNS = 1024
PART_CHARS = 250_000

_FORMATTED_SCHEMA = """conv_id bigint, section bigint, part int, text string,
    loss_spans array<struct<start: int, end: int>>"""
_DIGESTS_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint,
    loss_sha256 string, formatted_chars bigint"""


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    turns_per_section: int = SECTION_TURNS,
) -> DataFrame:
    """Render each conversation as ``text``, with ``loss_spans`` covering the assistant's content.

    A typical conversation produces one row. A very large one is partitioned across tasks in
    sections of ``turns_per_section`` turn numbers and produces several rows of complete turns;
    concatenate them by ``section`` and ``part`` to get the full text. Spans are end-exclusive code
    point offsets.

    Rows are sorted by ``turn`` with nulls last, then by role and text; duplicates are kept. A null
    role or text is treated as empty, rows with a null ``conv_id`` form a single conversation, and
    other columns are ignored.
    """

    def render_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for section_key, section_rows in groupby(rows, itemgetter(0, 1)):
            for part_index, part_turns in enumerate(
                _parts(Turn(*row[2:]) for row in section_rows)
            ):
                text, parsed = template.format(part_turns)
                loss_spans = [
                    (start, end)
                    for turn, start, end in parsed
                    if turn.role == TRAINED_ROLE
                ]
                yield *section_key, part_index, text, loss_spans

    sorted_df = (
        turns_df.select(
            "conv_id",
            _section_index(turns_per_section).alias("section"),
            "turn",
            "role",
            "text",
        )
        .fillna("", ["role", "text"])
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", asc_nulls_last("turn"), "role", "text"
        )
    )
    return map_rows(sorted_df.drop("turn"), render_partition, _FORMATTED_SCHEMA)


def audit_formatting(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    turns_per_section: int = SECTION_TURNS,
) -> DataFrame:
    """Format conversations, parse the output, and compute checksums and counts per conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256``
    hashes the unescaped text within the loss spans. Hashing is order-dependent, so the few
    multi-section conversations are repartitioned by ``conv_id``, sorted and hashed incrementally.
    """

    def compute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for *_, text, loss_spans in parts:
                parsed = template.parse(text)
                loss_text = "".join(
                    template.unescape(text[s["start"] : s["end"]]) for s in loss_spans
                )
                turns_hash.update(
                    "".join(
                        f"{role}\n{content}\n" for (role, content), _, _ in parsed
                    ).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns += len(parsed)
                loss_chars += len(loss_text)
                formatted_chars += len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    turns_df = turns_df.select("conv_id", "turn", "role", "text")
    extra_sections_df = turns_df.filter(_section_index(turns_per_section) != 0)
    split_ids_df = materialize(
        extra_sections_df.select(col("conv_id").alias("split_id")).distinct()
    )
    unsplit_df, split_df = (
        format_conversations(
            turns_df.join(split_ids_df, expr("conv_id <=> split_id"), join_type),
            template,
            turns_per_section,
        )
        for join_type in ("left_anti", "left_semi")
    )
    repartitioned_df = split_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    return map_rows(unsplit_df, compute_digests, _DIGESTS_SCHEMA).union(
        map_rows(repartitioned_df, compute_digests, _DIGESTS_SCHEMA)
    )


def _section_index(turns_per_section: int) -> Column:
    return coalesce(expr(f"turn div {turns_per_section:d}"), lit(2**63 - 1))


def _parts(turns: Iterable[Turn]) -> Iterator[list[Turn]]:
    part, n_chars = [], 0
    for turn in turns:
        part.append(turn)
        n_chars += len(turn.role) + len(turn.text) + 1
        if n_chars >= PART_CHARS:
            yield part
            part, n_chars = [], 0
    if part:
        yield part
