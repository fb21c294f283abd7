"""Detect and redact PII in a corpus.

Regex matches are always retained, and the tagger contributes additional spans. The tagger runs on
the full text of every document. Its few thousand weights are serialized with each task, and no
shuffle is required.
"""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    isnotnull,
    lit,
    pmod,
    substring,
    when,
)

from tremorlake.llm.corpus import sample_by_id
from tremorlake.llm.pii.examples import generate_synthetic_examples
from tremorlake.llm.pii.network import Network
from tremorlake.llm.pii.patterns import PII_KINDS, Span, is_plausible, pattern_spans
from tremorlake.llm.pii.runs import find_values_in_runs
from tremorlake.llm.pii.tagger import fit_tagger, tag_spans
from tremorlake.llm.tasks import map_texts

MAX_PASSAGES = 2_000
PASSAGE_CHARS = 600
NUM_EXAMPLES = 10_000

_REST_OF_WORD = re.compile(r"(?:[^\W_]|(?<=\d)[.-](?=\d))*+")
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)


def fit_corpus_tagger(
    documents: DataFrame,
    max_passages: int = MAX_PASSAGES,
    num_examples: int = NUM_EXAMPLES,
) -> Network:
    """Train a tagger on synthetic PII inserted into at most ``max_passages`` sampled passages.

    To train on hand-labelled spans, call :func:`fit_tagger` instead. If the corpus is empty, a few
    built-in sentences provide the only context for the synthetic values.
    """
    num_offsets = greatest(F.length("text") - PASSAGE_CHARS, lit(1))
    passage = substring("text", pmod(F.hash("doc_id"), num_offsets) + 1, PASSAGE_CHARS)
    sample = sample_by_id(
        documents.select("doc_id", passage.alias("passage")), max_passages
    )
    return fit_tagger(
        generate_synthetic_examples(
            [row.passage or "" for row in sample.collect()], num_examples
        )
    )


def personal_data_span_column(text: Column | str, tagger: Network) -> Column:
    """Return an array column of PII spans, sorted by kind and then by start offset.

    Offsets are in code points. A null or empty text produces an empty array.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            _detect_spans(texts.to_pylist(), tagger), pa.list_(_SPAN_ARROW_TYPE)
        )

    return map_texts(text, detect_batch, _SPANS_SCHEMA)


def find_personal_data(documents: DataFrame, tagger: Network) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, including duplicates, and no other columns."""
    return documents.select(
        "doc_id", personal_data_span_column("text", tagger).alias("spans")
    )


def redact_personal_data(documents: DataFrame, tagger: Network) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Null text stays null, ``n_chars``
    is recomputed if present, and all other columns are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        return pa.array(
            map(_redact_text, texts, _detect_spans(texts, tagger)), pa.string()
        )

    redacted_text = when(isnotnull("text"), map_texts("text", redact_batch, "string"))
    redacted = documents.withColumn("text", redacted_text)
    if "n_chars" not in documents.columns:
        return redacted
    length = F.length("text").cast(documents.schema["n_chars"].dataType)
    return redacted.withColumn("n_chars", coalesce(length, "n_chars"))


def _detect_spans(texts: Sequence[str], tagger: Network) -> Iterator[list[tuple]]:
    for text, tagged_spans in zip(texts, tag_spans(tagger, texts)):
        regex_spans = pattern_spans(text)
        spans = [(*span, True) for span in regex_spans]
        spans += [
            (*span, False)
            for span in _additional_tagger_spans(text, tagged_spans, regex_spans)
        ]
        yield sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span[1]))


def _additional_tagger_spans(
    text: str, tagged_spans: Sequence[Span], regex_spans: Sequence[Span]
) -> Iterator[Span]:
    """Yield the tagger's spans that are plausible and not already detected.

    Only a secret may overlap a regex match, since its digits can be mistaken for a card number.
    Rejected spans are searched again because they may contain several adjacent values.
    """
    if not tagged_spans:
        return
    covered_mask = bytearray(len(text))
    rejected_spans = []
    for _, start, end in regex_spans:
        covered_mask[start:end] = b"\1" * (end - start)
    for span in _expand_to_word_boundaries(text, tagged_spans):
        kind, start, end = span
        is_covered = (all if kind == "secret" else any)(covered_mask[start:end])
        if is_covered or not is_plausible(kind, text[start:end]):
            rejected_spans.append(span)
        else:
            covered_mask[start:end] = b"\1" * (end - start)
            yield span
    yield from find_values_in_runs(text, rejected_spans, covered_mask)


def _expand_to_word_boundaries(
    text: str, tagged_spans: Sequence[Span]
) -> Iterator[Span]:
    """Trim surrounding punctuation from each span and expand it to whole words and numbers."""
    cursor = 0
    for kind, start, end in tagged_spans:
        start = max(start, cursor)
        while start < end and not (text[start].isalnum() or text[start] in "(+"):
            start += 1
        while start < end and not text[end - 1].isalnum():
            end -= 1
        if start >= end:
            continue
        while start > cursor and text[start - 1 : start + 1].isalnum():
            start -= 1
        cursor = _REST_OF_WORD.match(text, end).end()
        yield Span(kind, start, cursor)


def _redact_text(text: str, spans: Sequence[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
