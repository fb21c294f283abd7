"""Split runs of adjacent PII values, such as the fields in a contact list row.

Both the tagger and the regexes merge a phone number and a following card number into one span.
The merged span fails validation, so it is segmented at word boundaries.
"""

import re
from collections.abc import Iterable, Iterator

from tremorlake.llm.pii.patterns import Span, is_plausible

_MAX_WORDS = 9
_CONTEXT_CHARS = 60
_WORD_BEFORE = re.compile(r"(?:(?<!\S)(?:\S+\s){0,3}\S*)?\Z")
_WORD_AFTER = re.compile(rf"(?:\s?\S{{1,{_CONTEXT_CHARS}}}(?!\S)){{0,4}}")
_WORD = re.compile(r"[(+\[]?\w(?:[^\s,;]*[\w)\]])?")
# Common formats for each kind, strict enough to reject a sequence of years or measurements.
_FORMAT_PATTERNS = {
    "card": re.compile(r"\d+|(?=[3-6]|2[2-7])\d{4}(?:[ .-]\d{3,6}){2,4}"),
    "ip": re.compile(r"[0-9A-Fa-f:.]+"),
    "phone": re.compile(
        r"(?:\+\d|\(\d{2,3}\))[\d ()./-]+\d|0[1-9][\d /-]+\d|\d{3}[.-]\d{3}[.-]\d{4}"
    ),
    "email": re.compile(r"[\w.-]+(?: ?[\[(](?:at|dot)[\])] ?[\w.-]+)+"),
    "secret": re.compile(r"[A-Za-z0-9_-]{16,}"),
}


def find_values_in_runs(
    text: str, tagged_spans: Iterable[Span], covered_mask: bytearray
) -> Iterator[Span]:
    """Yield the PII values in and around sorted spans, merging nearby spans into one run.

    Each span is extended by a few words on both sides, since the tagger may miss part of a value.
    Words containing a character that is set in ``covered_mask`` are excluded.
    """
    runs: list[list[int]] = []
    for _, start, end in tagged_spans:
        start = _WORD_BEFORE.search(text, max(start - _CONTEXT_CHARS, 0), start).start()
        end = _WORD_AFTER.match(text, end).end()
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    for start, end in runs:
        yield from _find_best_cover(text, start, end, covered_mask)


def _find_best_cover(
    text: str, start: int, end: int, covered_mask: bytearray
) -> Iterator[Span]:
    """Yield the plausible values that maximize character coverage of a run, in reverse order."""
    words = [word.span() for word in _WORD.finditer(text, start, end)]
    # Dynamic programming: entry n holds the maximum coverage of the first n words, and a
    # backpointer (first word index, kind) for the value that ends at the n-th word.
    coverage, backpointers = [0], [(0, None)]
    for last, (_, word_end) in enumerate(words):
        best_coverage = coverage[last]
        backpointer = (last, None)
        for first in range(last, max(last - _MAX_WORDS, -1), -1):
            if any(covered_mask[slice(*words[first])]):
                break
            value = text[words[first][0] : word_end]
            if coverage[first] + len(value) > best_coverage and (
                kind := _classify_value(value)
            ):
                best_coverage = coverage[first] + len(value)
                backpointer = (first, kind)
        coverage.append(best_coverage)
        backpointers.append(backpointer)
    num_words = len(words)
    while num_words:
        first, kind = backpointers[num_words]
        if kind:
            yield Span(kind, words[first][0], words[num_words - 1][1])
        num_words = first


def _classify_value(value: str) -> str | None:
    matching_kinds = (
        kind for kind, pattern in _FORMAT_PATTERNS.items() if pattern.fullmatch(value)
    )
    return next((kind for kind in matching_kinds if is_plausible(kind, value)), None)
