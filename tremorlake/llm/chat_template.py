"""Chat templates for rendering conversation turns as text and parsing them back."""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple


class Turn(NamedTuple):
    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A turn and the code point offsets of its content in the formatted text."""

    turn: Turn
    start: int
    end: int


class GrammarError(ValueError):
    """Raised when text cannot be parsed as turns, or a rendered turn cannot round-trip."""


class ChatTemplate:
    """Defines the markers that delimit conversation turns.

    A turn is rendered as its role's opening marker, its text and the closing marker. Roles not in
    ``roles`` use the three ``other`` markers, with the role name between the first two.
    ``reserved`` strings, such as a tokenizer's start token, must never appear in the output.

    A control string inside a turn is escaped by encoding its first character as ``&#<number>;``,
    so neither the parser nor a tokenizer treats it as a marker. Other text is left unchanged.
    """

    def __init__(
        self,
        roles: Mapping[str, tuple[str, str]],
        other: tuple[str, str, str],
        reserved: Sequence[str] = (),
    ) -> None:
        self._roles, self._other = dict(roles), other
        self._opened_by = {
            opener: (role, closer) for role, (opener, closer) in roles.items()
        }
        control_strings = {
            *other,
            *reserved,
            *(marker for pair in roles.values() for marker in pair),
        }
        control_pattern = "|".join(
            map(re.escape, sorted(control_strings, key=lambda c: (-len(c), c)))
        )
        special_chars = {
            "&",
            *(control[0] for control in control_strings),
            *(c[-1] for c in control_strings),
        }
        code_point_pattern = "|".join(str(ord(char)) for char in sorted(special_chars))
        self._control = re.compile(control_pattern)
        self._reference = re.compile(f"&#({code_point_pattern});")
        # Escape patterns from least to most aggressive: control strings, then also text that looks
        # like an escape sequence, and finally every character that could start or end a marker.
        self._escalation = [
            re.compile(pattern, re.DOTALL)
            for pattern in (
                f"(?={control_pattern}).",
                f"(?={control_pattern}|{self._reference.pattern}).",
                f"[{re.escape(''.join(sorted(special_chars)))}]",
            )
        ]

    def format(self, turns: Sequence[Turn]) -> tuple[str, list[ParsedTurn]]:
        """Render turns as text that round-trips exactly; return the text and its parsed turns."""
        for render in (self._render, self._render_safely):
            text = "".join(map(render, turns))
            if (parsed := self._read_back(text, turns)) is not None:
                return text, parsed
        raise GrammarError("the template's markers run into each other between turns")

    def parse(self, text: str) -> list[ParsedTurn]:
        """Parse formatted text into turns in a single left-to-right pass."""
        markers = self._control.finditer(text)

        def expect_marker(expected: str) -> re.Match:
            match = next(markers, None)
            if match is None or match[0] != expected:
                raise GrammarError(f"{expected!r} is missing")
            return match

        turns, position = [], 0
        for opener in markers:
            if opener.start() != position:
                break
            if opener[0] in self._opened_by:
                start, (role, closer) = opener.end(), self._opened_by[opener[0]]
            elif opener[0] == self._other[0]:
                separator = expect_marker(self._other[1])
                closer = self._other[2]
                start = separator.end()
                role = self.unescape(text[opener.end() : separator.start()])
            else:
                break
            end, position = expect_marker(closer).span()
            turns.append(
                ParsedTurn(Turn(role, self.unescape(text[start:end])), start, end)
            )
        if position != len(text):
            raise GrammarError(f"no turn starts at {position}")
        return turns

    def unescape(self, content: str) -> str:
        return self._reference.sub(lambda match: chr(int(match[1])), content)

    def _render(self, turn: Turn, escape_pattern: re.Pattern | None = None) -> str:
        role, text = turn
        if escape_pattern:
            role, text = (
                escape_pattern.sub(lambda match: f"&#{ord(match[0])};", field)
                for field in turn
            )
        if turn.role in self._roles:
            return text.join(self._roles[turn.role])
        return f"{self._other[0]}{role}{self._other[1]}{text}{self._other[2]}"

    def _render_safely(self, turn: Turn) -> str:
        """Render a turn with increasingly aggressive escaping until it round-trips."""
        for escape_pattern in (None, *self._escalation):
            text = self._render(turn, escape_pattern)
            if self._read_back(text, [turn]) is not None:
                return text
        raise GrammarError(
            f"the template cannot hold a turn of {turn.role!r} unambiguously"
        )

    def _read_back(self, text: str, turns: Sequence[Turn]) -> list[ParsedTurn] | None:
        try:
            parsed = self.parse(text)
        except GrammarError:
            return None
        return (
            parsed
            if [parsed_turn.turn for parsed_turn in parsed] == list(turns)
            else None
        )


INSTRUCT_TEMPLATE = ChatTemplate(
    roles={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    other=("[ROLE]", "[SAYS]", "[/ROLE]"),
    reserved=["<s>"],
)
