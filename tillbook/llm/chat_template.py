"""Chat template rendering, parsing and escaping, based on this grammar:

    conversation = begin turn*
    turn         = open(role) content close(role)
                 | role_open content role_close content turn_close      (any other role)

Content never contains a control string. Within content, ``&#N;`` is the escape sequence for the
character with code point N.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import permutations
from typing import NamedTuple


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A turn with the ``start`` and ``end`` code point offsets of its rendered text."""

    turn: Turn
    start: int
    end: int


class ChatParseError(ValueError):
    """Raised when text does not match the template grammar or fails round-trip validation."""


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format defined by its control strings.

    ``marks`` maps each role with dedicated delimiters to its opening and closing control strings.
    """

    begin: str
    marks: Mapping[str, tuple[str, str]]
    role_open: str = "[ROLE]"
    role_close: str = "[/ROLE]"
    turn_close: str = "[/TURN]"

    def __post_init__(self) -> None:
        controls = self.control_strings
        if any(a in b for a, b in permutations(controls, 2)):
            raise ValueError("no control string may be empty or part of another")
        if any(control[0] in "&#0123456789;" for control in controls):
            raise ValueError(
                "no control string may start with a character of an escape"
            )
        if len({*self._role_of, self.role_open, self.begin}) != len(self.marks) + 2:
            raise ValueError("every role needs an opening string of its own")

    @cached_property
    def control_strings(self) -> list[str]:
        delimiters = [delimiter for pair in self.marks.values() for delimiter in pair]
        return sorted(
            {self.begin, self.role_open, self.role_close, self.turn_close, *delimiters}
        )

    def parse(self, formatted: str) -> list[ParsedTurn]:
        """Parse formatted text into turns in a single pass, unescaping their content."""
        if not formatted.startswith(self.begin):
            raise ChatParseError(f"{self.begin} is missing")
        parsed, pos = [], len(self.begin)
        while pos < len(formatted):
            opening = self._control.match(formatted, pos)
            if opening and opening[0] in self._role_of:
                role = self._role_of[opening[0]]
                start = opening.end()
                closing = self.marks[role][1]
            elif opening and opening[0] == self.role_open:
                role, end = self._content(formatted, opening.end(), self.role_close)
                start = end + len(self.role_close)
                closing = self.turn_close
            else:
                raise ChatParseError(f"no turn starts at {pos}")
            text, end = self._content(formatted, start, closing)
            parsed.append(ParsedTurn(Turn(role, text), start, end))
            pos = end + len(closing)
        return parsed

    def render(self, turns: Sequence[Turn]) -> tuple[str, list[ParsedTurn]]:
        """Render ``turns`` losslessly, returning the text and its :meth:`parse` result.

        Each turn is first rendered unescaped, then parsed and compared with its source. It is
        escaped only if that round trip fails, with broader escaping on each retry.
        """
        formatted = self.begin + "".join(map(self._faithful, turns))
        parsed = self.parse(formatted)
        if [span.turn for span in parsed] != list(turns):
            raise ChatParseError("the turns do not survive a round trip together")
        return formatted, parsed

    def unescape(self, content: str) -> str:
        """Decode the escape sequences in ``content``."""
        return self._escape.sub(lambda match: chr(int(match[1])), content)

    def _content(self, formatted: str, start: int, closing: str) -> tuple[str, int]:
        match = self._control.search(formatted, start)
        if not match or match[0] != closing:
            raise ChatParseError(f"the content at {start} does not end with {closing}")
        return self.unescape(formatted[start : match.start()]), match.start()

    def _faithful(self, turn: Turn) -> str:
        for pattern in (None, *self._conflicts):
            rendered = self._written(turn, pattern)
            try:
                if [span.turn for span in self.parse(self.begin + rendered)] == [turn]:
                    return rendered
            except ChatParseError:
                continue
        raise ChatParseError(
            "a turn does not survive a round trip, however it is escaped"
        )

    def _written(self, turn: Turn, pattern: re.Pattern | None) -> str:
        role, text = turn
        if pattern:
            role, text = (
                pattern.sub(lambda match: f"&#{ord(match[0])};", field)
                for field in turn
            )
        default_delimiters = self.role_open + role + self.role_close, self.turn_close
        opening, closing = self.marks.get(turn.role, default_delimiters)
        return opening + text + closing

    @cached_property
    def _role_of(self) -> dict[str, str]:
        return {opening: role for role, (opening, _) in self.marks.items()}

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self.control_strings)))

    @cached_property
    def _escapable(self) -> str:
        return "".join(sorted({"&", *(control[0] for control in self.control_strings)}))

    @cached_property
    def _escape(self) -> re.Pattern:
        return re.compile(
            f"&#({'|'.join(str(ord(char)) for char in self._escapable)});"
        )

    @cached_property
    def _conflicts(self) -> list[re.Pattern]:
        """Patterns for the characters to escape, from narrowest to broadest.

        They match the first character of a control string, then also that of an escape sequence,
        and finally every escapable character.
        """
        control = self._control.pattern
        escape = self._escape.pattern
        patterns = (
            f"(?={control}).",
            f"(?={control}|{escape}).",
            f"[{re.escape(self._escapable)}]",
        )
        return [re.compile(pattern, re.DOTALL) for pattern in patterns]


INSTRUCT = ChatTemplate(
    begin="<s>",
    marks={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
)
