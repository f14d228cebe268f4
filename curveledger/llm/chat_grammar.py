"""Chat template grammar: a renderer, a deterministic parser, and escaping for lossless round trips.

    turn = prefix(role) content suffix(role)
         | other_prefix content other_separator content other_suffix      for other roles; the role comes first

Content never contains a delimiter. Within content, ``&#N;`` encodes the character with code point N if it is ``&`` or
the first character of a delimiter. Each turn is rendered, parsed and compared with the original. Stricter escaping is
applied only if this round trip fails, so nearly all text stays verbatim.
"""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


class GrammarError(ValueError):
    """Raised when text is not a valid sequence of turns."""


class ChatTemplate:
    """Renders and parses conversation turns.

    ``role_delimiters`` maps each known role to its prefix and suffix. ``other`` holds the prefix, separator and suffix
    used for all other roles.
    """

    def __init__(
        self,
        role_delimiters: Mapping[str, tuple[str, str]],
        other: tuple[str, str, str],
    ):
        self._marks = dict(role_delimiters)
        self._other = other
        self._roles = {prefix: role for role, (prefix, _) in role_delimiters.items()}
        delimiters = {
            *other,
            *(delimiter for pair in role_delimiters.values() for delimiter in pair),
        }
        if len({*self._roles, other[0]}) <= len(role_delimiters) or any(
            delimiter[:1] in "&#;0123456789" for delimiter in delimiters
        ):
            raise ValueError(
                "Openings must differ, and no mark may be empty or begin like an escape."
            )
        self._control = re.compile(
            _build_alternation_pattern(
                sorted(delimiters, key=lambda delimiter: (-len(delimiter), delimiter))
            )
        )
        escapable_chars = sorted({"&", *(delimiter[0] for delimiter in delimiters)})
        self._entity = re.compile(
            _build_alternation_pattern(map(_escape_first_char, escapable_chars))
        )
        # First escape only full delimiters and escape sequences, then fall back to every character that can start one.
        self._conflicts = [
            re.compile(f"{self._control.pattern}|{self._entity.pattern}"),
            re.compile(_build_alternation_pattern(escapable_chars)),
        ]

    def render(self, turn: Turn) -> tuple[str, str, str]:
        """Return a turn's prefix, text and suffix, using the least escaping that round-trips."""
        for role, text in self._spellings(turn):
            prefix, suffix = self._marks.get(turn.role) or (
                self._other[0] + role + self._other[1],
                self._other[2],
            )
            if self.reads_back(prefix + text + suffix, [turn]):
                return prefix, text, suffix
        raise GrammarError(
            f"The template's marks cannot carry a turn of the role {turn.role!r}."
        )

    def reads_back(self, rendered: str, turns: list[Turn]) -> bool:
        """Return whether parsing ``rendered`` yields exactly ``turns``."""
        try:
            return self.parse(rendered) == turns
        except GrammarError:
            return False

    def parse(self, rendered: str) -> list[Turn]:
        """Parse rendered text into unescaped turns."""
        *contents, trailing_text = self._control.split(rendered)
        lexemes = zip(contents, self._control.findall(rendered))

        def read_until(expected: str) -> str:
            content, delimiter = next(lexemes, ("", None))
            if delimiter != expected:
                raise GrammarError(f"Expected {expected!r} and found {delimiter!r}.")
            return self.unescape(content)

        turns = []
        for leading_text, prefix in lexemes:
            if leading_text or (prefix not in self._roles and prefix != self._other[0]):
                raise GrammarError(
                    f"A turn cannot begin with {(leading_text + prefix)[:40]!r}."
                )
            role = (
                self._roles[prefix]
                if prefix in self._roles
                else read_until(self._other[1])
            )
            suffix = self._marks[role][1] if prefix in self._roles else self._other[2]
            turns.append(Turn(role, read_until(suffix)))
        if trailing_text:
            raise GrammarError(f"{trailing_text[:40]!r} follows the last turn.")
        return turns

    def unescape(self, content: str) -> str:
        """Decode the escape sequences in rendered content."""
        return self._entity.sub(lambda entity: chr(int(entity[0][2:-1])), content)

    def _spellings(self, turn: Turn) -> Iterator[Turn]:
        yield turn
        for pattern in self._conflicts:
            yield Turn(
                *(
                    pattern.sub(lambda match: _escape_first_char(match[0]), field)
                    for field in turn
                )
            )


def _escape_first_char(text: str) -> str:
    return f"&#{ord(text[0])};{text[1:]}"


def _build_alternation_pattern(literals: Iterator[str] | list[str]) -> str:
    return "|".join(map(re.escape, literals))


INSTRUCTION_TEMPLATE = ChatTemplate(
    {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    },
    other=("[ROLE]", "[SAYS]", "[/ROLE]"),
)
