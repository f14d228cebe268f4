"""Extract name/literal pairs from source code, configuration files and surrounding prose.

A single lenient lexer handles the assignment syntax common to most languages:

    name = "x"    name: x    name := 'x'    "name" => "x"    name: str = "x"    table["name"] = "x"
    --name x      <name>x</name>      setName("x")      define("name", "x")      key="name" value="x"
    #define NAME "x"      ENV NAME x      char name[] = "x"      scheme://user:x@host/?name=x

A value may be a YAML block scalar, a lookup default, or a concatenation of literals and previously assigned names,
including ``$name``, ``"${name}"``, ``Owner.name`` and YAML aliases. Constants are propagated, so a literal is reported
under every name it flows into. Strings, blocks and URLs are lexed recursively, since they often contain settings too.
"""

import re
from collections import ChainMap
from typing import NamedTuple

_IDENTIFIER = r"[A-Za-z_][\w.-]*+"
_OPTIONAL_SPACE = r"[ \t]*+"

_URL_TARGET = re.compile(
    rf""":// (?P<user>[^\s/:@"']*+) : (?=[^\s/@"']++@) | [?&] (?P<parameter>{_IDENTIFIER}) = (?!["'])""",
    re.ASCII | re.VERBOSE,
)

_TARGET = re.compile(
    rf"""
    (?<![\w.-]) (?:
        (?i:name|key) ["']? {_OPTIONAL_SPACE} [:=] {_OPTIONAL_SPACE} ["']? (?P<labelled>{_IDENTIFIER}) ["']? ,? \s*+
            ["']? (?i:value) ["']? {_OPTIONAL_SPACE} [:=]
      | --(?P<option>{_IDENTIFIER}) (?: = | [ ](?!-) )
      | (?: \#define | ENV ) [ \t]++ (?P<directive>{_IDENTIFIER}) [ \t]++ (?![:=])
      | (?: var | const ) [ ] (?P<declared>{_IDENTIFIER}) [ ] string {_OPTIONAL_SPACE} =
      | (?P<typed>{_IDENTIFIER}) {_OPTIONAL_SPACE} : {_OPTIONAL_SPACE} &?(?:[Ss]tr(?:ing)?|bytes|Final|Optional) [\w\[\]?]*+ {_OPTIONAL_SPACE} =(?!=)
      | (?:-D)? (?P<assigned>{_IDENTIFIER}) (?: ["']\]? | \[\d*+\] )? {_OPTIONAL_SPACE} (?: := | => | =(?!=) | :(?![:/]) )
    )
    | \bset_?(?P<setter>\w++) \(
    | \( {_OPTIONAL_SPACE} ["'] (?P<argument>{_IDENTIFIER}) ["'] {_OPTIONAL_SPACE} ,
    | < (?P<element>{_IDENTIFIER}) >
    | {_URL_TARGET.pattern}
    """,
    re.ASCII | re.VERBOSE,
)

# Optional prefix before a value: a YAML anchor, an HTTP auth scheme, a lookup call up to its default, or a parenthesis.
_VALUE_PREFIX = re.compile(
    rf"""
    {_OPTIONAL_SPACE} (?:
        & (?P<anchor>{_IDENTIFIER}) [ ]
      | (?: Bearer | Basic ) [ ]
      | (?:\w++\.)*+ (?: getenv | get | env | fetch ) \( {_OPTIONAL_SPACE} ["'] (?P<key>{_IDENTIFIER}) ["'] {_OPTIONAL_SPACE} ,
      | (?P<bracket>\() \s*+ (?=["']) (?! .{_IDENTIFIER}["'] {_OPTIONAL_SPACE} , )
    )?
    """,
    re.ASCII | re.VERBOSE,
)

_TERM = re.compile(
    rf"""
    {_OPTIONAL_SPACE} (?:
        "? \$\{{ (?P<variable>{_IDENTIFIER}) :[-=]? (?P<default>[^\s{{}}]*+) \}} "?
      | [bfru]? (?: "{{3}} (?P<long_double>[^"]*+) "{{3}}
                  | '{{3}} (?P<long_single>[^']*+) '{{3}}
                  | " (?P<double>(?:[^"\\\n]|\\.)*+) "
                  | ' (?P<single>(?:[^'\\\n]|\\.)*+) '
                  | ` (?P<template>[^`\n]*+) ` )
      | (?P<bare> (?: \$\{{ {_IDENTIFIER} \}} | [^\s"'`,;<>()\[\]{{}}] )++ ) (?P<call>[(\[])?
    ) (?P<plus> {_OPTIONAL_SPACE} (?: [+.] | \|\| | \?\? | or(?=[ ]["']) ) (?=[ \t"']) )?
    """,
    re.ASCII | re.VERBOSE,
)
_TERM_FORMS = (
    "default",
    "long_double",
    "long_single",
    "double",
    "single",
    "template",
    "bare",
)

_YAML_BLOCK_SCALAR = re.compile(
    rf"{_OPTIONAL_SPACE}[|>][+-]?\r?\n(?P<indent> ++)(?P<lines>[^\r\n]*+(?:\r?\n(?P=indent)[^\r\n]*+)*+)"
)
_NEXT_STRING = re.compile(r"""\s*+(?=["'])""")
_REFERENCE = re.compile(rf"\$?\{{({_IDENTIFIER})\}}|\$({_IDENTIFIER})", re.ASCII)
_ATTRIBUTE = re.compile(r"(?:[A-Za-z_]++\.)++([A-Za-z_]++)")

# Within a URL, a value ends at the next separator.
_URL_VALUES = {
    "user": re.compile("[^@]*+"),
    "parameter": re.compile(r"""[^\s&#"'`<>()]*+"""),
}

# Inside a call, an unquoted token is always a variable, not a literal.
_CALL_FORMS = ("setter", "argument")


class Literal(NamedTuple):
    """The span of a literal in the source text, excluding quotes."""

    start: int
    end: int
    quoted: bool


class Assignment(NamedTuple):
    """An assignment's target names, its literals, and the indices of the earlier assignments it references."""

    names: list[str]
    literals: list[Literal]
    sources: list[int]


def parse_assignments(text: str) -> list[Assignment]:
    """Return all assignments in ``text`` in order, skipping any other content."""
    assignments = []
    _Scope(text, len(text), assignments, ChainMap(), in_block=False).read(0)
    return assignments


class _Scope(NamedTuple):
    """A lexical scope over the text or one of its literals, up to ``end``. Names assigned in it are local to it."""

    text: str
    end: int
    found: list[Assignment]
    latest: ChainMap[str, int]
    in_block: bool

    def read(self, position: int) -> None:
        """Parse assignments starting at ``position`` and append them to ``found``."""
        while target := _TARGET.search(self.text, position, self.end):
            position = (
                self._read_url_part(target)
                if target.lastgroup in _URL_VALUES
                else self._read_assignment(target)
            )

    def _read_url_part(self, target: re.Match) -> int:
        """Record a URL password or query parameter and return its end offset."""
        is_password = target.lastgroup == "user"
        assignment = Assignment(
            ["password" if is_password else target["parameter"]], [], []
        )
        value = _URL_VALUES[target.lastgroup].match(
            self.text, target.end(), target.endpos
        )
        self._take(assignment, Literal(*value.span(), quoted=is_password))
        self.found.append(assignment)
        return value.end()

    def _read_assignment(self, target: re.Match) -> int:
        """Record an assignment and any nested in its literals, and return its end offset."""
        assignment = Assignment([target[target.lastgroup]], [], [])
        # Blocks and quote styles cannot nest within themselves, so each character is scanned only a few times.
        if block := not self.in_block and _YAML_BLOCK_SCALAR.match(
            self.text, target.end(), self.end
        ):
            position = block.end()
            self._take(assignment, Literal(*block.span("lines"), quoted=True))
        else:
            position = self._read_value(
                assignment, target.end(), in_call=target.lastgroup in _CALL_FORMS
            )
        self.latest[assignment.names[0]] = len(self.found)
        self.found.append(assignment)
        for start, end, quoted in assignment.literals:
            if quoted:
                _Scope(
                    self.text,
                    end,
                    self.found,
                    self.latest.new_child(),
                    self.in_block or bool(block),
                ).read(start)
            else:
                while url_target := _URL_TARGET.search(self.text, start, end):
                    start = self._read_url_part(url_target)
        return position

    def _read_value(self, assignment: Assignment, position: int, in_call: bool) -> int:
        """Parse the terms at ``position`` into ``assignment`` and return their end offset."""
        prefix = _VALUE_PREFIX.match(self.text, position, self.end)
        if prefix["key"]:
            assignment.names.append(prefix["key"])
        position = prefix.end()
        while term := _TERM.match(self.text, position, self.end):
            if term["call"]:
                # Only the callee name and its arguments can contain another target.
                return max(
                    position,
                    *(
                        self.text.rfind(separator, position, term.end())
                        for separator in ":="
                    ),
                )
            form, position = (
                next(name for name in _TERM_FORMS if term[name] is not None),
                term.end(),
            )
            value = term[form]
            self._refer(assignment, term["variable"])
            if form != "bare":
                self._take(assignment, Literal(*term.span(form), quoted=True))
            elif value in self.latest:
                self._refer(assignment, value)
            elif attribute := _ATTRIBUTE.fullmatch(value):
                self._refer(assignment, attribute[1])
            elif _REFERENCE.fullmatch(value) or not (in_call or prefix["key"]):
                self._take(assignment, Literal(*term.span(form), quoted=False))
            if next_string := prefix["bracket"] and _NEXT_STRING.match(
                self.text, position, self.end
            ):
                position = next_string.end()
            elif not term["plus"]:
                break
        if prefix["anchor"]:
            self.latest[f"*{prefix['anchor']}"] = len(self.found)
        return position

    def _take(self, assignment: Assignment, literal: Literal) -> None:
        """Record a literal and the variables it interpolates. A lone variable reference is not recorded as a literal."""
        value = self.text[literal.start : literal.end]
        for braced_name, bare_name in _REFERENCE.findall(value):
            self._refer(assignment, braced_name or bare_name)
        if value and not _REFERENCE.fullmatch(value):
            assignment.literals.append(literal)

    def _refer(self, assignment: Assignment, name: str | None) -> None:
        if name in self.latest:
            assignment.sources.append(self.latest[name])
