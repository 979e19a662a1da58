"""Parse source code and configuration assignments embedded in text, with constant folding.

Documents mix prose with fragments of many languages, so lexing restarts at every assignment instead of
assuming that quotes and brackets are balanced.
"""

import re
from dataclasses import dataclass, field
from functools import cached_property

_TARGET = re.compile(
    r"""
    # An XML element.
      <(?P<element>[A-Za-z_][\w.-]*+)> (?P<content>[^<>]*+) </(?P=element)>
    # The password in a URL.
    | :// [^\s:/@]*+ : (?P<password>[^\s/@]++) @
    # A call whose first argument names its second, such as define('NAME', ...).
    | \( \s*+ ["'] (?P<argument>[A-Za-z_][\w.-]*+) ["'] \s*+ , \s*+
    # A variable, key or flag, perhaps with a type, and its operator.
    | (?<![\w.$-]) [$-]{0,2} (?P<name>[A-Za-z_][\w.-]*+) ["']? \]?
      (?: [ \t]*+ : [ \t]*+ (?:&?str|bytes|[Ss]tring|Final|Optional)(?:\[\w++\])? (?=[ \t]*+=) )?
      [ \t]*+ (?P<operator> := | => | \+= | =(?![=~]) | :(?![:/]) ) [ \t]*+ (?:\(\s*+)?
    """,
    re.VERBOSE,
)
_OPERAND = re.compile(
    r"""
    # A string.
      [rbufRBUF@]{0,2}
      (?: "{3}(?P<long_double>.*?)"{3} | '{3}(?P<long_single>.*?)'{3} | `(?P<template>[^`]*+)`
        | "(?P<double>(?:[^"\\\n]|\\.)*+)" | '(?P<single>(?:[^'\\\n]|\\.)*+)' )
    # A shell variable.
    | \$\{(?P<reference>[\w.-]++)\}
    # A name or an unquoted value, with any Base64 padding, unless it is called, indexed or itself assigned to.
    | (?P<bare>[^\s"'`,;:=&<>(){}\[\]]++ (?:=++(?![^\s,;&"']))?+) (?! [(\[{] | [ \t]*+= | :[\s/] | (?<==)["']\w )
    """,
    re.VERBOSE | re.DOTALL,
)
_CONCATENATION = re.compile(r"[ \t]*+\+\s*+|[ \t]++\.[ \t]++|(?=\$\{)|(?<=\})(?=[\w-])")
_INTERPOLATION = re.compile(r"[$#]?\{([\w.-]++)\}|\$(\w++)")
# Cap the characters inlined per reference so that repeated doubling cannot exhaust memory.
_MAX_FOLDED_LENGTH = 256


@dataclass
class Assignment:
    """A name and its constant-folded value, built from `literals` (text spans) and `sources` (earlier assignments)."""

    name: str
    parts: list[str] = field(default_factory=list)
    quoted: bool = False
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list[int] = field(default_factory=list)

    @cached_property
    def value(self) -> str:
        return "".join(self.parts)


def parse_assignments(text: str) -> list[Assignment]:
    """Parse Python, JavaScript, Go, PHP, shell, INI, YAML, JSON and XML assignments in order of appearance."""
    return _Parser(text).parse() if any(char in text for char in "=:<(") else []


class _Parser:
    def __init__(self, text: str) -> None:
        self._text = text
        self._assignments: list[Assignment] = []
        self._latest: dict[str, int] = {}

    def parse(self) -> list[Assignment]:
        # Also match targets inside values, since connection strings and URLs contain nested assignments.
        for target in _TARGET.finditer(self._text):
            assignment = Assignment(self._name_of(target))
            if target.lastgroup in ("content", "password"):
                self._add_string(assignment, *target.span(target.lastgroup))
            else:
                if target["operator"] == "+=":
                    self._add_reference(assignment, assignment.name)
                self._add_operands(assignment, target.end())
            self._latest[assignment.name] = len(self._assignments)
            self._assignments.append(assignment)
        return self._assignments

    def _name_of(self, target: re.Match) -> str:
        """Return the target's name, resolving key-value pairs such as `name="x" value="y"` to `x`."""
        name = target["element"] or target["argument"] or target["name"] or "password"
        if (
            name.lower() == "value"
            and self._assignments
            and self._assignments[-1].name.lower() in ("name", "key")
        ):
            return self._assignments[-1].value
        return name

    def _add_operands(self, assignment: Assignment, position: int) -> None:
        """Parse concatenated strings, unquoted values and variable references, stopping at a function call."""
        while operand := _OPERAND.match(self._text, position):
            if operand["reference"]:
                self._add_reference(assignment, operand["reference"])
            elif operand["bare"]:
                names = [name.lstrip("$*") for name in operand["bare"].split("+")]
                if all(name in self._latest for name in names):
                    for name in names:
                        self._add_reference(assignment, name)
                else:
                    self._add_literal(assignment, *operand.span())
            else:
                self._add_string(assignment, *operand.span(operand.lastgroup))
            if not (concat_match := _CONCATENATION.match(self._text, operand.end())):
                break
            position = concat_match.end()

    def _add_string(self, assignment: Assignment, start: int, end: int) -> None:
        assignment.quoted = True
        for placeholder in _INTERPOLATION.finditer(self._text, start, end):
            if placeholder[1] or placeholder[2] in self._latest:
                self._add_literal(assignment, start, placeholder.start())
                self._add_reference(assignment, placeholder[1] or placeholder[2])
                start = placeholder.end()
        self._add_literal(assignment, start, end)

    def _add_literal(self, assignment: Assignment, start: int, end: int) -> None:
        if start < end:
            assignment.literals.append((start, end))
            assignment.parts.append(self._text[start:end])

    def _add_reference(self, assignment: Assignment, name: str) -> None:
        if name in self._latest:
            source = self._assignments[self._latest[name]]
            assignment.sources.append(self._latest[name])
            assignment.parts.append(source.value[:_MAX_FOLDED_LENGTH])
            assignment.quoted |= source.quoted
