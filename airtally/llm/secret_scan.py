"""Credential detection based on regex patterns and the variable names that values are assigned to."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from airtally.llm.assignments import Assignment, parse_assignments
from airtally.llm.columns import to_valid_utf8
from airtally.llm.tasks import add_columns

# Patterns that indicate a secret in any context, each with the minimum length of its capture group.
SHAPES = {
    "assign": (
        re.compile(
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
        ),
        8,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(r"([0-9a-f]{32,})"), 32),
}
KINDS = (*SHAPES, "literal")

# Confidence that a variable holds a secret, based on its name split into lowercase words.
_SENSITIVE_NAMES = (
    (
        1.0,
        re.compile(
            r"(password|passwd|passphrase|secret|credential)s?\b|(api|private|signing|encryption) ?key\b"
        ),
    ),
    (
        0.9,
        re.compile(
            r"token\b|(access|master|license|account|session) ?key\b|\b(pwd|authorization)\b"
        ),
    ),
    (0.7, re.compile(r"\b(pass|pw|auth|bearer|dsn)\b")),
    (0.55, re.compile(r"\b(key|salt|signature|cookie)\b")),
)
# Name suffixes that indicate metadata about a secret rather than the secret itself.
_METADATA_NAME = re.compile(
    r"\b(file|path|dir|url|uri|name|type|length|size|count|label|prompt|field|header|id)$"
)
_PLACEHOLDER = re.compile(
    r"(?i)none|null|nil|true|false|undefined|required|optional|string|change.?me|redacted|example|your[ _-].*"
    r"|<.*>|\{.*\}|%.*[%s]|\$\w+"
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PROSE = re.compile(r"(?:[^\W\d]|[.-])++[!?]?")
_FULL_CONFIDENCE_BITS = 28
_PROSE_FACTOR = 0.45
_FACTOR_PER_REFERENCE = 0.95
_RESULT_SCHEMA = "secrets array<struct<kind: string, start: long, end: long, target: string, score: double>>, redacted string"


class Secret(NamedTuple):
    """A secret's span in code points, end exclusive. `target` is the sensitive variable that a literal flows into."""

    kind: str
    start: int
    end: int
    target: str | None = None
    score: float = 1.0


def scan_secrets(
    docs: DataFrame, min_score: float = 0.5, text_column: str = "text"
) -> DataFrame:
    """Add `secrets`, the spans from `find_secrets`, and `redacted`, the text with those spans replaced by `[SECRET]`.

    Existing columns with these names are replaced. Every row, including duplicates, is scanned independently without
    truncation or a shuffle. Null text is treated as empty, and empty input returns an empty result.
    """

    def scan_batch(texts: pa.Array) -> tuple:
        contents = texts.to_pylist()
        secrets = [find_secrets(text, min_score) for text in contents]
        return secrets, list(map(_redact, contents, secrets))

    return add_columns(docs, scan_batch, [to_valid_utf8(text_column)], _RESULT_SCHEMA)


def find_secrets(text: str, min_score: float = 0.5) -> list[Secret]:
    """Return all `SHAPES` matches and literals scoring at least `min_score`, sorted by start, then by `KINDS` order.

    Spans of different kinds may overlap.
    """
    pattern_matches = [
        Secret(kind, *match.span())
        for kind, (pattern, min_length) in SHAPES.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    literals = [secret for secret in _score_literals(text) if secret.score >= min_score]
    return sorted(
        pattern_matches + literals,
        key=lambda secret: (secret.start, KINDS.index(secret.kind)),
    )


def _score_literals(text: str) -> Iterator[Secret]:
    """Score each assignment and propagate the score back to the literals its value was built from."""
    assignments = parse_assignments(text)
    best_scores = [
        (_score_assignment(assignment), assignment.name) for assignment in assignments
    ]
    for index in reversed(range(len(assignments))):
        score, target = best_scores[index]
        for source in assignments[index].sources:
            best_scores[source] = max(
                best_scores[source], (score * _FACTOR_PER_REFERENCE, target)
            )
        for start, end in assignments[index].literals:
            yield Secret("literal", start, end, target, score)


def _score_assignment(assignment: Assignment) -> float:
    normalized_name = " ".join(_NAME_WORD.findall(assignment.name)).lower()
    value = assignment.value
    sensitivity = next(
        (
            weight
            for weight, pattern in _SENSITIVE_NAMES
            if pattern.search(normalized_name)
        ),
        0.0,
    )
    if (
        not sensitivity
        or _METADATA_NAME.search(normalized_name)
        or _PLACEHOLDER.fullmatch(value)
    ):
        return 0.0
    entropy_bits = sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    )
    # Unquoted plain words are more likely to be prose or an unresolved variable than a literal value.
    plausibility = (
        _PROSE_FACTOR if not assignment.quoted and _PROSE.fullmatch(value) else 1.0
    )
    return sensitivity * plausibility * min(1.0, entropy_bits / _FULL_CONFIDENCE_BITS)


def _redact(text: str, secrets: list[Secret]) -> str:
    parts, cursor = [], 0
    for secret in secrets:
        if secret.start >= cursor:
            parts += [text[cursor : secret.start], "[SECRET]"]
        cursor = max(cursor, secret.end)
    return "".join([*parts, text[cursor:]])
