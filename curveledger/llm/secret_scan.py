"""Detect and redact credentials in text.

Three regex patterns match common secret formats. Each text's assignments are then parsed and constants are propagated
between variables. A literal is reported if it flows into a sensitive name and looks like a real secret, either alone
or combined with the literals it is concatenated with. No shuffle is required.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, arrow_udf, coalesce, concat_ws, transform

from curveledger.llm.assignments import Assignment, Literal, parse_assignments
from curveledger.llm.frames import configure_arrow_batch_size, select_texts

# Finding kinds detected by regex: a value assigned to a well-known name, an access key ID, and a long hex string.
PATTERN_KINDS = ("assign", "access", "hex")
FINDING_KINDS = (*PATTERN_KINDS, "literal")

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_VALUE_LENGTH = 6
_SECRET_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}

# Confidence that a name holds a secret, keyed by a word in the name or by two adjacent words concatenated.
SENSITIVE_WORDS = {
    **dict.fromkeys(
        [
            "password",
            "passwd",
            "passphrase",
            "secret",
            "token",
            "credential",
            "credentials",
        ],
        1.0,
    ),
    **dict.fromkeys(
        [
            "apikey",
            "accesskey",
            "privatekey",
            "secretkey",
            "signingkey",
            "encryptionkey",
        ],
        1.0,
    ),
    **dict.fromkeys(["pass", "pwd", "auth", "authorization", "bearer"], 0.8),
    **dict.fromkeys(["key", "salt"], 0.6),
}

# Names ending in one of these words hold metadata about a secret, not the secret itself.
METADATA_WORDS = frozenset(
    "count dir endpoint env expiry field file format header hint id label length name path prefix prompt size ttl "
    "type uri url".split()
)

# Placeholder values that are not real secrets.
_PLACEHOLDER_PATTERN = re.compile(
    r"(?i)true|false|null|none|undefined|required|change.?me|your[_ -].*|.*(?:example|placeholder|redacted).*"
    r"|[x*.#_-]+|<.*>|\{\{.*\}\}|%\(?\w+\)?[s%]"
)
_NAME_WORD_PATTERN = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLAIN_WORDS_PATTERN = re.compile(r"[^\W\d_]+(?:[ '-][^\W\d_]+)*\W*")

# Total entropy at which the plausibility score saturates.
_FULL_SCORE_ENTROPY_BITS = 32

# Every finding requires a sensitive word, a URL with user info, or a secret pattern. Other texts skip the Python scan.
_PREFILTER_PATTERN = "|".join(
    [
        f"(?i:{'|'.join(SENSITIVE_WORDS)})",
        "://[^ /]*@",
        *(regex.pattern for regex in _SECRET_PATTERNS.values()),
    ]
)

_FINDINGS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, value_start: bigint, score: double>>"
_ARROW_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": "string",
            "start": "int64",
            "end": "int64",
            "value_start": "int64",
            "score": "double",
        }
    )
)


class Finding(NamedTuple):
    """A matched span in code points, end exclusive. The secret value starts at ``value_start``, after any name."""

    kind: str
    start: int
    end: int
    value_start: int
    score: float = 1.0


def scan_secrets(documents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Scan each document's ``text`` and return its ``doc_id`` and ``findings``, sorted by start and then kind.

    Findings of different kinds may overlap, but a literal inside a regex match is not reported twice. Null or empty
    texts have no findings, and long texts are scanned in full. Null IDs and duplicate rows are preserved, other
    columns are ignored, and empty input produces empty output.
    """

    @arrow_udf(_FINDINGS_TYPE)
    def scan_batch(texts: pa.Array) -> pa.Array:
        findings_by_row = dict(_iter_findings_by_row(texts, min_score))
        return pa.array(
            [findings_by_row.get(row, []) for row in range(len(texts))],
            _ARROW_FINDINGS_TYPE,
        )

    return select_texts(documents).select(
        "doc_id", scan_batch("text").alias("findings")
    )


def redact_secrets(
    documents: DataFrame, marker: str = "[REDACTED]", min_score: float = 0.5
) -> DataFrame:
    """Replace every secret that ``scan_secrets`` finds in ``text`` with ``marker``, keeping all rows and columns.

    Overlapping or adjacent secrets share one marker. Texts without secrets, including nulls, are unchanged.
    """

    @arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted = {
            row: _redact(texts[row].as_py(), findings, marker)
            for row, findings in _iter_findings_by_row(texts, min_score)
        }
        return pa.array([redacted.get(row) for row in range(len(texts))], pa.string())

    return configure_arrow_batch_size(documents).withColumn(
        "text", coalesce(redact_batch("text"), "text")
    )


def format_spans(findings: Column) -> Column:
    """Format findings as ``kind:start:end,kind:start:end``."""
    return array_join(
        transform(findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])),
        ",",
    )


def find_secrets(text: str, min_score: float = 0.5) -> list[Finding]:
    """Return the findings for a single text."""
    assignment_matches = (
        match
        for match in _ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= _MIN_ASSIGNED_VALUE_LENGTH
    )
    findings = [
        Finding("assign", *match.span(), match.start(2)) for match in assignment_matches
    ]
    for kind, regex in _SECRET_PATTERNS.items():
        findings += [
            Finding(kind, *match.span(), match.start())
            for match in regex.finditer(text)
        ]
    is_covered = np.zeros(len(text), bool)
    for finding in findings:
        is_covered[finding.value_start : finding.end] = True
    scores = _score_literals(text, min_score)
    for literal in sorted(scores, key=lambda literal: (literal.start, -literal.end)):
        if (
            scores[literal] >= min_score
            and not is_covered[literal.start : literal.end].all()
        ):
            is_covered[literal.start : literal.end] = True
            findings.append(
                Finding(
                    "literal",
                    literal.start,
                    literal.end,
                    literal.start,
                    scores[literal],
                )
            )
    return sorted(
        findings, key=lambda finding: (finding.start, FINDING_KINDS.index(finding.kind))
    )


def _iter_findings_by_row(
    texts: pa.Array, min_score: float
) -> Iterator[tuple[int, list[Finding]]]:
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        if findings := find_secrets(texts[row].as_py(), min_score):
            yield row, findings


def _score_literals(text: str, min_score: float) -> dict[Literal, float]:
    """Score each literal as its plausibility times the highest sensitivity of any name it flows into.

    A secret may be split across strings that each score below the threshold. Each then gets their combined score.
    """
    assignments = parse_assignments(text)
    sensitivities = _propagate_max_backward(
        assignments,
        [
            max(map(_score_name_sensitivity, assignment.names))
            for assignment in assignments
        ],
    )
    plausibility, max_scores, total_scores = (
        {},
        [0.0] * len(assignments),
        [0.0] * len(assignments),
    )
    for i in np.flatnonzero(sensitivities):
        _, literals, sources = assignments[i]
        plausibility |= {
            literal: _score_secret_plausibility(
                text[literal.start : literal.end], literal.quoted
            )
            for literal in literals
        }
        max_scores[i] = max(
            [
                0.0,
                *map(plausibility.get, literals),
                *(max_scores[source] for source in sources),
            ]
        )
        fragment_scores = [
            plausibility[literal] for literal in literals if literal.quoted
        ] + [total_scores[source] for source in set(sources)]
        total_scores[i] = min(sum(fragment_scores), 1.0)

    combined_scores = [
        sensitivity * total if sensitivity * best < min_score else 0.0
        for sensitivity, best, total in zip(sensitivities, max_scores, total_scores)
    ]
    return {
        literal: max(sensitivity * plausibility[literal], combined_score)
        for assignment, sensitivity, combined_score in zip(
            assignments,
            sensitivities,
            _propagate_max_backward(assignments, combined_scores),
        )
        for literal in assignment.literals
        if plausibility.get(literal)
    }


def _propagate_max_backward(
    assignments: list[Assignment], values: list[float]
) -> list[float]:
    """Propagate the maximum value to upstream assignments. Data only flows forward, so one reverse pass is enough."""
    values = values.copy()
    for i in reversed(range(len(assignments))):
        for source in assignments[i].sources:
            values[source] = max(values[source], values[i])
    return values


def _score_name_sensitivity(name: str) -> float:
    words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
    if not words or words[-1] in METADATA_WORDS:
        return 0.0
    return max(
        SENSITIVE_WORDS.get(word, 0.0)
        for word in [*words, *map(str.__add__, words, words[1:])]
    )


def _score_secret_plausibility(value: str, quoted: bool) -> float:
    """Return a score from 0 to 1. Unquoted plain words score low because they also follow colons in ordinary prose."""
    if _PLACEHOLDER_PATTERN.fullmatch(value):
        return 0.0
    entropy_bits = -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    )
    is_prose = _PLAIN_WORDS_PATTERN.fullmatch(value) and (
        value[1:].islower() or value.isupper()
    )
    return min(entropy_bits / _FULL_SCORE_ENTROPY_BITS, 1) * (
        1.0 if not is_prose else 0.7 if quoted else 0.3
    )


def _redact(text: str, findings: list[Finding], marker: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted(
        (finding.value_start, finding.end) for finding in findings
    ):
        if start > cursor or not parts:
            parts += [text[cursor:start], marker]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
