"""Detect credentials in text using regex patterns and the names that values are assigned to."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from math import log2
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfcast.llm.assignments import Assignment, find_assignments
from shelfcast.llm.batches import repartition_if_small, make_text_udf
from shelfcast.llm.words import as_strings

SECRET_PATTERNS = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
    ),
    "access": re.compile(r"AKIA[A-Z0-9]{14,}"),
    "hex": re.compile(r"[0-9a-f]{16,}"),
}
LITERAL = "literal"
SECRET_KINDS = (*SECRET_PATTERNS, LITERAL)
_MIN_ASSIGNED_LENGTH = 12
# Text that does not match this cannot contain a secret pattern or an assignment.
_PREFILTER_PATTERN = r"[=:(<]|#define|ENV|setenv|AKIA|[0-9a-f]{16}"
_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, target: string, score: double>>"
)

# Confidence that a name holds a secret. The first pattern to match its lowercased words applies.
_NAME_WEIGHTS = (
    (
        r"\b(public|primary|foreign|sort|cache)\b|\b(file|path|dir|url|uri|name|id|type|length|size"
        r"|count|field|label|hint|prompt|header|format|pattern|expiry|timeout|ttl|version)$",
        0.0,
    ),
    (r"password|passwd|passphrase|secret\b|\b(pwd|pass)\b", 1.0),
    (
        r"(api|access|private|secret|signing|encryption|license|master|account) ?keys?\b",
        1.0,
    ),
    (r"token\b|\b(credentials?|bearer|auth|authorization)\b", 0.8),
    (r"\b(key|salt|signature|cookie)\b", 0.55),
)
_NAME_WORD_RE = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER_RE = re.compile(
    r"<.*>|[$#%]?[{(].*|\$[A-Za-z_]+|x+|true|false|null|none"
    r"|(your|example|dummy|sample|placeholder|redacted|change_?me|todo)([ _.-].*)?",
    re.IGNORECASE,
)
# Entropy beyond this many bits does not increase a value's score.
_ENTROPY_SATURATION_BITS = 32
_QUOTED_WORDS_SCORE = 0.6
# Alphabetic values at least this long score fully at 2 ** _SURE_BITS odds of random vs. words.
_SHORTEST_RANDOM, _SURE_BITS = 12, 10
# Surprisal in bits, capped at 9, of each of a to z given the preceding letter. Estimated from the
# words in the identifiers and prose of Python's standard library.
BIGRAM_SURPRISAL = {
    "a": "95449769596343959343668769",
    "b": "37573999449279479447399959",
    "c": "39693993594479299573599989",
    "d": "48851899299597499647489969",
    "e": "48436569799453857334967479",
    "f": "39884389299498399465499969",
    "g": "59892964399474579436479998",
    "h": "29982999399777399575699979",
    "i": "56455559998442469543959796",
    "j": "49681998696898279877298989",
    "k": "59771878399494779637594989",
    "l": "38852799399398379845588949",
    "m": "25972999499758339958599989",
    "n": "49433639497686479933669979",
    "o": "76547779696542549354455999",
    "p": "39873898599399349364599959",
    "q": "79978898889787999578099999",
    "r": "38652759397755479544587959",
    "s": "59582885397677549832497969",
    "t": "39672793399689479345597959",
    "u": "55564669599343749333999999",
    "v": "29991989399979589999999999",
    "w": "29863893299694399359997899",
    "x": "47373697399779739862998769",
    "y": "76574789399554439523865997",
    "z": "48791889399768499778899978",
}
# Log2 odds that letters are random, per letter bigram and per case transition.
_BIGRAM_LOG_ODDS = {
    (first, second): int(bits) - log2(len(row))
    for first, row in BIGRAM_SURPRISAL.items()
    for second, bits in zip(ascii_lowercase, row)
}
_CASE_LOG_ODDS = {
    (False, False): -0.8,
    (False, True): 1.7,
    (True, False): -0.6,
    (True, True): 0.8,
}
# Any three letters may be an abbreviation, so a run's log odds are capped per additional letter.
_ABBREVIATION, _BITS_PER_LETTER = 3, 4
_LETTER_RUN_RE = re.compile(rf"[A-Za-z]{{{_ABBREVIATION},}}")


def find_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add a ``secrets`` column with ``kind, start, end, target, score`` per finding in ``text``.

    Offsets are zero-based code point positions, end exclusive. Findings are sorted by start, then
    in ``SECRET_KINDS`` order. ``SECRET_PATTERNS`` matches are always reported, with score 1. A
    ``literal`` is a constant assigned to a sensitive ``target`` name, directly or through other
    names and concatenation. Its score is the name's weight times the plausibility of the whole
    value. Null and empty texts produce an empty list. Each row is scanned in full and
    independently, including duplicates.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
        pairs = zip(as_strings(texts), candidate_mask)
        return pa.array(
            [
                scan_text(text, min_score) if is_candidate else []
                for text, is_candidate in pairs
            ],
            arrow_type,
        )

    return repartition_if_small(docs).withColumn(
        "secrets", make_text_udf(lambda: scan_batch, _FINDINGS_SCHEMA)("text")
    )


def scan_text(
    text: str, min_score: float = 0.5
) -> list[tuple[str, int, int, str | None, float]]:
    """Return the findings for a single text, as described in ``find_secrets``."""
    findings = [
        (kind, *match.span(), match[1] if pattern.groups else None, 1.0)
        for kind, pattern in SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
        if not pattern.groups or len(match[2]) >= _MIN_ASSIGNED_LENGTH
    ]
    findings += [
        finding for finding in _score_literals(text) if finding[-1] >= min_score
    ]
    return sorted(
        findings,
        key=lambda finding: (finding[1], SECRET_KINDS.index(finding[0]), finding[2]),
    )


@dataclass(eq=False)
class _Value:
    """Summary of a folded constant. Its text is never materialized, as it can double per line."""

    name: str
    spans: list[tuple[int, int]] = field(default_factory=list)
    sources: list["_Value"] = field(default_factory=list)
    length: int = 0
    characters: set[str] = field(default_factory=set)
    quoted: bool = False
    randomness: float = 0.0
    verdict: tuple[float, str] = (0.0, "")

    def absorb(
        self, length: int, characters: str | set[str], quoted: bool, log_odds: float
    ) -> None:
        self.length = min(self.length + length, _ENTROPY_SATURATION_BITS)
        self.characters.update(characters)
        self.quoted |= quoted
        self.randomness = max(
            min(self.randomness + log_odds, _ENTROPY_SATURATION_BITS), -_SURE_BITS
        )


def _score_literals(text: str) -> Iterator[tuple[str, int, int, str, float]]:
    """Score each value under its own name and propagate the highest score back to its sources."""
    best_by_span: dict[tuple[int, int], tuple[float, str]] = {}
    for value in reversed(_fold_constants(text, find_assignments(text))):
        direct_score = _score_name(value.name) * _score_value(value)
        value.verdict = max(value.verdict, (direct_score, value.name))
        for source in value.sources:
            source.verdict = max(source.verdict, value.verdict)
        for span in value.spans:
            best_by_span[span] = max(
                best_by_span.get(span, value.verdict), value.verdict
            )
    return (
        (LITERAL, *span, name, score)
        for span, (score, name) in best_by_span.items()
        if score
    )


def _fold_constants(text: str, assignments: list[Assignment]) -> list[_Value]:
    """Return the folded value of each assignment, in dependency order.

    A name resolves to its latest value. Configuration files may contain forward references, which
    resolve to the name's first definition that has no dependencies.
    """
    assigned_names = {assignment.name for assignment in assignments}
    independent_values = {
        index: _fold_assignment(text, assignment, {})
        for index, assignment in enumerate(assignments)
        if not any(assigned_names.intersection(term.names) for term in assignment.terms)
    }
    bindings = {value.name: value for value in reversed(independent_values.values())}
    values = list(independent_values.values())
    for index, assignment in enumerate(assignments):
        if index not in independent_values:
            values.append(_fold_assignment(text, assignment, bindings))
        bindings[assignment.name] = independent_values.get(index) or values[-1]
    return values


def _fold_assignment(
    text: str, assignment: Assignment, bindings: dict[str, _Value]
) -> _Value:
    value, literal_spans = _Value(assignment.name), []
    for term in assignment.terms:
        if term.names and all(name in bindings for name in term.names):
            value.sources += [bindings[name] for name in term.names]
        elif literal_spans and literal_spans[-1][1] == term.start:
            literal_spans[-1][1] = term.end
        elif term.end > term.start:
            literal_spans.append([term.start, term.end, term.quoted])
    for start, end, quoted in literal_spans:
        if not _PLACEHOLDER_RE.fullmatch(text, start, end):
            value.spans.append((start, end))
            literal = text[start:end]
            value.absorb(end - start, literal, quoted, _randomness_log_odds(literal))
    for source in value.sources:
        value.absorb(source.length, source.characters, source.quoted, source.randomness)
    return value


def _score_name(name: str) -> float:
    words = " ".join(_NAME_WORD_RE.findall(name)).lower()
    return next(
        (weight for pattern, weight in _NAME_WEIGHTS if re.search(pattern, words)), 0.0
    )


def _score_value(value: _Value) -> float:
    """Score how plausible a value is as a secret, from 0 to 1.

    Unquoted words are treated as prose or variables; quoted words may be a weak password. Letter
    sequences too random to be words are scored like any other value, whether quoted or not.
    """
    entropy_score = min(
        value.length * log2(len(value.characters) or 1) / _ENTROPY_SATURATION_BITS, 1.0
    )
    if not _could_be_words(value.characters):
        return entropy_score
    randomness_score = min(value.randomness / _SURE_BITS, 1.0) * (
        value.length >= _SHORTEST_RANDOM
    )
    return entropy_score * max(_QUOTED_WORDS_SCORE * value.quoted, randomness_score)


def _could_be_words(characters: str | set[str]) -> bool:
    return all(character.isalpha() or character in " _.-" for character in characters)


def _randomness_log_odds(literal: str) -> float:
    """Return the log2 odds that the literal, or one long letter run in it, is random, not words."""
    if not _could_be_words(literal):
        return 0.0
    total, long_run_log_odds = 0.0, []
    for run in _LETTER_RUN_RE.findall(literal):
        log_odds = sum(map(_BIGRAM_LOG_ODDS.get, pairwise(run.lower())))
        if not (run.islower() or run.isupper()):
            log_odds += sum(map(_CASE_LOG_ODDS.get, pairwise(map(str.isupper, run))))
        total += min(log_odds, _BITS_PER_LETTER * (len(run) - _ABBREVIATION))
        if len(run) >= _SHORTEST_RANDOM:
            long_run_log_odds.append(log_odds)
    return max([total, *long_run_log_odds])
