"""Extract assignments from source code and configuration embedded in arbitrary text.

Lexing starts at each assignment's left-hand side (LHS) and stops after its value, so an apostrophe
in the surrounding prose cannot open a string literal.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

_NAME_PATTERN = r"[A-Za-z_][\w.-]*+"
_STRING_TYPE_PATTERN = r"(?:&?str|[Ss]tring\??|bytes|Final|[A-Z]\w*+\[\w++\])"
# Supported left-hand sides. Each pattern captures the assigned name.
_LHS_PATTERNS = (
    # name: DB_PASSWORD / value: ...   and   key="..." value="..."
    rf"""(?:name|key)["']?[ ]*[:=][ ]*["']?({_NAME_PATTERN})["']?[\s,]++["']?value["']?[ ]*[:=]""",
    # #define NAME ...   and   ENV NAME ...
    rf"(?:\#define|ENV|setenv)[ \t]++({_NAME_PATTERN})[ \t](?![ \t]*+=)",
    # var name string = ...
    rf"(?:var|const)[ ]({_NAME_PATTERN})[ ]\w++[ ]*+=",
    # settings.put("name", ...)   and   getenv("NAME", ...)
    rf"""{_NAME_PATTERN}\([ ]*+["']({_NAME_PATTERN})["'][ ]*+,""",
    # client.setName(...)
    r"(?:\w*+\.)*+(?:set|with)([A-Z_]\w*+)\(",
    # name = ..., name: Type = ..., name[] = ..., ["name"] = ..., "name": ..., and :=, =>, <-, +=
    rf"""-*+({_NAME_PATTERN})["']?(?:\[\d*+)?\]?[ \t]*+"""
    rf"(?::[ ]?{_STRING_TYPE_PATTERN}[ ]?=|:=|=>|<-|\+=|=(?!=)|:(?![:/]))",
)
_LHS_RE = re.compile(rf"(?<![\w.-])(?:{'|'.join(_LHS_PATTERNS)})[ \t]*+", re.ASCII)
# Values delimited on both sides: XML element content and URL passwords.
_XML_OR_URL_VALUE_RE = re.compile(
    rf"<(?P<name>{_NAME_PATTERN})>(?P<element>[^<>\n]++)</(?P=name)>|://[^\s:/@]*+:(?P<url>[^\s/@]++)@"
)
# A string ends at its first closing quote. If a colon follows, it is a key rather than a value.
_QUOTED_STRING_RE = re.compile(
    r"\(?\s*+(?:[bfruBFRU]{1,2}|[@$])?(?>"
    r'"""((?s:.*?))"""'
    r"|'''((?s:.*?))'''"
    r'|"((?:[^"\\\n]|\\.)*+)"'
    r"|'((?:[^'\\\n]|\\.)*+)'"
    r"|`([^`]*+)`)(?![ ]*+:[ ])"
)
_UNQUOTED_VALUE_RE = re.compile(
    r"""(?:\$\{[\w.-]++\}|[^\s,;()\[\]{}<>"'`?&]|[?&](?![\w.-]++=))++"""
)
_CONCAT_RE = re.compile(
    r"""[ \t]*+(?:\+|\.\.?[ ]|\|\||\?\?|or[ ]|\\\n)\s*+|[ \t]++(?=["'])"""
)
# Inside parentheses, a value can span multiple lines.
_MULTILINE_CONCAT_RE = re.compile(
    rf"""{_CONCAT_RE.pattern}|\s*+\+\s*+|\s++(?=[bfru]?["'])"""
)
# A YAML block scalar: "|" or ">", followed by lines indented at least as far as the first.
_YAML_BLOCK_RE = re.compile(
    r"[|>][+-]?[ \t]*+\r?\n([ \t]++)(\S[^\r\n]*+(?:\r?\n\1[^\r\n]++)*+)"
)
# Blocks nested deeper than this are treated as plain text, which keeps parsing time linear.
_MAX_BLOCK_DEPTH = 4
# An unpacking assignment, such as "a, b = ...".
_UNPACKING_RE = re.compile(
    r"(?m)(?:^|;)[ \t]*+(?:(?:var|let|const|local)[ ]++)?[(\[]?"
    rf"((?:{_NAME_PATTERN}[ ]*+,[ ]*+)++)({_NAME_PATTERN})[)\]]?[ ]*+:?=[ ]*+[(\[]?"
)
_PLAIN_WORD_RE = re.compile(r"\s*+([\w.-]++)(?=[ \t]*+(?:[,;)\]\r\n]|\Z))")
_COMMA_RE = re.compile(r"\s*+,")
_INTERPOLATION_RE = re.compile(
    rf"[$#]?\{{({_NAME_PATTERN})\}}|\$([A-Za-z_]\w*+)|%\(({_NAME_PATTERN})\)s"
)
_CONCATENATED_NAMES_RE = re.compile(rf"{_NAME_PATTERN}(?:\+{_NAME_PATTERN})*+")
_RECEIVER_PREFIX_RE = re.compile(r"^(?:self|this|cls)\.")


@dataclass(frozen=True)
class Term:
    """A span within a value. If the text assigns all its ``names``, it resolves to their values."""

    start: int
    end: int
    quoted: bool
    names: tuple[str, ...] = ()


@dataclass(frozen=True)
class Assignment:
    """An assigned name and the terms that are concatenated to form its value."""

    position: int
    name: str
    terms: list[Term]


def find_assignments(text: str) -> list[Assignment]:
    """Return all assignments sorted by position, including those inside strings and comments."""
    unpacked = list(_parse_unpacking_assignments(text))
    unpacked_positions = {item.position for item in unpacked}
    assignments = [
        item
        for item in _parse_simple_assignments(text, 0, len(text))
        if item.position not in unpacked_positions
    ] + unpacked
    for match in _XML_OR_URL_VALUE_RE.finditer(text):
        terms = _parse_interpolated_terms(
            text, *match.span(match.lastgroup), quoted=True
        )
        assignments.append(
            Assignment(match.start(), match["name"] or "password", list(terms))
        )
    return sorted(assignments, key=lambda assignment: assignment.position)


def _parse_simple_assignments(
    text: str, position: int, stop: int
) -> Iterator[Assignment]:
    # An unquoted token ending in a call, subscript or colon is not a value, wherever matching starts.
    # Track its end offset to avoid rescanning it for every LHS it contains.
    rejected_until, block_ends = position, []
    while lhs := _LHS_RE.search(text, position, stop):
        name, position = _RECEIVER_PREFIX_RE.sub("", lhs[lhs.lastindex]), lhs.end()
        if text.startswith("[", position, stop):
            for value in _elements(text, position + 1, stop):
                yield Assignment(lhs.start(), name, _parse_element_terms(value))
                yield from _parse_simple_assignments(text, *value.span(value.lastindex))
                position = value.end()
            continue
        block_ends = [end for end in block_ends if end > position]
        if len(block_ends) < _MAX_BLOCK_DEPTH and (
            block := _YAML_BLOCK_RE.match(text, position, stop)
        ):
            block_ends.append(block.end())
            yield Assignment(lhs.start(), name, _parse_element_terms(block))
            continue
        concat_re = (
            _MULTILINE_CONCAT_RE if text.startswith("(", position, stop) else _CONCAT_RE
        )
        is_append = lhs[0].rstrip().endswith("+=")
        terms = [Term(position, position, False, (name,))] if is_append else []
        term_start = position
        while True:
            if value := _QUOTED_STRING_RE.match(text, term_start, stop):
                terms += _parse_interpolated_terms(
                    text, *value.span(value.lastindex), quoted=True
                )
                yield from _parse_simple_assignments(text, *value.span(value.lastindex))
            elif term_start < rejected_until or not (
                value := _UNQUOTED_VALUE_RE.match(text, term_start, stop)
            ):
                break
            elif value[0].endswith(":") or text.startswith(
                ("(", "["), value.end(), stop
            ):
                rejected_until = value.end()
                break
            elif _CONCATENATED_NAMES_RE.fullmatch(value[0]):
                names = tuple(
                    _RECEIVER_PREFIX_RE.sub("", operand)
                    for operand in value[0].split("+")
                )
                terms.append(Term(*value.span(), False, names))
            else:
                terms += _parse_interpolated_terms(text, *value.span(), quoted=False)
            # An unquoted word may be the LHS of the next assignment, as in "Note: token = ...".
            may_be_lhs = (
                value.re is _UNQUOTED_VALUE_RE
                and _CONCATENATED_NAMES_RE.fullmatch(value[0].rstrip("="))
            )
            position = value.start() if may_be_lhs else value.end()
            if not (concat_op := concat_re.match(text, value.end(), stop)):
                break
            term_start = concat_op.end()
        yield Assignment(lhs.start(), name, terms)


def _parse_unpacking_assignments(text: str) -> Iterator[Assignment]:
    """Pair names with values if their counts match. All pairs use the last name's position."""
    for lhs in _UNPACKING_RE.finditer(text):
        names = [
            _RECEIVER_PREFIX_RE.sub("", name.strip())
            for name in (lhs[1] + lhs[2]).split(",")
        ]
        values = list(islice(_elements(text, lhs.end(), len(text)), len(names) + 1))
        if len(values) == len(names):
            for name, value in zip(names, values):
                yield Assignment(lhs.start(2), name, _parse_element_terms(value))


def _elements(text: str, position: int, stop: int) -> Iterator[re.Match]:
    """Yield a match for each quoted string or unquoted word in a comma-separated list."""
    while value := _QUOTED_STRING_RE.match(
        text, position, stop
    ) or _PLAIN_WORD_RE.match(text, position, stop):
        yield value
        if not (comma := _COMMA_RE.match(text, value.end(), stop)):
            return
        position = comma.end()


def _parse_element_terms(value: re.Match) -> list[Term]:
    if value.re is _PLAIN_WORD_RE:
        return [Term(*value.span(1), False, (_RECEIVER_PREFIX_RE.sub("", value[1]),))]
    return list(
        _parse_interpolated_terms(
            value.string, *value.span(value.lastindex), quoted=True
        )
    )


def _parse_interpolated_terms(
    text: str, start: int, end: int, quoted: bool
) -> Iterator[Term]:
    for variable in _INTERPOLATION_RE.finditer(text, start, end):
        if variable.start() > start:
            yield Term(start, variable.start(), quoted)
        yield Term(*variable.span(), quoted, (variable[variable.lastindex],))
        start = variable.end()
    if end > start:
        yield Term(start, end, quoted)
