"""Parse byte-level regular expressions into syntax trees, for the subset finite automata support.

Only groups, alternations and quantifiers are parsed here. Literals, escapes and character classes
are delegated to Python's ``re``, so they always match the same bytes as they do there.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

# This byte never occurs in UTF-8 and no pattern matches it, so it is a safe text delimiter.
SEPARATOR = b"\xff"

_TOKEN = re.compile(
    rb"""(?P<open>\((?:\?P<\w+>|\?(?P<on>[is]*)(?:-(?P<off>[is]+))?:|(?!\?)))
    | \(\?(?P<flags>[is]+)\)
    | (?P<repeat>[*+?]|\{(?:\d+|\d*,\d*)\})(?![?+])
    | (?P<refused>[(^$*+?]|\{(?:\d+|\d*,\d*)\}|\\[1-9AbBZ])
    | \[\^?\]?(?:\\.|[^\]\\])*\] | \\x\w\w | \\0[0-7]{0,2} | \\?.""",
    re.DOTALL | re.VERBOSE,
)
_QUANTIFIER_BOUNDS = {b"*": b"0,", b"+": b"1,", b"?": b"0,1"}


class Alternation(NamedTuple):
    """A node that matches any one of ``options``, each a sequence of parts."""

    options: list[list["Part"]]


class Repeat(NamedTuple):
    """A node that matches ``part`` ``low`` to ``high`` times; unbounded if ``high`` is None."""

    part: "Part"
    low: int
    high: int | None


# A set matches any one of its bytes.
Part = frozenset[int] | Alternation | Repeat


def parse(pattern: str) -> Alternation:
    """Parse a pattern, rejecting anchors, lookarounds, backreferences and lazy quantifiers."""
    return _parse_group(
        _TOKEN.finditer(re.compile(pattern.encode()).pattern), flags=b""
    )


def _parse_group(tokens: Iterator[re.Match], flags: bytes) -> Alternation:
    branches = [[]]
    for token in tokens:
        if token["refused"]:
            raise ValueError(
                f"A finite automaton cannot follow {token.string[token.start() :]}"
            )
        if token[0] == b")":
            break
        if token[0] == b"|":
            branches.append([])
        elif token["flags"]:
            flags += token["flags"]
        elif token["open"]:
            inner_flags = (flags + (token["on"] or b"")).translate(
                None, token["off"] or b""
            )
            branches[-1].append(_parse_group(tokens, inner_flags))
        elif token["repeat"]:
            bounds = _QUANTIFIER_BOUNDS.get(token[0], token[0][1:-1]).split(b",")
            low = int(bounds[0] or 0)
            high = int(bounds[-1]) if bounds[-1] else None
            branches[-1].append(Repeat(branches[-1].pop(), low, high))
        else:
            matching_bytes = re.findall(
                b"(?%s:%s)" % (flags, token[0]), bytes(range(SEPARATOR[0]))
            )
            branches[-1].append(frozenset(b"".join(matching_bytes)))
    return Alternation(branches)
