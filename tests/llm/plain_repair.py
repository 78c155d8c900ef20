"""Pure-Python reference implementation of conversation repair, without agenda-based search."""

import itertools
import operator
import re
from collections import defaultdict
from hashlib import sha256

from halfstar.llm.derivations import EditCosts

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def detect_faults(turns):
    for i, (role, text) in enumerate(turns):
        if not (stripped := text.strip(" \t\n\x0b\x0c\r")):
            yield "blank"
        elif (role, text) in turns[:i]:
            yield "duplicate"
        else:
            yield "" if stripped[-1] in ".!?" else "truncated"


def candidate_edits(row, fault, costs):
    yield costs.delete, "D", ()
    if fault not in ("blank", "duplicate"):
        penalty = costs.truncated if fault else 0
        yield penalty, "K", (row,)
        for role in ("user", "assistant"):
            yield penalty + costs.rerole, "R", ((role, row[1]),)


def candidate_insertions(costs):
    for roles in (
        [],
        ["user"],
        ["assistant"],
        ["user", "assistant"],
        ["assistant", "user"],
    ):
        yield costs.insert * len(roles), "I" * len(roles), tuple(
            (role, "") for role in roles
        )


def role_initials(messages):
    return "".join(role[:1] or " " for role, _ in messages)


def find_min_cost_repair(turns, costs=EditCosts(), exhaustive=False):
    """Return the minimum (cost, audit, messages) over valid edit scripts.

    Unless ``exhaustive`` is set, each step keeps only the best script per final role.
    """
    steps = [list(candidate_insertions(costs))]
    for row, fault in zip(turns, detect_faults(turns)):
        steps += [
            list(candidate_edits(row, fault, costs)),
            list(candidate_insertions(costs)),
        ]
    scripts = [(0, "", ())]
    for edits in steps:
        extended = (
            tuple(map(operator.add, *pair))
            for pair in itertools.product(scripts, edits)
        )
        scripts = [
            script
            for script in extended
            if re.fullmatch("s?(ua)*u?", role_initials(script[2]))
        ]
        if not exhaustive:
            scripts = {
                role_initials(script[2][-1:]): script
                for script in sorted(scripts)[::-1]
            }.values()
    return min(
        script
        for script in scripts
        if re.fullmatch("(s?(ua)+)?", role_initials(script[2]))
    )


def summary(rows):
    """Return the expected repair summary for one conversation's (turn, role, text) rows."""
    rows = sorted(
        (n is not None, n or 0, role or "", text or "") for n, role, text in rows
    )
    turns = [row[2:] for row in rows]
    turn_numbers = {row[1] for row in rows if row[0]}
    faults, (cost, audit, messages) = list(detect_faults(turns)), find_min_cost_repair(
        turns
    )
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            a + b not in ("su", "ua", "au")
            for a, b in itertools.pairwise(role_initials(turns))
        ),
        cost,
        audit,
        sha256("\n".join(map(":".join, messages)).encode()).hexdigest(),
    )


def summarize_conversations(rows):
    rows_by_id = defaultdict(list)
    for conv_id, *fields in rows:
        rows_by_id[conv_id].append(fields)
    return [(conv_id, *summary(conv_rows)) for conv_id, conv_rows in rows_by_id.items()]
