"""What trigrams a text must hold for a regular expression to match it."""

from __future__ import annotations

from re import _constants as part
from re import _parser as parser

# Literal texts that a class, repetition or alternative may stand for, at most.
MOST_FORMS = 64


def literal_clauses(pattern: str) -> list[list[str]]:
    """Lower-case literals that every match holds: one of each inner list.

    Only literals of three or more characters are listed.  An empty result means
    that the expression can match without any known trigram.
    """
    clauses: list[list[str]] = []
    _close(clauses, _walk(parser.parse(pattern), clauses))
    return clauses


def trigrams(literal: str) -> list[str]:
    return sorted({literal[i:i + 3] for i in range(len(literal) - 2)})


def _close(clauses: list[list[str]], forms: set[str]) -> None:
    if forms and min(map(len, forms)) >= 3:
        clauses.append(sorted(forms))


def _walk(sequence, clauses: list[list[str]]) -> set[str]:
    """Add the clauses of a sequence; returns the literal texts that it may end with."""
    forms = {""}
    for item in sequence:
        own = _forms(item)
        if own is not None and len(forms) * len(own) <= MOST_FORMS:
            forms = {a + b for a in forms for b in own}
            continue
        _close(clauses, forms)
        forms = own or {""}
        kind, value = item
        if own is None and kind is part.SUBPATTERN:
            forms = _walk(value[-1], clauses)
        elif own is None and kind in (part.MAX_REPEAT, part.MIN_REPEAT) and value[0] > 0:
            _close(clauses, _walk(value[2], clauses))
    return forms


def _forms(item) -> set[str] | None:
    """All texts that a part can match, or None if they are too many."""
    kind, value = item
    if kind is part.LITERAL:
        return {chr(value).lower()}
    if kind is part.AT:
        return {""}
    if kind is part.SUBPATTERN:
        return _joined(value[-1])
    if kind is part.BRANCH:
        options = [_joined(branch) for branch in value[1]]
        return None if None in options else set().union(*options)
    if kind is part.IN and all(k is part.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind in (part.MAX_REPEAT, part.MIN_REPEAT) and value[1] <= 3:
        once = _joined(value[2])
        return None if once is None else _power(once, value[0], value[1])
    return None


def _joined(sequence) -> set[str] | None:
    forms = {""}
    for item in sequence:
        own = _forms(item)
        if own is None or len(forms) * len(own) > MOST_FORMS:
            return None
        forms = {a + b for a in forms for b in own}
    return forms


def _power(once: set[str], least: int, most: int) -> set[str] | None:
    forms, result = {""}, set()
    for times in range(most + 1):
        if times >= least:
            result |= forms
        forms = {a + b for a in forms for b in once}
        if len(forms) > MOST_FORMS:
            return None if times < most else result
    return result
