"""The cheapest edits that make the turns of a conversation follow its grammar.

Turns must read as an optional system turn and then pairs of user and assistant, or
there must be none.  For every length the grammar allows there is one such string, so
turns are aligned with the string of each length that can still win, and the audits
(the edits' initials in order) of equally cheap alignments are compared.

A turn is one letter: s, u or a by its role's initial and o for any other; upper case if
its text breaks off; w, x, y and z (in the same order) if it has to go.
"""

from __future__ import annotations

from functools import lru_cache
from os.path import commonprefix

DELETE, INSERT, REROLE, BROKEN_OFF = 4, 3, 3, 3
_INITIAL = {letter: initial for form in ("suao", "SUAO", "wxyz") for letter, initial in zip(form, "suao")}

# What a prefix of the grammar ends with: nothing, a system, assistant or user turn.
START, SYSTEM, ASSISTANT, USER = range(4)
_AFTER = {"s": SYSTEM, "a": ASSISTANT, "u": USER}

# Longer conversations are aligned in blocks, from each state to each other.
BLOCK = 32


def _least(shift: int) -> int:
    """What being `shift` turns ahead of the target costs at least (negative: behind)."""
    return DELETE * shift if shift > 0 else -INSERT * shift


# The cost of taking a turn for each role of a target; blank stands for the end of either.
_FAR = 1 << 40
_MEET = {" ": dict.fromkeys("sua ", _FAR)}
for _turn, _own in _INITIAL.items():
    _MEET[_turn] = {role: _FAR if _turn in "wxyz" or role == " " or role == "s" != _own else
                    REROLE * (role != _own) + BROKEN_OFF * _turn.isupper() for role in "sua "}


def align(turns: str, target: str, most: int) -> tuple[int, str] | None:
    """Wagner-Fischer alignment of turns with one target: its cost and least audit.

    Only cells that a path of cost `most` or less can cross are filled.  Returns None if
    there is no such path.
    """
    n, m = len(turns), len(target)
    if _least(n - m) > most:
        return None
    low = high = max(0, n - m)
    while low > -m and _least(low - 1) + _least(n - m - low + 1) <= most:
        low -= 1
    while high < n and _least(high + 1) + _least(n - m - high - 1) <= most:
        high += 1
    insert = [_FAR if role == "s" else INSERT for role in target] + [_FAR]
    # table[i][j] is the cost from turn i and place j of the target to the end of both.
    table = [[_FAR] * (m + 2) for _ in range(n + 2)]
    for i in range(n, -1, -1):
        row, below, meet = table[i], table[i + 1], _MEET[turns[i] if i < n else " "]
        for j in range(min(m, i - low), max(0, i - high) - 1, -1):
            row[j] = 0 if i == n and j == m else min(
                below[j] + DELETE, row[j + 1] + insert[j], below[j + 1] + meet[target[j] if j < m else " "])
    if table[0][0] > most:
        return None
    audit, i, j = [], 0, 0
    while i < n or j < m:       # the first edit in the alphabet that leads to the least cost
        if table[i][j] == table[i + 1][j] + DELETE:
            letter, i = "D", i + 1
        elif table[i][j] == table[i][j + 1] + insert[j]:
            letter, j = "I", j + 1
        else:
            letter, i, j = "K" if _INITIAL[turns[i]] == target[j] else "R", i + 1, j + 1
        audit.append(letter)
    return table[0][0], "".join(audit)


def _targets(state: int, length: int, system: bool):
    """The strings of this length that may follow a state, with the state they lead to."""
    if not length:
        yield "", state
    elif length > 0:
        own = (("au" if state == USER else "ua") * length)[:length]
        yield own, _AFTER[own[-1]]
        if state == START and system:
            own = "s" + own[:-1]
            yield own, _AFTER[own[-1]]


def _aligned(turns: str, target: str, incumbent: int | None) -> tuple[int, str] | None:
    """Align within a band that the incumbent cost sets, or that widens until a path fits."""
    if incumbent is not None:
        return align(turns, target, incumbent)
    most, everything = 2 * DELETE, DELETE * len(turns) + INSERT * len(target)
    while (found := align(turns, target, most)) is None and most < everything:
        most *= 4
    return found


@lru_cache(maxsize=1 << 16)
def _block(turns: str, state: int, last: bool) -> dict[int, tuple[int, str]]:
    """The cheapest way through some turns from a state to each other one.

    If they are the last turns, only the cheapest of all complete endings is given.
    """
    best: dict[int, tuple[int, str]] = {}
    distance, system = 0, "s" in turns.lower()
    # Targets as long as the turns come first; their cost limits which others can still win.
    while not best or INSERT * distance <= max(cost for cost, _ in best.values()) or not last and distance <= len(turns):
        for length in {len(turns) - distance, len(turns) + distance}:
            for target, end in _targets(state, length, system):
                if last and end in (SYSTEM, USER):
                    continue
                end = ASSISTANT if last else end
                found = _aligned(turns, target, best[end][0] if end in best else None)
                if found:
                    best[end] = min(best.get(end, found), found)
        distance += 1
    return best


def cheapest_edits(turns: str) -> tuple[int, str]:
    """The cost of the cheapest edits that make turns follow the grammar, and their audit.

    Of equally cheap edits those with the least audit in ASCII order are taken.
    """
    paths, settled = {START: (0, "")}, []
    for first in range(0, max(1, len(turns)), BLOCK):
        last = first + BLOCK >= len(turns)
        ahead: dict[int, tuple[int, str]] = {}
        for state, (cost, audit) in paths.items():
            for end, (more, letters) in _block(turns[first:first + BLOCK], state, last).items():
                path = cost + more, audit + letters
                ahead[end] = min(ahead.get(end, path), path)
        # What all paths begin with is settled, so long conversations don't copy long audits.
        common = commonprefix([audit for _, audit in ahead.values()])
        settled.append(common)
        paths = {end: (cost, audit[len(common):]) for end, (cost, audit) in ahead.items()}
    cost, audit = min(paths.values())
    return cost, "".join(settled) + audit


def repaired(turns: str, audit: str) -> list[tuple[int | None, str | None]]:
    """The turns after the edits: number of the old turn (None: inserted) and new role (None: its own)."""
    result, at, state = [], 0, START
    for letter in audit:
        if letter == "D":
            at += 1
            continue
        role = None if letter == "K" else "assistant" if state == USER else "user"
        result.append((None if letter == "I" else at, role))
        state = _AFTER[_INITIAL[turns[at]] if role is None else role[0]]
        at += letter != "I"
    return result


def illegal_pairs(turns: str) -> int:
    """How many neighbouring turns are not system-user, user-assistant or assistant-user."""
    initials = [_INITIAL[t] for t in turns]
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
