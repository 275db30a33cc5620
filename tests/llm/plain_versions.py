"""Naive reference implementations of the conversation operators."""

from __future__ import annotations

from collections import defaultdict
from itertools import pairwise

from tests.llm.corpora import sha256

WHITESPACE = " \t\n\x0b\x0c\r"
# Maps the previous role's initial ("" at the start) to the initials of the roles that may follow.
ALLOWED_NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def build_trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    terminal_ids = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        terminal_ids[tuple(turns)].append(str(conv_id))
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    nodes = []
    for prefix, conv_ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        num_leaves = sum(not children[node] for node in subtree)
        bytes_saved = sum(
            (len(ids_by_prefix[node]) - 1) * len(node[-1][1].encode())
            for node in subtree
            if node
        )
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        digest = sha256(",".join(terminal_ids[prefix]))
        nodes.append(
            (
                conv_ids[0],
                len(prefix),
                parent,
                len(conv_ids),
                len(children[prefix]),
                num_leaves,
                bytes_saved,
                digest,
            )
        )
    return nodes


def repair(rows: list[tuple[int | None, str, str]]) -> tuple:
    """Find the minimum-cost repair of a conversation by dynamic programming over the last role.

    Returns the counts of gaps, blank, duplicate and truncated turns, and invalid role transitions, followed by the
    repair's cost, edit script and digest.
    """
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    messages = [row[1:] for row in rows]
    faults = [_detect_fault(*row, messages[:i]) for i, row in enumerate(messages)]
    best = _apply_insertions({"": (0, "", [])})
    for (role, text), fault in zip(messages, faults):
        candidates = [
            (last_role, (cost + 2, edits + "D", lines))
            for last_role, (cost, edits, lines) in best.items()
        ]
        if fault in (None, "truncated"):
            candidates += _written(best, "K", 5 * bool(fault), [role], text)
            candidates += _written(best, "R", 1 + 5 * bool(fault), ROLES.values(), text)
        best = _apply_insertions(_select_best_per_role(candidates))
    cost, edits, lines = min(best[last_role] for last_role in ("", "a"))
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        prev[:1] + curr[:1] not in ("su", "ua", "au")
        for (prev, _), (curr, _) in pairwise(messages)
    )
    return (
        gaps,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        invalid_transitions,
        cost,
        edits,
        sha256("\n".join(lines)),
    )


def _detect_fault(
    role: str, text: str, previous_messages: list[tuple[str, str]]
) -> str | None:
    if not text.strip(WHITESPACE):
        return "blank"
    if (role, text) in previous_messages:
        return "duplicate"
    return None if text.strip(WHITESPACE)[-1] in ".!?" else "truncated"


def _written(best: dict, edit: str, edit_cost: int, roles, text: str) -> list:
    return [
        (role[0], (cost + edit_cost, edits + edit, [*lines, f"{role}:{text}"]))
        for last_role, (cost, edits, lines) in best.items()
        for role in roles
        if role and role[0] in ALLOWED_NEXT_ROLES[last_role]
    ]


def _apply_insertions(best: dict) -> dict:
    for _ in range(2):
        best = _select_best_per_role(
            [*best.items(), *_written(best, "I", 5, ROLES.values(), "")]
        )
    return best


def _select_best_per_role(candidates: list) -> dict:
    return dict(sorted(candidates, reverse=True))
