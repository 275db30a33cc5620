"""Find minimum-cost edits that make turns alternate, using the auction algorithm for shortest paths (Bertsekas, 1991).

A lattice node pairs the number of rows consumed with a state of the pattern ``(s?(ua)+)?`` over role initials; an arc
is an edit. Every node has a price that never exceeds an outgoing arc's cost plus the price of its target node, and an
arc is *tight* when the two are equal. The algorithm maintains a single path. It extends the path along a tight arc if
there is one, and otherwise raises the last node's price and contracts the path. When the path reaches the destination,
its prices are the true remaining costs and every shortest path is tight, so following the first tight arc in
alphabetical order yields the lexicographically smallest one.

Rows are encoded as a string of *kinds*, one letter per row: the role initial ``s``, ``u`` or ``a``, or ``o`` for any
other role, in uppercase if the row is truncated. A row that must be deleted is encoded as ``x``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

DELETE, INSERT, KEEP, REROLE = "DIKR"
STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
OTHER_ROLE, UNUSABLE = "o", "x"

# Prices are solved backwards in blocks of this many rows, which keeps the running time linear.
_STRIDE = 8
_NUM_STATES = len(STATES)


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a row is free, but retaining a truncated row adds the ``truncated`` penalty."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "every edit must cost at least 1, and keeping a truncated row at least 0"
            )

    @property
    def prohibitive(self) -> int:
        """Return a strict upper bound on the difference between the remaining costs of any two states.

        One deletion and two insertions are enough to move between any two states.
        """
        return self.delete + 2 * self.insert + 1

    @cached_property
    def closing(self) -> list[int]:
        return [self.insert * len(closing_edits(state)) for state in STATES]

    @cached_property
    def arcs(self) -> dict[str, list[list[tuple[str, int, int]]]]:
        """Return the outgoing arcs per kind and state as ``(edit, cost, node offset)``, in alphabetical order."""
        return {
            kind: [list(self._arcs(kind, state)) for state in STATES]
            for kind in "suaoSUAOx"
        }

    def _arcs(self, kind: str, state: int) -> Iterator[tuple[str, int, int]]:
        (role, next_state), penalty = (
            next_role_and_state(state),
            self.truncated * kind.isupper(),
        )
        yield DELETE, self.delete, _NUM_STATES
        yield INSERT, self.insert, next_state - state
        if kind.lower() == role[0]:
            yield KEEP, penalty, _NUM_STATES + next_state - state
        elif kind.lower() == "s" and state == START:
            yield KEEP, penalty, _NUM_STATES + AFTER_SYSTEM - state
        if kind != UNUSABLE:
            yield REROLE, self.rerole + penalty, _NUM_STATES + next_state - state


def next_role_and_state(state: int) -> tuple[str, int]:
    """Return the next expected role and the state it transitions to."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


def closing_edits(state: int) -> str:
    """Return the insertions needed to complete the pattern after the last row."""
    return INSERT * {AFTER_SYSTEM: 2, AFTER_USER: 1}.get(state, 0)


class AuctionSolver:
    """Compute converged prices for the lattice of ``kinds``, given the price of each state after the last row."""

    def __init__(
        self, kinds: str, final_prices: Sequence[int], costs: EditCosts
    ) -> None:
        self._arcs = [arcs for kind in kinds for arcs in costs.arcs[kind]]
        self.prices = [0] * len(self._arcs) + list(final_prices)
        for block_end in range(len(self._arcs), 0, -_STRIDE * _NUM_STATES):
            block_start = max(block_end - _STRIDE * _NUM_STATES, 0)
            self.prices[block_start:block_end] = [
                min(self.prices[block_end : block_end + _NUM_STATES])
            ] * (block_end - block_start)
            for origin in range(block_start, block_start + _NUM_STATES):
                self._bid(origin, block_end)

    def trace(self, state: int) -> tuple[str, int]:
        """Return the lexicographically smallest minimum-cost edits of all rows from ``state``, and the final state."""
        node, edits, arcs, prices = state, [], self._arcs, self.prices
        while node < len(arcs):
            tight_arcs = (
                (edit, step)
                for edit, cost, step in arcs[node]
                if cost + prices[node + step] == prices[node]
            )
            edit, step = next(tight_arcs)
            edits.append(edit)
            node += step
        return "".join(edits), node - len(arcs)

    def _bid(self, origin: int, block_end: int) -> None:
        path, prices = [origin], self.prices
        while (node := path[-1]) < block_end:
            candidate_prices = [
                cost + prices[node + step] for _, cost, step in self._arcs[node]
            ]
            if prices[node] == (min_price := min(candidate_prices)):
                path.append(
                    node + self._arcs[node][candidate_prices.index(min_price)][2]
                )
            else:
                prices[node] = min_price
                if node != origin:
                    path.pop()
