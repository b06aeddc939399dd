"""Deterministic weighted finite-state transducers that emit one output symbol per input symbol."""

from __future__ import annotations

import functools
from collections.abc import Callable, Hashable, Iterable
from typing import NamedTuple


class Arc(NamedTuple):
    state: Hashable
    output: str
    weight: float = 1.0


# Each state's outgoing arcs, keyed by input symbol. States are numbered, and 0 is the start state.
Transducer = list[dict[str, Arc]]


def tabulate(
    rule: Callable[[Hashable, str], Arc], start_state: Hashable, alphabet: Iterable[str]
) -> Transducer:
    """Build a rule's transition table over the states reachable from ``start_state``."""
    state_ids = {start_state: 0}
    states = [start_state]
    table = []
    for state in states:
        arcs = {symbol: rule(state, symbol) for symbol in alphabet}
        for arc in arcs.values():
            if arc.state not in state_ids:
                state_ids[arc.state] = len(states)
                states.append(arc.state)
        table.append(
            {
                symbol: arc._replace(state=state_ids[arc.state])
                for symbol, arc in arcs.items()
            }
        )
    return table


def compose(*transducers: Transducer) -> Transducer:
    """Compose transducers so that each one's output is the next one's input. Weights are multiplied."""

    def compose_pair(first: Transducer, second: Transducer) -> Transducer:
        def transition(states: tuple[int, int], symbol: str) -> Arc:
            first_arc = first[states[0]][symbol]
            second_arc = second[states[1]][first_arc.output]
            return Arc(
                (first_arc.state, second_arc.state),
                second_arc.output,
                first_arc.weight * second_arc.weight,
            )

        return tabulate(transition, (0, 0), first[0])

    return functools.reduce(compose_pair, transducers)
