"""Weighted finite-state transducers with one output per input. A path's weight is the product of its arc weights."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from dataclasses import dataclass

State = Hashable
# (next state, output symbol, weight)
Arc = tuple[State, str, float]


@dataclass(frozen=True)
class Transducer:
    """A weighted FST with ``arcs`` by state and input symbol, and ``final`` weights (0 for non-accepting states)."""

    start: State
    arcs: Mapping[State, Mapping[str, list[Arc]]]
    final: Mapping[State, float]

    @classmethod
    def from_rule(
        cls,
        alphabet: Iterable[str],
        start: State,
        transition_fn: Callable[[State, str], Iterable[Arc]],
        final_weight_fn: Callable[[State], float] = lambda state: 1.0,
    ) -> Transducer:
        """Build a transducer by evaluating ``transition_fn`` for every state reachable from ``start``."""
        arcs, stack = {}, [start]
        while stack:
            if (state := stack.pop()) not in arcs:
                arcs[state] = {
                    symbol: list(transition_fn(state, symbol)) for symbol in alphabet
                }
                stack += [
                    next_state
                    for outgoing_arcs in arcs[state].values()
                    for next_state, _, _ in outgoing_arcs
                ]
        return cls(start, arcs, {state: final_weight_fn(state) for state in arcs})

    def compose(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output into ``other``."""

        def compose_arcs(state: State, symbol: str) -> Iterator[Arc]:
            for next_state, intermediate_symbol, weight in self.arcs[state[0]][symbol]:
                for other_next_state, output, other_weight in other.arcs[state[1]][
                    intermediate_symbol
                ]:
                    yield (next_state, other_next_state), output, weight * other_weight

        def get_final_weight(state: State) -> float:
            return self.final[state[0]] * other.final[state[1]]

        return Transducer.from_rule(
            self.arcs[self.start],
            (self.start, other.start),
            compose_arcs,
            get_final_weight,
        )

    def total_weight(self, symbols: Iterable[str]) -> float:
        """Sum the weights of all paths that accept ``symbols`` (the forward algorithm)."""
        state_weights = {self.start: 1.0}
        for symbol in symbols:
            prev_weights, state_weights = state_weights, {}
            for state, prefix_weight in prev_weights.items():
                for next_state, _, weight in self.arcs[state][symbol]:
                    state_weights[next_state] = (
                        state_weights.get(next_state, 0.0) + prefix_weight * weight
                    )
        return sum(
            weight * self.final[state] for state, weight in state_weights.items()
        )
