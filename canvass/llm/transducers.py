"""Deterministic weighted finite-state transducers over a small alphabet."""

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass

# Transition function: (state, input symbol) -> (next state, output symbol, arc weight).
Rule = Callable[[Hashable, int], tuple[Hashable, int, float]]


@dataclass(frozen=True)
class Transducer:
    """``arcs[state][symbol]`` holds the next state, output and weight. The initial state is 0."""

    arcs: list[list[tuple[int, int, float]]]

    @classmethod
    def tabulate(
        cls, rule: Rule, initial_state: Hashable, n_symbols: int
    ) -> "Transducer":
        """Build a transducer over all states reachable from ``initial_state`` under ``rule``."""
        states = [initial_state]
        state_ids = {initial_state: 0}
        arcs = []
        for state in states:
            arcs.append([])
            for symbol in range(n_symbols):
                next_state, output, weight = rule(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1].append((state_ids[next_state], int(output), weight))
        return cls(arcs)

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output to ``other``, multiplying weights."""

        def composed_rule(
            states: tuple[int, int], symbol: int
        ) -> tuple[tuple[int, int], int, float]:
            next_state, intermediate, weight = self.arcs[states[0]][symbol]
            other_next_state, output, other_weight = other.arcs[states[1]][intermediate]
            return (next_state, other_next_state), output, weight * other_weight

        return Transducer.tabulate(composed_rule, (0, 0), len(self.arcs[0]))

    def run(self, symbols: Iterable[int]) -> Iterator[tuple[int, float]]:
        """Yield the output symbol and weight for each input symbol."""
        state = 0
        for symbol in symbols:
            state, output, weight = self.arcs[state][symbol]
            yield output, weight
