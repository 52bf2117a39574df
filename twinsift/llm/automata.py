"""Infer a probabilistic automaton for a string format from examples (ALERGIA, Carrasco and Oncina 1994).

The examples are encoded as character classes and counted in a prefix tree. States with statistically
indistinguishable suffix distributions are merged, which collapses random sections into loops and keeps fixed structure.
"""

import math
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from os.path import commonprefix

# Each class is represented by its first member; any other character is its own class.
CHARACTER_CLASSES = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
)
CHARACTER_TO_CLASS = str.maketrans(
    {member: members[0] for members in CHARACTER_CLASSES for member in members}
)
MEMBER_LOG_PROBS = {
    members[0]: -math.log(len(members)) for members in CHARACTER_CLASSES
}
END_SYMBOL = ""
# Log-probability of a transition not seen in the examples.
UNSEEN_LOG_PROB = math.log(1e-3)


@dataclass(frozen=True)
class Automaton:
    """A string format: a literal ``prefix``, then ``states`` that map a class to (log-probability, next state)."""

    prefix: str
    shortest: int
    states: list[dict[str, tuple[float, int]]]

    def log_likelihood(self, value: str) -> float:
        """Return the log-probability of generating ``value``, or negative infinity if it lacks the prefix."""
        if not value.startswith(self.prefix):
            return -math.inf
        total, state = 0.0, 0
        for symbol in [
            *value[len(self.prefix) :].translate(CHARACTER_TO_CLASS),
            END_SYMBOL,
        ]:
            log_prob, state = self.states[state].get(symbol) or (UNSEEN_LOG_PROB, state)
            total += log_prob + MEMBER_LOG_PROBS.get(symbol, 0.0)
        return total


class _State:
    def __init__(self):
        self.counts: Counter[str] = Counter()
        self.next: dict[str, _State] = {}


def infer_automaton(examples: Sequence[str], significance: float = 0.01) -> Automaton:
    """Infer an automaton by merging prefix tree states that do not differ significantly, most frequent first."""
    prefix = commonprefix(list(examples))
    states = [
        _build_prefix_tree(
            example[len(prefix) :].translate(CHARACTER_TO_CLASS) for example in examples
        )
    ]
    tolerance = math.sqrt(math.log(2 / significance) / 2)
    while frontier := [
        (state, symbol)
        for state in states
        for symbol, child in state.next.items()
        if child not in states
    ]:
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        child = parent.next[symbol]
        # A low-count state is compatible with almost any other, so try the most likely merge target first.
        candidates = sorted(states, key=lambda target: -_log_likelihood(target, child))
        if target := next(
            (
                target
                for target in candidates
                if _states_compatible(target, child, tolerance)
            ),
            None,
        ):
            parent.next[symbol] = target
            _merge_states(target, child)
        else:
            states.append(child)

    def build_transitions(state: _State) -> dict[str, tuple[float, int]]:
        targets = {
            symbol: states.index(target) for symbol, target in state.next.items()
        }
        return {
            symbol: (_score(state, symbol), targets.get(symbol, 0))
            for symbol in state.counts
        }

    return Automaton(
        prefix, min(map(len, examples)), [build_transitions(state) for state in states]
    )


def _build_prefix_tree(sequences: Iterable[str]) -> _State:
    root = _State()
    for sequence in sequences:
        state = root
        for symbol in sequence:
            state.counts[symbol] += 1
            state = state.next.get(symbol) or state.next.setdefault(symbol, _State())
        state.counts[END_SYMBOL] += 1
    return root


def _score(state: _State, symbol: str) -> float:
    return (
        math.log(state.counts[symbol] / state.counts.total())
        if symbol in state.counts
        else UNSEEN_LOG_PROB
    )


def _log_likelihood(target: _State, source: _State) -> float:
    return sum(
        count * _score(target, symbol) for symbol, count in source.counts.items()
    )


def _states_compatible(target: _State, source: _State, tolerance: float) -> bool:
    """Apply Hoeffding's test to every symbol frequency of the two states and of their corresponding descendants."""
    pending = [(target, source)]
    while pending:
        first, second = pending.pop()
        n, m = first.counts.total(), second.counts.total()
        bound = tolerance * (n**-0.5 + m**-0.5)
        if any(
            abs(first.counts[s] / n - second.counts[s] / m) > bound
            for s in {*first.counts, *second.counts}
        ):
            return False
        pending += [
            (first.next[symbol], child)
            for symbol, child in second.next.items()
            if symbol in first.next
        ]
    return True


def _merge_states(target: _State, source: _State) -> None:
    """Add the counts of the ``source`` subtree to the states reached from ``target`` by the same symbols."""
    pending = [(target, source)]
    while pending:
        target_state, source_state = pending.pop()
        target_state.counts.update(source_state.counts)
        for symbol, child in source_state.next.items():
            if target_state.next.setdefault(symbol, child) is not child:
                pending.append((target_state.next[symbol], child))
