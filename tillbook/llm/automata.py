"""Probabilistic automata over ASCII strings, inferred by merging the states of a prefix tree.

Inference uses ALERGIA (Carrasco and Oncina, "Learning stochastic regular grammars by means of a
state merging method", ICGI 1994), processing the most frequently visited states first.
"""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

import numpy as np

from tillbook.llm.batches import lengths_to_offsets

ALPHABET_SIZE = 128
STOP_SYMBOL = 0

# Negative log2 probability assigned to a symbol that was never observed in a state.
_UNSEEN_PENALTY_BITS = 14.0


@dataclass(frozen=True)
class Automata:
    """One or more deterministic automata with shared tables and separate start states.

    Both tables are indexed by ``[state, symbol]``: ``successors`` holds the next state and
    ``bits`` holds the symbol's log2 probability.
    """

    successors: np.ndarray
    bits: np.ndarray
    starts: tuple[int, ...] = (0,)

    @classmethod
    def side_by_side(cls, parts: Sequence["Automata"]) -> "Automata":
        parts_with_offsets = list(
            zip(parts, lengths_to_offsets([len(part.bits) for part in parts]).tolist())
        )
        return cls(
            np.concatenate(
                [part.successors + offset for part, offset in parts_with_offsets]
            ),
            np.concatenate([part.bits for part in parts]),
            tuple(
                start + offset
                for part, offset in parts_with_offsets
                for start in part.starts
            ),
        )

    def log_likelihood(self, strings: Sequence[str]) -> np.ndarray:
        """Return the log2 probability of each string (rows) under each automaton (columns)."""
        symbols = np.frombuffer(
            "".join(f"{string}\0" for string in strings).encode(), np.uint8
        )
        positions = lengths_to_offsets([len(string) + 1 for string in strings])[:-1]
        active_rows = np.arange(len(strings))
        states = np.tile(self.starts, (len(strings), 1))
        log_probs = np.zeros(states.shape)
        while len(active_rows):
            symbol = symbols[positions, None]
            log_probs[active_rows] += self.bits[states, symbol]
            has_next = symbol[:, 0] != STOP_SYMBOL
            states = self.successors[states, symbol][has_next]
            active_rows = active_rows[has_next]
            positions = positions[has_next] + 1
        return log_probs


def build_markov_chain(weights: np.ndarray) -> Automata:
    """Build a first-order Markov chain from a matrix of positive bigram weights."""
    successors = np.tile(np.arange(ALPHABET_SIZE), (ALPHABET_SIZE, 1))
    return Automata(successors, np.log2(weights / weights.sum(axis=1, keepdims=True)))


def infer_automaton(examples: Iterable[str], significance: float = 0.05) -> Automata:
    """Infer an automaton from examples by merging states that a Hoeffding test finds compatible."""
    hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
    state_ids = {_build_prefix_tree(examples): 0}
    while frontier := [
        (parent, symbol, state)
        for parent in state_ids
        for symbol, state in parent.successors.items()
        if state not in state_ids
    ]:
        parent, symbol, state = max(frontier, key=lambda edge: edge[2].counts.total())
        # Try the parent first: a low-count state is compatible with almost any other state, and is
        # most likely a continuation of its parent.
        merge_target = next(
            (
                other
                for other in (parent, *state_ids)
                if _are_states_compatible(other, state, hoeffding_factor)
            ),
            None,
        )
        if merge_target is None:
            state_ids[state] = len(state_ids)
        else:
            parent.successors[symbol] = merge_target
            _merge_states(state, merge_target)

    successors = np.repeat(np.arange(len(state_ids))[:, None], ALPHABET_SIZE, axis=1)
    log_probs = np.full(successors.shape, -_UNSEEN_PENALTY_BITS)
    for state, state_id in state_ids.items():
        counts = np.array(list(state.counts.values()))
        log_probs[state_id, list(state.counts)] = np.log2(counts / counts.sum())
        successors[state_id, list(state.successors)] = [
            state_ids[target] for target in state.successors.values()
        ]
    return Automata(successors, log_probs)


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    successors: dict[int, "_State"] = field(default_factory=dict)


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in example.encode("ascii"):
            state.counts[symbol] += 1
            if symbol not in state.successors:
                state.successors[symbol] = _State()
            state = state.successors[symbol]
        state.counts[STOP_SYMBOL] += 1
    return root


def _are_states_compatible(
    merge_target: _State, subtree: _State, hoeffding_factor: float
) -> bool:
    """Check whether two states have symbol distributions within the Hoeffding bound.

    The check also covers every pair of states reached from them by the same string.
    """
    stack = [(merge_target, subtree)]
    while stack:
        left, right = stack.pop()
        m, n = left.counts.total(), right.counts.total()
        bound = hoeffding_factor * (m**-0.5 + n**-0.5)
        if bound >= 1:
            continue
        observed_symbols = left.counts.keys() | right.counts.keys()
        if any(
            abs(left.counts[symbol] / m - right.counts[symbol] / n) > bound
            for symbol in observed_symbols
        ):
            return False
        shared_symbols = left.successors.keys() & right.successors.keys()
        stack += [
            (left.successors[symbol], right.successors[symbol])
            for symbol in shared_symbols
        ]
    return True


def _merge_states(subtree: _State, merge_target: _State) -> None:
    stack = [(subtree, merge_target)]
    while stack:
        source, target = stack.pop()
        target.counts.update(source.counts)
        for symbol, state in source.successors.items():
            if target.successors.setdefault(symbol, state) is not state:
                stack.append((state, target.successors[symbol]))
