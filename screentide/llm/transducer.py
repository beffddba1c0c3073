"""Byte-pair encoding (BPE) as a lazily determinised finite-state transducer.

A token sequence is the BPE encoding of its bytes if and only if re-encoding each adjacent pair
yields the same pair (Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA",
2024). A nondeterministic automaton can therefore guess token boundaries and validate each token
against the previous one. A deterministic state is the set of active hypotheses. Tokens in their
common prefix are emitted, so the output delay is bounded by the vocabulary and is independent of
the input length.
"""

from array import array
from collections.abc import Mapping
from operator import concat

MAX_CACHED_TRANSITIONS = 250_000

# Sentinel symbol that follows the last byte of a piece.
_END_OF_INPUT = 256
_ALPHABET_SIZE = 257
_SINGLE_BYTES = [bytes([byte]) for byte in range(256)]

# The last emitted token (or b""), the tokens completed since, and the current partial token.
Hypothesis = tuple[bytes, ...]


class MergeTransducer:
    """Encodes pieces of text as token ranks using one transition table lookup per byte."""

    def __init__(
        self, ranks: Mapping[bytes, int], capacity: int = MAX_CACHED_TRANSITIONS
    ):
        if any(byte not in ranks for byte in _SINGLE_BYTES):
            raise ValueError("A byte-level vocabulary has a token for every byte.")
        self._ranks = ranks
        self._packed = {
            token: array("i", [rank]).tobytes() for token, rank in ranks.items()
        }
        prefixes = (token[:end] for token in ranks for end in range(1, len(token) + 1))
        # Intern the prefixes so that all states share one copy of each.
        self._beginnings = {prefix: prefix for prefix in prefixes}
        self._capacity = capacity
        self._neighbours: dict[bytes, bool] = {}
        self._forget()

    def _forget(self) -> None:
        """Reset the cache to the start state. A state's id is its index times `_ALPHABET_SIZE`."""
        self._states: list[tuple[Hypothesis, ...]] = [()]
        self._numbers: dict[tuple[Hypothesis, ...], int] = {(): 0}
        self._transitions: dict[int, tuple[int, bytes]] = {}

    def _number(self, hypotheses: tuple[Hypothesis, ...]) -> int:
        state_id = self._numbers.setdefault(
            hypotheses, len(self._states) * _ALPHABET_SIZE
        )
        if len(self._numbers) > len(self._states):
            self._states.append(hypotheses)
        return state_id

    def _merged(self, data: bytes) -> list[bytes]:
        """Apply reference BPE: repeatedly merge the lowest-ranked adjacent pair, leftmost first."""
        ranks = self._ranks
        tokens = [_SINGLE_BYTES[byte] for byte in data]
        while merges := [
            (ranks[merged_token], index)
            for index, merged_token in enumerate(map(concat, tokens, tokens[1:]))
            if merged_token in ranks
        ]:
            index = min(merges)[1]
            tokens[index] += tokens.pop(index + 1)
        return tokens

    def _may_follow(self, prev_token: bytes, token: bytes) -> bool:
        """Check whether a token pair re-encodes to itself. `prev_token` may be empty."""
        cache_key = self._packed[token] + prev_token
        if cache_key not in self._neighbours:
            if len(self._neighbours) >= 2 * self._capacity:
                self._neighbours.clear()
            expected = [prev_token, token] if prev_token else [token]
            self._neighbours[cache_key] = self._merged(prev_token + token) == expected
        return self._neighbours[cache_key]

    def _closed(self, hypotheses: tuple[Hypothesis, ...]) -> Hypothesis:
        """Return the only hypothesis that is valid if a token ends at the current position."""
        for hypothesis in hypotheses[:-1]:
            if hypothesis[-1] in self._packed and self._may_follow(
                hypothesis[-2], hypothesis[-1]
            ):
                return hypothesis
        return hypotheses[-1] if hypotheses else (b"",)

    def _determinise(self, state: int, symbol: int) -> tuple[int, bytes]:
        """Compute and cache a transition, returning the next state and the emitted packed ranks."""
        hypotheses = self._states[state // _ALPHABET_SIZE]
        if len(self._transitions) >= self._capacity:
            self._forget()
            state = self._number(hypotheses)
        completed = self._closed(hypotheses)
        common_length, active = len(completed), []
        if symbol != _END_OF_INPUT:
            byte = _SINGLE_BYTES[symbol]
            for hypothesis in hypotheses:
                if extended_prefix := self._beginnings.get(hypothesis[-1] + byte):
                    active.append((*hypothesis[:-1], extended_prefix))
                    while (
                        common_length >= len(hypothesis)
                        or hypothesis[:common_length] != completed[:common_length]
                    ):
                        common_length -= 1
            active.append((*completed, byte))
            # The last emitted token is only needed by hypotheses with no completed token after it.
            context = (
                completed[common_length - 1]
                if len(active[0]) == common_length + 1
                else b""
            )
            if common_length > 1 or context != completed[0]:
                active = [
                    (context, *hypothesis[common_length:]) for hypothesis in active
                ]
        transition = self._number(tuple(active)), b"".join(
            map(self._packed.get, completed[1:common_length])
        )
        self._transitions[state + symbol] = transition
        return transition

    def encode(self, piece: bytes) -> bytes:
        """Encode a piece as packed 32-bit token ranks. A piece in the vocabulary is never split."""
        if piece in self._packed:
            return self._packed[piece]
        state, output = 0, []
        for symbol in (*piece, _END_OF_INPUT):
            cached_transition = self._transitions.get(state + symbol)
            state, emitted = cached_transition or self._determinise(state, symbol)
            output.append(emitted)
        return b"".join(output)
