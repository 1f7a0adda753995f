"""BPE as a lazily determinized finite-state transducer from bytes to token ids.

A token sequence is valid BPE output if and only if every adjacent pair is the BPE output for its own bytes (Berglund
and van der Merwe, "Formalizing BPE Tokenization", 2023). A nondeterministic transducer can therefore read a token's
bytes, guess where it ends, and continue if the token is compatible with the previous one.

A deterministic state is the set of remaining candidates, each with its pending tokens. A token is emitted once all
candidates agree on it, which requires a lookahead bounded by the vocabulary. The full automaton is far too large to
build, so each arc is built on first use. States and arcs are stored in flat arrays.
"""

from array import array
from collections.abc import Mapping, Sequence
from itertools import chain, groupby, repeat

import numpy as np
import pyarrow as pa

from vivabench.llm.bpe_merges import MergeHistory
from vivabench.llm.words import (
    to_list_array,
    lengths_to_offsets,
    positions_within_segments,
)

MAX_AUTOMATON_BYTES = 16 << 20

# An arc's key is ``state * _SYMBOLS + symbol``.
_END_OF_PIECE, _SYMBOLS = 256, 257

# Longer pieces are too rare to amortize the overhead of a vectorized step.
_MAX_VECTORIZED_PIECE_BYTES = 64

# Approximate size of a vectorized batch of pieces. The automaton's size is checked between batches.
_PIECE_BATCH_BYTES = 32 << 10

_BYTES_PER_SLOT = 32


class BpeTransducer:
    """Encodes pieces of text using a vocabulary's ``ranks``. Clears its states and arcs once they exceed ``max_bytes``."""

    def __init__(
        self, ranks: Mapping[bytes, int], max_bytes: int = MAX_AUTOMATON_BYTES
    ):
        self._ranks = ranks
        self._merges = MergeHistory(ranks)
        self._max_bytes = max_bytes
        self._stems = {
            prefix
            for token in ranks
            for end in range(2, len(token))
            if (prefix := token[:end]) not in ranks
        }
        self._forget()

    @property
    def lookahead(self) -> int:
        """The maximum number of pending bytes in any cached state."""
        return int(np.diff(self._states.offsets).max())

    @property
    def nbytes(self) -> int:
        """The size in bytes of the states and arcs."""
        return _nbytes(self._states) + _nbytes(self._arcs)

    def encode(self, pieces: Sequence[bytes]) -> pa.ListArray:
        """Return the token ids of each piece. A piece that is in the vocabulary is encoded as that single token."""
        lengths = np.fromiter(map(len, pieces), np.int64)
        piece_ranks = np.fromiter(map(self._ranks.get, pieces, repeat(-1)), np.int32)
        is_token = piece_ranks >= 0
        is_short = lengths <= _MAX_VECTORIZED_PIECE_BYTES
        token_idx, short_idx, long_idx = map(
            np.flatnonzero, (is_token, ~is_token & is_short, ~is_token & ~is_short)
        )

        batches = groupby(
            zip(
                (lengths[short_idx].cumsum() // _PIECE_BATCH_BYTES).tolist(),
                short_idx.tolist(),
            ),
            lambda x: x[0],
        )
        parts = [to_list_array(piece_ranks[token_idx], np.arange(len(token_idx) + 1))]
        parts += [
            self._run_abreast([pieces[i] for _, i in batch]) for _, batch in batches
        ]
        parts += [self._run_alone(pieces[i]) for i in long_idx]
        return pa.concat_arrays(parts).take(
            np.concatenate([token_idx, short_idx, long_idx]).argsort(kind="stable")
        )

    def _run_abreast(self, pieces: Sequence[bytes]) -> pa.ListArray:
        """Encode a batch of pieces in vectorized steps, recording the arc taken for each symbol."""
        if self.nbytes > self._max_bytes:
            self._forget()
        lengths = np.fromiter(map(len, pieces), np.int64)
        symbols = np.insert(
            np.frombuffer(b"".join(pieces), np.uint8).astype(np.int16),
            lengths.cumsum(),
            _END_OF_PIECE,
        )
        offsets = lengths_to_offsets(lengths + 1)
        visited_arcs = np.zeros(len(symbols), np.int32)
        positions = offsets[:-1]
        states = np.zeros(len(pieces), np.int64)
        while len(positions):
            current_symbols = symbols[positions]
            arcs = visited_arcs[positions] = self._follow(
                states * _SYMBOLS + current_symbols
            )
            is_active = current_symbols != _END_OF_PIECE
            positions = positions[is_active] + 1
            states = np.asarray(self._arcs.targets)[arcs[is_active]].astype(np.int64)
        return self._arcs.outputs(visited_arcs, offsets)

    def _follow(self, keys: np.ndarray) -> np.ndarray:
        """Look up the arc for each key, building any that are not cached."""
        arcs = np.asarray(self._arcs.slots)[keys % len(self._arcs.slots)]
        misses = np.flatnonzero(np.asarray(self._arcs.keys)[arcs] != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            arcs[misses] = np.fromiter(
                map(self._build_arc, new_keys.tolist()), np.int32
            )[inverse]
        return arcs

    def _run_alone(self, piece: bytes) -> pa.ListArray:
        state, token_ids = 0, array("i")
        for symbol in chain(piece, [_END_OF_PIECE]):
            arc = self._arcs.find(state * _SYMBOLS + symbol)
            if arc is None:
                if self.nbytes > self._max_bytes:
                    saved_state = self._states[state]
                    self._forget()
                    state = self._states.number(*saved_state)
                arc = self._build_arc(state * _SYMBOLS + symbol)
            state = self._arcs.targets[arc]
            token_ids += self._arcs.output(arc)
        return to_list_array(
            np.array(token_ids, np.int32), np.array([0, len(token_ids)])
        )

    def _forget(self) -> None:
        num_slots = self._max_bytes // _BYTES_PER_SLOT | 1
        self._states = self._arcs = None
        self._states, self._arcs = _StateTable(num_slots), _TransitionTable(num_slots)

    def _build_arc(self, key: int) -> int:
        """Build and cache the arc for ``key``.

        A candidate is an offset from which the pending bytes form a token prefix. Exactly one candidate can end here.
        """
        state, symbol = divmod(key, _SYMBOLS)
        pending, last_lengths = self._states[state]
        if symbol == _END_OF_PIECE:
            return self._arcs.add(
                key, 0, self._tokens(pending, last_lengths, len(pending))
            )
        pending += bytes((symbol,))
        candidates = [
            i
            for i in range(len(pending))
            if (suffix := pending[i:]) in self._ranks or suffix in self._stems
        ]
        last_lengths.append(
            len(pending) - self._ending(pending, last_lengths, candidates)
        )
        common_boundary = candidates[0]
        for boundary in candidates:
            while boundary != common_boundary:
                if boundary > common_boundary:
                    boundary -= last_lengths[boundary - 1]
                else:
                    common_boundary -= last_lengths[common_boundary - 1]
        target = self._states.number(
            pending[common_boundary:], last_lengths[common_boundary:]
        )
        return self._arcs.add(
            key, target, self._tokens(pending, last_lengths, common_boundary)
        )

    def _ending(
        self, pending: bytes, last_lengths: array, candidates: Sequence[int]
    ) -> int:
        """Return the candidate offset at which the last token starts if the piece ends here."""
        for start in candidates:
            if self._merges.give(token := pending[start:]):
                if not start or self._merges.keep_apart(
                    pending[start - last_lengths[start - 1] : start], token
                ):
                    return start
        raise ValueError("Some byte has no token.")

    def _tokens(self, pending: bytes, last_lengths: array, end: int) -> list[int]:
        """Return the token ids of the first ``end`` pending bytes."""
        tokens = []
        while end:
            start = end - last_lengths[end - 1]
            tokens.append(self._ranks[pending[start:end]])
            end = start
        return tokens[::-1]


class _StateTable:
    """Stores each state's pending bytes and, for each byte, the length of the last token if the piece ended there.

    Output after a confirmed token boundary does not depend on earlier input, so the pending bytes are the state's key.
    Each slot holds the latest state hashed to it, and evicted states are rebuilt on demand. State 0 is the start state.
    """

    def __init__(self, num_slots: int):
        self.unwritten = array("B")
        self.lasts = array("H")
        self.offsets = array("i", [0, 0])
        self.slots = array("i", [0]) * num_slots

    def __getitem__(self, state: int) -> tuple[bytes, array]:
        start, end = self.offsets[state : state + 2]
        return self.unwritten[start:end].tobytes(), self.lasts[start:end]

    def number(self, pending: bytes, last_lengths: array) -> int:
        slot = hash(pending) % len(self.slots)
        if self[self.slots[slot]][0] != pending:
            self.slots[slot] = len(self.offsets) - 1
            self.unwritten.frombytes(pending)
            self.lasts += last_lengths
            self.offsets.append(len(self.unwritten))
        return self.slots[slot]


class _TransitionTable:
    """Stores each arc's key, target state and output, with hash slots as in ``_StateTable``. Arc 0 matches no key."""

    def __init__(self, num_slots: int):
        self.keys = array("q", [-1])
        self.targets = array("i", [0])
        self.tokens = array("i")
        self.offsets = array("i", [0, 0])
        self.slots = array("i", [0]) * num_slots

    def find(self, key: int) -> int | None:
        arc = self.slots[key % len(self.slots)]
        return arc if self.keys[arc] == key else None

    def add(self, key: int, target: int, output: Sequence[int]) -> int:
        arc = self.slots[key % len(self.slots)] = len(self.keys)
        self.keys.append(key)
        self.targets.append(target)
        self.tokens.extend(output)
        self.offsets.append(len(self.tokens))
        return arc

    def output(self, arc: int) -> array:
        return self.tokens[self.offsets[arc] : self.offsets[arc + 1]]

    def outputs(self, arcs: np.ndarray, segment_offsets: np.ndarray) -> pa.ListArray:
        """Return the concatenated outputs of each segment of ``arcs``."""
        starts = np.asarray(self.offsets)[arcs]
        ends = np.asarray(self.offsets)[arcs + 1]
        positions = np.repeat(starts, ends - starts) + positions_within_segments(
            ends - starts
        )
        return to_list_array(
            np.asarray(self.tokens)[positions],
            lengths_to_offsets(ends - starts)[segment_offsets],
        )


def _nbytes(table: _StateTable | _TransitionTable) -> int:
    return sum(len(values) * values.itemsize for values in vars(table).values())
