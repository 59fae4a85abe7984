"""Byte-pair encoding (BPE) as a finite-state transducer, with a UTF-8 state machine for streaming decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair of tokens encodes to itself
(Berglund and van der Merwe, 2023). A non-deterministic transducer can therefore guess token boundaries and check each
token against only the previous one. The determinised transducer tracks all hypotheses at once and emits their common
prefix. A later byte can change a token only through a chain of merges of increasing rank, so the vocabulary bounds the
output delay. The determinised transducer is too large to precompute, so its states are built lazily.
"""

import base64
import math
from array import array
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsgraph.llm.arrays import concat_ranges
from newsgraph.llm.batches import to_byte_buffer, list_array


@dataclass(frozen=True)
class Merges:
    """A BPE vocabulary. ``ids`` maps tokens to merge ranks, and ``halves`` maps merged tokens to their two parts."""

    ids: dict[bytes, int]
    halves: dict[bytes, tuple[bytes, bytes]]

    @classmethod
    def from_rank_lines(cls, lines: Iterable[str]) -> "Merges":
        """Parse the lines of a ``.tiktoken`` file, each a Base64 token and its rank separated by a space."""
        return cls.from_ranks(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(str.split, lines)
            }
        )

    @classmethod
    def from_ranks(cls, ids: dict[bytes, int]) -> "Merges":
        """Recover the merges by running BPE on each token. Every byte must be a token, and ranks must not decrease."""
        if any(bytes([byte]) not in ids for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        halves = {}
        for token in ids:
            parts, merge_ranks = [bytes([byte]) for byte in token], []
            while candidates := [
                (ids[a + b], i)
                for i, (a, b) in enumerate(zip(parts, parts[1:]))
                if a + b in ids
            ]:
                rank, i = min(candidates)
                merge_ranks.append(rank)
                if len(parts) == 2:
                    halves[token] = tuple(parts)
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            if token in halves and merge_ranks != sorted(merge_ranks):
                raise ValueError(
                    f"the token {token!r} needs a merge that ranks after it"
                )
        return cls(ids, halves)

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        """Return whether a token pair encodes to itself, i.e. no merge across the boundary takes priority."""
        ids, halves = self.ids, self.halves
        left_limit = right_limit = math.inf
        while True:
            boundary_rank = ids.get(left + right, math.inf)
            if boundary_rank < left_limit and boundary_rank <= right_limit:
                return False
            left_rank = ids[left] if left in halves else -1
            right_rank = ids[right] if right in halves else -1
            if left_rank > right_rank:
                left_limit, left = left_rank, halves[left][1]
            elif right_rank >= 0:
                right_limit, right = right_rank, halves[right][0]
            else:
                return True


# A candidate tokenisation: the completed tokens not yet emitted, and the prefix of the current token.
_Hypothesis = tuple[tuple[bytes, ...], bytes]

# The input alphabet is the 256 byte values plus an end-of-piece marker.
END = 256
_BLOCK_SIZE = 16

# Below this many pieces, sequential encoding is faster than vectorised encoding.
_MIN_LOCKSTEP_PIECES = 50


class Transducer:
    """A lazily determinised BPE encoder, vectorised across pieces. Its state cache is reset at ``max_states``.

    A state represents the active hypotheses, the last of which assumes that the piece ends here. The transition table
    is a flat integer pool: a state's row maps a symbol's high bits to a block, which maps its low bits to a transition
    (the next state, the number of ids emitted, and those ids). A pointer of 0 means not yet computed.
    """

    START = _BLOCK_SIZE

    def __init__(self, merges: Merges, max_states: int = 200_000):
        self._merges = merges
        self._max_states = max_states
        self._tokens = {
            token: token
            for token in merges.ids
            if len(token) == 1 or token in merges.halves
        }
        self._beginnings = {
            prefix: prefix
            for token in self._tokens
            for prefix in _proper_prefixes(token)
        }
        self._unmerged = pa.array(merges.ids.keys() - self._tokens.keys(), pa.binary())
        self._forget()

    def _forget(self, active_states: Iterable[int] = ()) -> list[int]:
        """Reset the state cache and return the new ids of ``active_states``."""
        retained = [self._guesses[state] for state in active_states]
        self._pool, self._states, self._guesses = array("i", [0] * _BLOCK_SIZE), {}, {}
        self._state((((), b""),))
        return [self._state(hypotheses) for hypotheses in retained]

    def _append(self, values: Iterable[int]) -> int:
        offset = len(self._pool)
        self._pool.extend(values)
        return offset

    def _read(self, offsets: np.ndarray) -> np.ndarray:
        return np.frombuffer(self._pool, np.int32)[offsets]

    def _state(self, hypotheses: tuple[_Hypothesis, ...]) -> int:
        state = self._states.get(hypotheses)
        if state is None:
            state = self._states[hypotheses] = self._append(
                [0] * (END // _BLOCK_SIZE + 1)
            )
            self._guesses[state] = hypotheses
        return state

    def _advance(
        self, previous: tuple[_Hypothesis, ...], byte: bytes
    ) -> tuple[int, tuple[bytes, ...]]:
        """Consume one byte and return the next state and the leading tokens common to all hypotheses."""
        hypotheses, terminal = [], None
        for pending, prefix in previous:
            if extended := self._beginnings.get(prefix + byte):
                hypotheses.append((pending, extended))
            token = None if terminal else self._tokens.get(prefix + byte)
            if token and (not pending or self._merges.stay_apart(pending[-1], token)):
                terminal = ((*pending, token), b"")
        hypotheses.append(terminal)
        if emitted := hypotheses[0][0] and commonprefix(
            [pending for pending, _ in hypotheses]
        ):
            hypotheses = [
                (pending[len(emitted) :], prefix) for pending, prefix in hypotheses
            ]
        return self._state(tuple(hypotheses)), emitted

    def _determinise(self, state: int, symbol: int) -> int:
        hypotheses, (high, low) = self._guesses[state], divmod(symbol, _BLOCK_SIZE)
        target, tokens = (
            (self.START, hypotheses[-1][0])
            if symbol == END
            else self._advance(hypotheses, bytes([symbol]))
        )
        block = self._pool[state + high] = self._pool[state + high] or self._append(
            [0] * _BLOCK_SIZE
        )
        self._pool[block + low] = self._append(
            [target, len(tokens), *map(self._merges.ids.get, tokens)]
        )
        return self._pool[block + low]

    def _transitions(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return self._read(
            self._read(states + symbols // _BLOCK_SIZE) + (symbols & _BLOCK_SIZE - 1)
        )

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Advance the most recently returned states by one symbol each. Return (next states, id counts, ids)."""
        if len(self._states) > self._max_states + len(states):
            states = np.array(self._forget(states.tolist()))
        transitions = self._transitions(states, symbols)
        if (uncached := transitions == 0).any():
            for state, symbol in set(
                zip(states[uncached].tolist(), symbols[uncached].tolist(), strict=True)
            ):
                self._determinise(state, symbol)
            transitions[uncached] = self._transitions(
                states[uncached], symbols[uncached]
            )
        counts = self._read(transitions + 1)
        return (
            self._read(transitions),
            counts,
            self._read(concat_ranges(transitions + 2, counts)),
        )

    def _finish(
        self, hypotheses: tuple[_Hypothesis, ...], symbols: np.ndarray
    ) -> array:
        """Encode the remaining symbols of one piece sequentially and return the token ids."""
        state, ids = self._state(hypotheses), array("i")
        for symbol in symbols.data:
            if len(self._states) > self._max_states:
                (state,) = self._forget([state])
            pool = self._pool
            ptr = pool[
                pool[state + symbol // _BLOCK_SIZE] + symbol % _BLOCK_SIZE
            ] or self._determinise(state, symbol)
            state = pool[ptr]
            ids += pool[ptr + 2 : ptr + 2 + pool[ptr + 1]]
        return ids

    def encode(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode pre-tokenised pieces to ids. A piece in the vocabulary gets one id, even if no merge produces it."""
        data, offsets = to_byte_buffer(pieces)
        symbols = np.insert(data.astype(np.int16), offsets[1:], END)
        is_unmerged = pc.is_in(pieces, self._unmerged).to_numpy(zero_copy_only=False)
        piece_idx = array("q", np.flatnonzero(is_unmerged))
        ids = array(
            "i", map(self._merges.ids.get, pieces.filter(is_unmerged).to_pylist())
        )

        active = np.flatnonzero(~is_unmerged)
        positions, states = offsets[active] + active, np.full(len(active), self.START)
        while len(active) >= _MIN_LOCKSTEP_PIECES:
            states, counts, emitted = self.step(states, symbols[positions])
            piece_idx.frombytes(np.repeat(active, counts).tobytes())
            ids.frombytes(emitted.tobytes())
            has_more = symbols[positions] != END
            active, positions, states = (
                active[has_more],
                positions[has_more] + 1,
                states[has_more],
            )
        for piece, pos, hypotheses in zip(
            active, positions, [self._guesses[state] for state in states], strict=True
        ):
            remaining_ids = self._finish(
                hypotheses, symbols[pos : offsets[piece + 1] + piece + 1]
            )
            piece_idx += array("q", [piece]) * len(remaining_ids)
            ids += remaining_ids
        piece_idx = np.asarray(piece_idx)
        ids = np.asarray(ids)
        return list_array(
            np.bincount(piece_idx, minlength=len(pieces)),
            ids[np.argsort(piece_idx, kind="stable")],
        )


def _proper_prefixes(token: bytes) -> Iterable[bytes]:
    return (token[:end] for end in range(1, len(token)))


# Well-formed UTF-8 (Unicode, table 3-7). Maps each range of lead bytes to the required continuation byte ranges.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_UTF8_SEQUENCES = {
    range(0xC2, 0xE0): (_CONTINUATION_BYTES,),
    range(0xE0, 0xE1): (range(0xA0, 0xC0), _CONTINUATION_BYTES),
    range(0xE1, 0xED): (_CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xED, 0xEE): (range(0x80, 0xA0), _CONTINUATION_BYTES),
    range(0xEE, 0xF0): (_CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xF0, 0xF1): (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xF1, 0xF4): (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xF4, 0xF5): (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
}
_CONTINUATIONS_BY_LEAD_BYTE = {
    lead: expected for leads, expected in _UTF8_SEQUENCES.items() for lead in leads
}


class StreamDecoder:
    """An incremental decoder from token ids to text that handles characters split across tokens.

    The bytes of an incomplete character are buffered. Malformed bytes and unknown ids are replaced with U+FFFD.
    """

    def __init__(self, merges: Merges):
        self._tokens = np.full(max(merges.ids.values()) + 2, "\ufffd".encode(), object)
        for token, token_id in merges.ids.items():
            self._tokens[token_id] = token
        self._unfinished = b""

    def feed(self, ids: Sequence[int]) -> str:
        """Decode ``ids`` and return the completed characters."""
        tokens = self._tokens.take(
            np.asarray(ids, np.int32).view(np.uint32), mode="clip"
        )
        data = self._unfinished + b"".join(tokens.tolist())
        # UTF-8 is self-synchronising, so the decoder state depends only on the last three bytes.
        expected, n_pending = (), 0
        for byte in data[-3:]:
            if expected and byte in expected[0]:
                expected, n_pending = expected[1:], n_pending + 1
            else:
                expected = _CONTINUATIONS_BY_LEAD_BYTE.get(byte, ())
                n_pending = 1
        n_complete = len(data) - n_pending if expected else len(data)
        self._unfinished = data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer and reset the decoder. An incomplete trailing character is treated as malformed."""
        pending, self._unfinished = self._unfinished, b""
        return pending.decode(errors="replace")
