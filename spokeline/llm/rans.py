"""Range asymmetric numeral coding of whole numbers with a fixed frequency table.

A block is coded by many interleaved coders that share one stream of words:
number ``i`` goes to coder ``i % lanes``, so one step handles a number of each
coder at once.  Blocks need only the table and can be decoded in any order.
"""

from __future__ import annotations

import numpy as np

SCALE = 20  # log2 of the sum of all frequencies
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
MASK = np.uint64(0xFFFFFFFF)
LANES = 2048


def frequencies(counts: np.ndarray) -> np.ndarray:
    """``counts`` scaled to sum to ``2 ** SCALE``; whatever occurs keeps at least 1."""
    if np.count_nonzero(counts) > 1 << SCALE:
        raise ValueError(f"at most {1 << SCALE} different numbers can be coded")
    total = 1 << SCALE
    out = np.maximum(counts * total // max(1, counts.sum()), counts > 0).astype(np.int64)
    over = int(out.sum()) - total
    for i in np.argsort(-out, kind="stable") if over > 0 else ():
        cut = min(over, int(out[i]) - 1)
        out[i] -= cut
        over -= cut
        if not over:
            break
    if over < 0 and len(out):
        out[np.argmax(out)] -= over
    return out


class Coder:
    """Codes numbers below ``len(freq)`` that have a frequency."""

    def __init__(self, freq: np.ndarray):
        self.freq = freq.astype(np.uint64)
        self.start = np.cumsum(self.freq) - self.freq
        self.slots: np.ndarray | None = None

    def encode(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(states, words)`` of one block: where decoding begins and what it reads."""
        lanes = max(1, min(LANES, len(values) // 64))
        state = np.full(lanes, LOW)
        steps = -(-len(values) // lanes)
        words = []
        for step in range(steps - 1, -1, -1):
            now = values[step * lanes:(step + 1) * lanes]
            x, f = state[:len(now)], self.freq[now]
            full = x >= ((LOW >> np.uint64(SCALE)) << WORD) * f
            words.append((x[full] & MASK).astype(np.uint32))
            x = np.where(full, x >> WORD, x)
            whole = x // f
            state[:len(now)] = (whole << np.uint64(SCALE)) + (x - whole * f) + self.start[now]
        return state, np.concatenate([*words[::-1], np.empty(0, np.uint32)])

    def decode(self, state: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` numbers of a block."""
        if self.slots is None:
            self.slots = np.repeat(np.arange(len(self.freq), dtype=np.uint32), self.freq.astype(np.int64))
        state, words = state.copy(), words.astype(np.uint64)
        out, lanes, at = np.empty(n, np.uint32), len(state), 0
        low = np.uint64((1 << SCALE) - 1)
        for first in range(0, n, lanes):
            x = state[:min(lanes, n - first)]
            slot = x & low
            now = self.slots[slot]
            out[first:first + len(x)] = now
            x = self.freq[now] * (x >> np.uint64(SCALE)) + slot - self.start[now]
            need = np.flatnonzero(x < LOW)
            x[need] = (x[need] << WORD) | words[at:at + len(need)]
            at += len(need)
            state[:len(x)] = x
        return out
