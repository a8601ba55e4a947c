"""Range asymmetric numeral system (rANS) coding of token ids, vectorised over lanes.

All coders share one table of frequencies that sum to 2**TABLE_BITS. A run of
tokens is cut into segments of ``LANES`` interleaved lanes; each segment starts
from stored lane states at a stored place of the byte stream and carries its
own checksum. So any segment can be decoded without the ones before it, and
here all segments of a block are decoded side by side.
"""

from __future__ import annotations

import zlib

import numpy as np

TABLE_BITS = 20
LANES = 256
STEPS = 256
# States stay in [2**31, 2**63) and give up 32 bits at a time.
LOWEST = np.uint64(1 << 31)
WORD_BITS = np.uint64(32)
WORD = np.uint64((1 << 32) - 1)
HEADER = np.dtype([("tokens", "<u8"), ("steps", "<u4"), ("segments", "<u4")])


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Frequencies in proportion to ``counts`` that sum to 2**TABLE_BITS, none of a used token zero."""
    total, size = counts.sum(), 1 << TABLE_BITS
    if not total:
        return np.r_[size, np.zeros(max(0, len(counts) - 1), np.int64)]
    if np.count_nonzero(counts) > size:
        raise ValueError(f"more than {size} different tokens")
    scaled = np.where(counts > 0, np.maximum(1, counts.astype(float) * size // total), 0).astype(np.int64)
    # Rounding leaves some to give, or, with many rare tokens, to take back: the commonest bear it.
    order, rest = np.argsort(-scaled, kind="stable"), size - int(scaled.sum())
    if rest >= 0:
        scaled[order[0]] += rest
    for token in order:
        if rest >= 0:
            break
        taken = min(-rest, int(scaled[token]) // 2)
        scaled[token] -= taken
        rest += taken
    return scaled


class Coder:
    """Encodes and decodes blocks of token ids with one frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self.frequency = frequencies.astype(np.uint64)
        self.start = np.r_[0, np.cumsum(frequencies)[:-1]].astype(np.uint64)
        self.token_at = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    def encode(self, ids: np.ndarray) -> bytes:
        """One block: header, word count, checksum and lane states of each segment, words."""
        steps = int(min(STEPS, max(1, -(-len(ids) // LANES))))
        segments = -(-len(ids) // (LANES * steps))
        # The last segment is filled up with the commonest token, which costs next to nothing.
        padded = np.full(segments * steps * LANES, np.argmax(self.frequency), np.int64)
        padded[:len(ids)] = ids
        padded = padded.reshape(segments, steps, LANES)
        state = np.full((segments, LANES), LOWEST)
        words = np.zeros(padded.shape, np.uint32)
        given = np.zeros(padded.shape, bool)
        bits, room = np.uint64(TABLE_BITS), np.uint64(63 - TABLE_BITS)
        for step in range(steps - 1, -1, -1):
            token = padded[:, step]
            frequency = self.frequency[token]
            full = state >= frequency << room
            words[:, step], given[:, step] = state & WORD, full
            state = np.where(full, state >> WORD_BITS, state)
            whole = state // frequency
            state = (whole << bits) + (state - whole * frequency) + self.start[token]
        lengths = given.sum(axis=(1, 2)).astype("<u4")
        checks = np.array([zlib.crc32(ids[i:i + steps * LANES].astype("<u4").tobytes())
                           for i in range(0, len(ids), steps * LANES)], "<u4")
        header = np.array([(len(ids), steps, segments)], HEADER)
        return b"".join([header.tobytes(), lengths.tobytes(), checks.tobytes(),
                         state.astype("<u8").tobytes(), words[given].astype("<u4").tobytes()])

    def decode(self, block: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
        """The ids of segments ``first`` to ``last`` (exclusive), all by default, checked."""
        tokens, steps, segments = (int(v) for v in np.frombuffer(block, HEADER, 1)[0])
        last = segments if last is None else min(last, segments)
        first = min(first, last)
        at = HEADER.itemsize
        lengths = np.frombuffer(block, "<u4", segments, at)
        checks = np.frombuffer(block, "<u4", segments, at + 4 * segments)
        states = np.frombuffer(block, "<u8", segments * LANES, at + 8 * segments).reshape(segments, LANES)
        words = np.frombuffer(block, "<u4", -1, at + 8 * segments + 8 * segments * LANES).astype(np.uint64)
        words = np.r_[words, np.uint64(0)]
        begin = np.r_[0, np.cumsum(lengths, dtype=np.int64)][first:last, None]
        state, found = states[first:last].astype(np.uint64), np.empty((last - first, steps, LANES), np.uint32)
        bits, mask = np.uint64(TABLE_BITS), np.uint64((1 << TABLE_BITS) - 1)
        for step in range(steps):
            slot = state & mask
            token = self.token_at[slot]
            found[:, step] = token
            state = self.frequency[token] * (state >> bits) + slot - self.start[token]
            low = state < LOWEST
            taken = np.cumsum(low, axis=1)
            place = np.minimum(begin + taken - 1, len(words) - 1)
            state = np.where(low, (state << WORD_BITS) | words[place], state)
            begin = begin + taken[:, -1:]
        size = steps * LANES
        ids = found.reshape(-1)[:max(0, min(tokens, last * size) - first * size)]
        for i in range(first, last):
            part = ids[(i - first) * size:(i - first + 1) * size]
            if zlib.crc32(part.astype("<u4").tobytes()) != checks[i]:
                raise ValueError(f"segment {i} of a token block does not match its checksum")
        return ids
