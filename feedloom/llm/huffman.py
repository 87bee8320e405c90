"""Canonical length-limited Huffman codes over token ids, encoded and decoded with numpy.

Codes are assigned in order of (length, id), so the code lengths alone describe
the code.  Bits are packed from the most significant bit of each byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Longest code in bits; the decoding table has one entry for each value of so many bits.
MAX_BITS = 20


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` by the package-merge method.

    ``counts`` holds one count per id; ids that never occur get length 0.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids do not fit codes of {max_bits} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    items, is_leaf = leaves, [np.ones(len(leaves), bool)]
    for _ in range(max_bits - 1):
        pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([leaves, pairs])
        by_weight = np.argsort(merged, kind="stable")
        items = merged[by_weight]
        is_leaf.append(by_weight < len(leaves))
    take = 2 * len(leaves) - 2
    for leaf in reversed(is_leaf):
        n = int(leaf[:take].sum())
        lengths[order[:n]] += 1
        take = 2 * (take - n)
    return lengths


@dataclass
class Code:
    """Encoder and table-driven decoder for one set of code lengths."""

    lengths: np.ndarray
    max_bits: int = MAX_BITS

    def __post_init__(self) -> None:
        self.lengths = self.lengths if len(self.lengths) else np.zeros(1, np.int64)
        used = np.flatnonzero(self.lengths)
        order = used[np.lexsort((used, self.lengths[used]))]
        spans = 1 << (self.max_bits - self.lengths[order])
        begins = np.cumsum(spans) - spans
        self.codes = np.zeros(len(self.lengths), np.uint64)
        self.codes[order] = begins >> (self.max_bits - self.lengths[order])
        self.symbols = np.zeros(1 << self.max_bits, np.uint32)
        self.symbols[: spans.sum()] = np.repeat(order, spans)
        self.steps = self.lengths[self.symbols].astype(np.uint8)

    def encode(self, ids: np.ndarray, every: int) -> tuple[bytes, np.ndarray]:
        """The packed bits of ``ids`` and the bit offset of each ``every``-th id."""
        n = self.lengths[ids]
        ends = np.cumsum(n)
        begins = ends - n
        word = begins >> 5
        # A code lies within the 64 bits that start at its 32-bit word; codes never share
        # bits, so adding the halves up word by word packs them, exactly in doubles.
        value = self.codes[ids] << (64 - n - (begins & 31)).astype(np.uint64)
        size = int(ends[-1] >> 5) + 2 if len(ids) else 0
        words = np.bincount(word, value >> np.uint64(32), size) + np.bincount(word + 1, value & np.uint64(0xFFFFFFFF), size)
        return words.astype(">u4").tobytes()[: -(-int(ends[-1]) // 8) if len(ids) else 0], begins[::every]

    def decode(self, data: bytes, offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The ids of all runs, one after the other: each has a bit offset and a number of ids.

        All runs advance together, one id per step.
        """
        raw = np.frombuffer(data + b"\0" * 4, np.uint8).astype(np.uint32)
        windows = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        longest = int(counts.max(initial=0))
        out = np.empty((longest, len(counts)), np.uint32)
        at, last = offsets.astype(np.int64), len(windows) - 1
        for step in range(longest):
            bits = windows[np.minimum(at >> 3, last)] >> (32 - self.max_bits - (at & 7)).astype(np.uint32)
            bits &= (1 << self.max_bits) - 1
            out[step] = self.symbols[bits]
            at += self.steps[bits]
        return out.T[np.arange(longest) < counts[:, None]]
