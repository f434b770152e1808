"""Canonical, length-limited Huffman codes on numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

MAX_LENGTH = 20
CHECKPOINT_IDS = 256


def code_lengths(counts: np.ndarray, max_length: int = MAX_LENGTH) -> np.ndarray:
    """Optimal code length of every symbol, none above ``max_length``; 0 for a count of 0.

    Package-merge: each level merges the symbols with pairs of the level below; the
    cheapest ``2n - 2`` entries of the top level say how often each symbol is used.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_length:
        raise ValueError(f"{len(used)} symbols do not fit codes of {max_length} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    level, is_leaf = leaves, [np.ones(len(leaves), bool)]
    for _ in range(max_length - 1):
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, pairs])
        by_weight = np.argsort(both, kind="stable")
        level = both[by_weight]
        is_leaf.append(by_weight < len(leaves))
    wanted = 2 * len(used) - 2
    for flags in reversed(is_leaf):
        symbols = int(flags[:wanted].sum())
        lengths[order[:symbols]] += 1
        wanted = 2 * (wanted - symbols)
    return lengths


@dataclass(frozen=True)
class Codebook:
    """The code of every symbol, fixed by the code lengths alone."""

    lengths: np.ndarray

    @cached_property
    def _ordered(self) -> np.ndarray:
        used = np.flatnonzero(self.lengths)
        return used[np.argsort(self.lengths[used], kind="stable")]

    @cached_property
    def _spans(self) -> np.ndarray:
        """Number of ``MAX_LENGTH``-bit words that begin with each ordered symbol's code."""
        return np.int64(1) << (MAX_LENGTH - self.lengths[self._ordered].astype(np.int64))

    @cached_property
    def codes(self) -> np.ndarray:
        """Codes from the highest of 24 bits down."""
        codes = np.zeros(len(self.lengths), np.uint32)
        codes[self._ordered] = (np.cumsum(self._spans) - self._spans) << (24 - MAX_LENGTH)
        return codes

    @cached_property
    def table(self) -> np.ndarray:
        """Symbol for every possible next ``MAX_LENGTH`` bits."""
        table = np.zeros(1 << MAX_LENGTH, np.uint32)
        found = np.repeat(self._ordered, self._spans)
        table[: len(found)] = found
        return table

    def encode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of several id sequences, their byte offsets, and every id's bit offset.

        ``bounds`` are the ``n + 1`` offsets of the sequences in ``ids``; each begins at a
        whole byte.
        """
        sizes = self.lengths[ids].astype(np.int64)
        if len(ids) and not sizes.all():
            raise ValueError("an id has no code")
        bits = np.concatenate([[0], np.cumsum(sizes)])
        per_text = bits[bounds[1:]] - bits[bounds[:-1]]
        starts = np.concatenate([[0], np.cumsum((per_text + 7) // 8)])
        at = bits[:-1] + np.repeat(starts[:-1] * 8 - bits[bounds[:-1]], np.diff(bounds))
        # A code of at most 20 bits, shifted within its first byte, touches four bytes.
        shifted = (self.codes[ids].astype(np.uint64) << np.uint64(8)) >> (at & 7).astype(np.uint64)
        first = at >> 3
        out = np.zeros(int(starts[-1]) + 4, np.int64)
        for k in range(4):  # codes do not overlap, so adding the parts sets each bit once
            part = ((shifted >> np.uint64(24 - 8 * k)) & np.uint64(255)).astype(np.float64)
            out += np.bincount(first + k, part, len(out)).astype(np.int64)
        return out[: int(starts[-1])].astype(np.uint8), starts, at

    def decode(self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Ids of many runs side by side: ``counts[i]`` ids from bit ``starts[i]`` on, one run after another."""
        data = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.uint32)
        out = np.zeros(int(counts.sum()), np.uint32)
        order = np.argsort(-counts, kind="stable")
        at, put, left = starts[order].copy(), (np.cumsum(counts) - counts)[order], counts[order]
        for step in range(int(left.max(initial=0))):
            alive = int(np.searchsorted(-left, -step, side="left"))
            here = at[:alive]
            byte = here >> 3
            word = (data[byte] << 24) | (data[byte + 1] << 16) | (data[byte + 2] << 8) | data[byte + 3]
            ids = self.table[(word << (here & 7).astype(np.uint32)) >> np.uint32(32 - MAX_LENGTH)]
            out[put[:alive] + step] = ids
            at[:alive] = here + self.lengths[ids]
        return out
