"""A Bloom filter of benchmark item windows that lets most documents skip the suffix automata.

There are no false negatives. The false positive rate grows as the filter fills up.
"""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, field

import numpy as np
import xxhash

from tallygrove.llm.suffix_automaton import BenchmarkItem

_PROBES = 12
# An odd multiplier with evenly mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class WindowFilter:
    """A Bloom filter backed by a byte array of any length. Tracks the widths of added windows."""

    cells: np.ndarray
    widths: set[int] = field(default_factory=set)

    def add(self, items: Iterable[BenchmarkItem]) -> None:
        """Add every window of the items to the filter."""
        hashes = [np.empty(0, np.uint64)]
        for item in items:
            if len(item.words) >= item.width:
                self.widths.add(item.width)
                hashes.append(_window_hashes(item.words, [item.width]))
        probes = np.concatenate(hashes)
        for _ in range(_PROBES):
            probes = _mix_hashes(probes)
            np.bitwise_or.at(self.cells, *self._places(probes))

    def may_match(self, words: Sequence[bytes]) -> bool:
        """Return whether `words` may contain an added window. False means it definitely doesn't."""
        probes = _window_hashes(words, self.widths)
        for _ in range(_PROBES):
            probes = _mix_hashes(probes)
            byte_indices, masks = self._places(probes)
            probes = probes[self.cells[byte_indices] & masks != 0]
            if not len(probes):
                return False
        return True

    def _places(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        byte_indices = ((probes >> 32) * np.uint64(len(self.cells))) >> 32
        return byte_indices.view(np.int64), 1 << ((probes >> 29) & 7).astype(np.uint8)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> 31)) * _HASH_MULTIPLIER


def _window_hashes(words: Sequence[bytes], widths: Collection[int]) -> np.ndarray:
    """Compute a rolling hash of every window of words, for each of the given widths."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    rolling = word_hashes
    window_hashes = [word_hashes[:0]]
    for width in range(1, max(widths, default=0) + 1):
        if width in widths:
            window_hashes.append(rolling)
        rolling = rolling[:-1] * _HASH_MULTIPLIER + word_hashes[width:]
    return np.concatenate(window_hashes)
