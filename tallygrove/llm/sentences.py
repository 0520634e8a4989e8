"""Vectorized word and sentence segmentation for batches of texts.

A sentence ends at a newline, at a full-width terminator, or at a period, question mark, exclamation
mark or ellipsis followed by whitespace. Up to three closing quotes or brackets may come in between.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_MARKS = ".!?…"
_WIDE_MARKS = "。！？"
_CLOSERS = "\"'”’»)]"
_MAX_CLOSING_MARKS = 3
_OTHER, _MARK, _CLOSER, _WIDE_MARK, _SPACE = range(5)


class TextLayout(NamedTuple):
    """Text, word and sentence offsets for concatenated, newline-terminated texts.

    Each array holds the start offsets, followed by the end offset of the last element.
    """

    # Offsets in code points.
    texts: np.ndarray
    words: np.ndarray
    # Offsets in words.
    sentences: np.ndarray
    # The UTF-8 encoded words, each followed by one space, and their byte offsets.
    plain: bytes
    plain_words: np.ndarray

    def text_at(self, offsets: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each code point offset."""
        return self.texts.searchsorted(offsets, side="right") - 1


def _character_kinds() -> np.ndarray:
    """Build a character class lookup table. Code points from 2**16 up use the last entry."""
    characters = np.arange(2**16, dtype=np.uint32).view("U1")
    kinds = np.where(np.strings.isspace(characters), _SPACE, _OTHER).astype(np.uint8)
    for kind, members in {
        _MARK: _MARKS,
        _WIDE_MARK: _WIDE_MARKS,
        _CLOSER: _CLOSERS,
    }.items():
        kinds[list(map(ord, members))] = kind
    return kinds


_KINDS = _character_kinds()


def segment_texts(texts: Sequence[str]) -> TextLayout:
    """Find word and sentence offsets. Words end at Unicode whitespace or full-width terminators."""
    joined = "\n".join([*texts, ""])
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    kinds = _KINDS.take(code_points, mode="clip")
    is_non_space = kinds != _SPACE
    is_delimiter = kinds >= _WIDE_MARK
    word_starts = np.flatnonzero(is_non_space & np.append(True, is_delimiter[:-1]))

    terminator_ends = np.flatnonzero(kinds == _MARK) + 1
    for _ in range(_MAX_CLOSING_MARKS):
        terminator_ends += kinds[terminator_ends] == _CLOSER
    hard_breaks = np.flatnonzero((code_points == ord("\n")) | (kinds == _WIDE_MARK))
    breaks = np.append(hard_breaks, terminator_ends[kinds[terminator_ends] == _SPACE])

    for mark in _WIDE_MARKS:
        joined = joined.replace(mark, mark + " ")
    encoded = " ".join([*joined.split(), ""]).encode()
    return TextLayout(
        texts=np.cumsum([0, *(len(text) + 1 for text in texts)]),
        words=np.append(word_starts, len(code_points)),
        sentences=np.union1d(0, word_starts.searchsorted(breaks, side="right")),
        plain=encoded,
        plain_words=np.append(
            0, np.flatnonzero(np.frombuffer(encoded, np.uint8) == ord(" ")) + 1
        ),
    )
