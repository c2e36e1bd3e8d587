"""Convert between byte and code point offsets in UTF-8 data without decoding it."""

from __future__ import annotations

import numpy as np

from skylattice.llm.arrays import counts_to_offsets

# Minimum lead byte values of two-, three- and four-byte characters.
_UTF8_LEAD_BYTES = np.array([0xC0, 0xE0, 0xF0], np.uint8)


class CharacterIndex:
    """Sparse index of multi-byte characters and the number of continuation bytes before each.

    Between two entries, byte and code point offsets differ by a constant. ASCII text therefore
    needs no entries, and a conversion takes one binary search and one addition.
    """

    def __init__(self, data: np.ndarray):
        self._at_byte = np.flatnonzero(data >= _UTF8_LEAD_BYTES[0])
        self._extra = counts_to_offsets(
            np.searchsorted(_UTF8_LEAD_BYTES, data[self._at_byte], "right")
        )
        self._at_character = self._at_byte - self._extra[:-1]

    def __len__(self) -> int:
        return len(self._at_byte)

    def to_characters(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets, which must be on character boundaries, to code point offsets."""
        return byte_offsets - self._extra[np.searchsorted(self._at_byte, byte_offsets)]

    def to_bytes(self, char_offsets: np.ndarray) -> np.ndarray:
        """Convert code point offsets to byte offsets."""
        return (
            char_offsets
            + self._extra[np.searchsorted(self._at_character, char_offsets)]
        )
