"""Vectorised word tokenization and hashing that avoids creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from skylattice.llm.arrays import (
    GOLDEN_RATIO_64,
    to_byte_string_array,
    counts_to_offsets,
    run_offsets,
    mix64,
)

# Word delimiters and the corresponding regular expressions.
WHITESPACE = " \t\n\x0b\x0c\r"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

LOWER_CASE = bytes(range(256)).lower()
BLOCK_BYTES = 4 * 2**20

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 48
_RABIN_KARP_BASES = 0xD1342543DE82EF95, 0xAF251AF3B0F025B5


def text_sizes(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text, plus one for its terminator."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices that split ``texts`` into blocks of roughly ``block_bytes``.

    Individual texts are never split, so a long text can produce a larger block.
    """
    block_ids = counts_to_offsets(text_sizes(texts))[:-1] // block_bytes
    return (slice(*bounds) for bounds in pairwise(run_offsets(block_ids).tolist()))


def blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into blocks based on the byte size of their ``text`` column."""
    for batch in batches:
        for rows in block_slices(batch["text"], block_bytes):
            yield batch[rows]
        pa.default_memory_pool().release_unused()


def encode_texts(texts: pa.Array, terminator: str = "") -> tuple[bytes, np.ndarray]:
    """Return a UTF-8 buffer of all texts, each followed by ``terminator``, and their offsets.

    Nulls are treated as empty strings.
    """
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), terminator, ""
    )
    offsets = counts_to_offsets(pc.binary_length(terminated).to_numpy())
    return terminated.buffers()[2][: offsets[-1]].to_pybytes(), offsets


class Words:
    """Texts split on whitespace after mapping each byte through ``translation_table``.

    Word ``i`` is ``bytes[starts[i]:stops[i]]``. Text ``t`` has ``counts[t]`` words, starting at
    word index ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes | None = None):
        data, text_offsets = encode_texts(texts, " ")
        self.bytes = np.frombuffer(
            b" " + data.translate(translation_table) + b" " * 8, np.uint8
        )
        is_word_byte = (self.bytes != 0x20) & (
            (self.bytes < 0x09) | (self.bytes > 0x0D)
        )
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[0::2] + 1
        self.stops = boundaries[1::2] + 1
        self._text_starts = text_offsets + 1
        self.offsets = np.searchsorted(self.starts, self._text_starts)
        self.counts = np.diff(self.offsets)

    def load(self, positions: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Read ``sizes`` bytes (at most eight) at each position as a little-endian integer."""
        unaligned = np.ndarray(len(self.bytes) - 7, "<u8", self.bytes, strides=(1,))
        return unaligned[positions] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        sizes = self.stops - self.starts
        hashes = mix64(
            sizes.astype(np.uint64) * GOLDEN_RATIO_64 ^ self.load(self.starts, sizes)
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            chunk = self.load(self.starts[pending] + offset, sizes[pending] - offset)
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[sizes[pending] > offset + 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.bytes[self.starts[i] : self.stops[i]]
            )
        return hashes

    def span_hashes(
        self, span_starts: np.ndarray, lengths: np.ndarray | int, second: bool = False
    ) -> np.ndarray:
        """Return Rabin-Karp hashes of the spans of ``lengths`` words starting at ``span_starts``.

        The polynomial is evaluated over the word hashes modulo 2**64. Each span is hashed in
        constant time as a difference of prefix sums, divided by the power of the base at its first
        word. Set ``second`` to compute a second hash with a different base.
        """
        base = _RABIN_KARP_BASES[second]
        prefix_sums = np.zeros(len(self.starts) + 1, np.uint64)
        np.cumsum(self.hashes() * self._powers(base), out=prefix_sums[1:])
        inverse_powers = self._powers(pow(base, -1, 2**64))
        return (
            prefix_sums[span_starts + lengths] - prefix_sums[span_starts]
        ) * inverse_powers[span_starts]

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words in ``keep_mask``, joined by single spaces."""
        starts = self.starts[keep_mask]
        stops = self.stops[keep_mask] + 1
        buffer = self.bytes.copy()
        buffer[stops - 1] = 0x20
        offsets = counts_to_offsets(keep_mask)[self.offsets]
        stops[offsets[1:][np.diff(offsets) > 0] - 1] -= 1
        return _concat_slices(buffer, starts, stops, offsets)

    def spaced(self, keep_mask: np.ndarray) -> pa.Array:
        """Remove words not in ``keep_mask`` and their trailing whitespace, preserving the rest."""
        starts = np.insert(self.starts, self.offsets[:-1], self._text_starts[:-1])
        stops = np.insert(self.starts, self.offsets[1:], self._text_starts[1:] - 1)
        keep_mask = np.insert(keep_mask, self.offsets[:-1], True) & (starts < stops)
        offsets = counts_to_offsets(keep_mask)[
            self.offsets + np.arange(len(self.offsets))
        ]
        return _concat_slices(self.bytes, starts[keep_mask], stops[keep_mask], offsets)

    def _powers(self, base: int) -> np.ndarray:
        return np.cumprod(np.full(len(self.starts), base, np.uint64))


def _concat_slices(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, slice_offsets: np.ndarray
) -> pa.Array:
    """Concatenate slices of ``data`` into strings, grouping the slices by ``slice_offsets``.

    The slices must be non-empty and in ascending order.
    """
    mask_deltas = np.zeros(len(data), np.int8)
    mask_deltas[starts] = 1
    mask_deltas[stops] -= 1
    selected_bytes = data[np.cumsum(mask_deltas, dtype=np.int8).view(bool)]
    return to_byte_string_array(
        counts_to_offsets(stops - starts)[slice_offsets], selected_bytes, pa.string()
    )
