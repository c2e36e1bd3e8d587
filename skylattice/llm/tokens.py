"""Batch tokenization that encodes each distinct word in a block of texts only once."""

from __future__ import annotations

import codecs
import re
import struct
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from skylattice.llm.arrays import to_byte_string_array, counts_to_offsets
from skylattice.llm.words import encode_texts

ID_TYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_BYTES = 32
# Bytes that cannot start a whitespace character (ASCII or Unicode) or an added token.
_IS_WORD_START = ~np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3, ord("<")]
)
# Runs of Latin, Greek or Cyrillic letters, which the byte-level pre-tokenizer does not split.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+")


class BlockEncoder:
    """Encodes texts to the same ids as ``tokenizer``, without adding special tokens.

    Byte-level tokens never cross the boundary before a word's leading space, so texts are split
    there and the ids for each word are stored in ``cache``, up to a fixed number of entries. Other
    tokenizers encode each text in full.
    """

    def __init__(self, tokenizer: Tokenizer, cache: dict[bytes, bytes]):
        self._tokenizer, self._memory = tokenizer, cache
        self._merge = tokenizer.model.tokenize
        self._alphabet = _byte_alphabet()
        self._by_words = _splits_at_spaces(tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offset of each text."""
        data, text_offsets = encode_texts(texts)
        data = np.frombuffer(data, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_words:
            is_boundary[_token_boundaries(data, is_boundary)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_byte_string_array(boundaries, data, pa.binary()).dictionary_encode()
        get_cached = self._memory.get
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(
            [get_cached(word) or self._learn(word) for word in distinct], pa.binary()
        )
        encoded = encoded.take(words.indices)
        offsets = (
            counts_to_offsets(pc.binary_length(encoded).to_numpy()) // ID_TYPE.itemsize
        )
        ids = np.frombuffer(encoded.buffers()[2], ID_TYPE, offsets[-1])
        return ids, offsets[np.searchsorted(boundaries, text_offsets)]

    def _learn(self, word: bytes) -> bytes:
        if self._by_words and _PLAIN_WORD.fullmatch(word.decode()):
            byte_level_word, _ = codecs.charmap_decode(word, "strict", self._alphabet)
            ids = _pack_ids([token.id for token in self._merge(byte_level_word)])
        else:
            ids = _pack_ids(
                self._tokenizer.encode(word.decode(), add_special_tokens=False).ids
            )
        if (
            len(self._memory) < _MAX_CACHED_WORDS
            and len(word) <= _MAX_CACHED_WORD_BYTES
        ):
            self._memory[word] = ids
        return ids


def _token_boundaries(data: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token can cross.

    These fall before a space that precedes a word, on both sides of a newline that precedes a word,
    and between an ASCII or Latin-1 letter and a comma or period.
    """
    whitespace = np.flatnonzero(
        ((data == ord(" ")) | (data == ord("\n"))) & ~is_text_start[1:]
    )
    whitespace = whitespace[_IS_WORD_START[data[whitespace + 1]]]
    punctuation = np.flatnonzero((data[2:] == ord(",")) | (data[2:] == ord("."))) + 2
    prev_byte = data[punctuation - 1] | 0x20
    is_accented = (data[punctuation - 2] == 0xC3) & (prev_byte != "÷".encode()[1])
    punctuation = punctuation[
        is_accented | (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    ]
    return np.concatenate(
        [whitespace, whitespace[data[whitespace] == ord("\n")] + 1, punctuation]
    )


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    """Check for a plain byte-level tokenizer whose added tokens all look like ``<this>``."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(re.fullmatch(r"<[^\s.,]*", token.content) for token in added_tokens)
        and not any(token.lstrip or token.rstrip for token in added_tokens)
    )


def _byte_alphabet() -> str:
    """Return the byte-to-Unicode mapping used by byte-level vocabularies.

    Visible Latin-1 characters map to themselves, and other bytes to code points from 256 up.
    """
    substitutes = map(chr, count(256))
    latin1_chars = map(chr, range(256))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in latin1_chars
    )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
