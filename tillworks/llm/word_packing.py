"""Lossless dictionary encoding of words, to reduce the shuffle size of word sequences.

A word in the codebook is encoded as one to three bytes. Any other word is stored as its UTF-8 bytes plus a
terminator. Every encoded word ends in a byte that UTF-8 never uses, so packed strings are equal if and only if
their words are, and word boundaries can be found without the codebook.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.batches import to_bytes_and_offsets, from_bytes, lengths_to_offsets

_FIRST_END_BYTE, _LITERAL_END = 0xF5, 0xFF
_END_BYTES = _LITERAL_END - _FIRST_END_BYTE

MAX_CODED_WORDS = 1 << 17


class WordPacker:
    """Encodes texts using a codebook of up to ``MAX_CODED_WORDS`` distinct words, most frequent first."""

    def __init__(self, code_book: pa.Array) -> None:
        self._code_book = code_book.cast(pa.large_binary())
        prefix, terminator_index = np.divmod(np.arange(len(code_book)), _END_BYTES)
        digits = np.stack(
            [*np.divmod(prefix, _FIRST_END_BYTE), _FIRST_END_BYTE + terminator_index],
            axis=1,
        ).astype(np.uint8)
        is_significant = np.cumsum(digits, axis=1) > 0
        self._codes = from_bytes(
            digits[is_significant], lengths_to_offsets(is_significant.sum(axis=1))
        )

    def pack(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split valid UTF-8 on ASCII whitespace. Return the packed bytes and each word's offset and text index."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(is_word).dictionary_encode()
        vocabulary = words.dictionary.cast(pa.large_binary())
        terminator, separator = (
            pa.scalar(value, pa.large_binary())
            for value in (bytes([_LITERAL_END]), b"")
        )
        codes = self._codes.take(pc.index_in(vocabulary, self._code_book))
        encoded = pc.coalesce(
            codes, pc.binary_join_element_wise(vocabulary, terminator, separator)
        )
        return (
            *to_bytes_and_offsets(encoded.take(words.indices)),
            pc.list_parent_indices(tokens).filter(is_word).to_numpy(),
        )


def word_offsets(packed: np.ndarray) -> np.ndarray:
    """Return the start offset of each packed word, followed by the end offset of the last one."""
    return np.concatenate([[0], np.flatnonzero(packed >= _FIRST_END_BYTE) + 1])
