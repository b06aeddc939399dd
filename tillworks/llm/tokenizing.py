"""Batch text encoding with a tokenizer from the ``tokenizers`` library.

A byte-level tokenizer never merges across pre-tokenization boundaries, and most words repeat. Texts are therefore
split at guaranteed boundaries, each distinct piece is encoded once, and the token ids are reassembled with Arrow.
The result is identical to encoding each text whole, which is the fallback for all other tokenizers.
"""

from __future__ import annotations

import itertools
import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from tokenizers import Tokenizer, models, pre_tokenizers

from tillworks.llm.batches import to_bytes_and_offsets, from_bytes, lengths_to_offsets

_ID_LIST_TYPE = pa.large_list(pa.uint32())
_MAX_CACHE_BYTES = 16 << 20
_PIECES_PER_CALL = 500

_SPACE, _NEWLINE = b" ", b"\n"
# Lead bytes of non-whitespace characters. Non-ASCII whitespace starts with one of the four excluded bytes.
_IS_NON_SPACE_BYTE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
# Indexed by code point; covers one- and two-byte UTF-8 characters.
_IS_LETTER = np.array([chr(code).isalpha() for code in range(0x800)])


class TextEncoder:
    """Encodes whole texts without adding special tokens, truncating or padding."""

    def __init__(self, definition: str, special_strings_as_text: bool = False) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_strings_as_text
        self._token_bytes = (
            _token_bytes(self._tokenizer)
            if _splits_like_byte_level(self._tokenizer)
            else None
        )
        self._is_mark = _build_delimiter_mask(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and each text's offset into them."""
        if self._token_bytes is None:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            id_lists = pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()
        data, text_offsets = to_bytes_and_offsets(texts)
        split_offsets = _find_split_offsets(data, text_offsets, self._is_mark)
        pieces = from_bytes(data, split_offsets).dictionary_encode()
        id_lists = self._ids_of(pieces.dictionary).take(pieces.indices)
        return (
            id_lists.values.to_numpy(),
            id_lists.offsets.to_numpy()[np.searchsorted(split_offsets, text_offsets)],
        )

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.large_binary()), pa.array(
            [], _ID_LIST_TYPE
        )

    def _ids_of(self, pieces: pa.Array) -> pa.LargeListArray:
        if self._known.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        # Arrow rehashes the second argument on every call, so it must be the smaller side.
        matches = pc.index_in(self._known, pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        uncached = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(uncached))
        ids = pa.concat_arrays([self._known_ids, self._encode_pieces(uncached)])
        self._known, self._known_ids = pa.concat_arrays([self._known, uncached]), ids
        return ids.take(cache_indices)

    def _encode_pieces(self, pieces: pa.Array) -> pa.LargeListArray:
        batches = itertools.batched(
            pieces.cast(pa.large_string()).to_numpy(zero_copy_only=False),
            _PIECES_PER_CALL,
        )
        encode = self._tokenizer.encode_batch_fast
        batch_ids = (
            encode([batch], is_pretokenized=True, add_special_tokens=False)[0].ids
            for batch in batches
        )
        ids = np.fromiter(itertools.chain.from_iterable(batch_ids), np.uint32)
        # Tokens cover each piece byte for byte, so their cumulative lengths locate the piece boundaries.
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), to_bytes_and_offsets(pieces)[1]
        )
        return pa.LargeListArray.from_arrays(offsets, ids)


def get_shared_encoder(broadcast_args: Broadcast) -> TextEncoder:
    """Get or create this Python worker's encoder for the broadcast arguments.

    A worker reuses a broadcast's value across tasks. The encoder is stored in that value, so each task inherits the
    piece cache from earlier tasks, and the memory is freed once the worker moves on to another job.
    """
    worker_state = broadcast_args.value
    if "encoder" not in worker_state:
        worker_state["encoder"] = TextEncoder(**worker_state)
    return worker_state["encoder"]


def _splits_like_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer splits wherever ``_find_split_offsets`` does and has a token for every byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    split_bytes = set(_SPACE + _NEWLINE)
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            model.token_to_id(char) is not None for char in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or split_bytes & set(token.content.encode())
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length, indexed by id. The vocabulary represents each byte as one character."""
    lengths = {idx: len(token) for token, idx in tokenizer.get_vocab().items()}
    lengths |= {
        idx: len(token.content.encode())
        for idx, token in tokenizer.get_added_tokens_decoder().items()
    }
    table = np.zeros(max(lengths) + 1, dtype=np.int64)
    table[list(lengths)] = list(lengths.values())
    return table


def _build_delimiter_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Flag the bytes that end a run of letters: ASCII digits and punctuation, except those used in added tokens."""
    reserved = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    return np.isin(
        np.arange(256),
        [
            ord(char)
            for char in string.digits + string.punctuation
            if char not in reserved
        ],
    )


def _follows_a_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return whether each offset directly follows a one- or two-byte letter. Offsets must be nonzero."""
    lead = data[offsets - 2].astype(np.int32)
    last = data[offsets - 1].astype(np.int32)
    code_points = np.select(
        [last < 0x80, lead >> 5 == 0b110], [last, (lead & 0x1F) << 6 | last & 0x3F]
    )
    return _IS_LETTER[code_points]


def _find_split_offsets(
    data: np.ndarray, text_offsets: np.ndarray, is_delimiter: np.ndarray
) -> np.ndarray:
    """Find offsets where the byte-level regex always splits, regardless of the wider context."""
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[text_offsets] = True

    def find_before_word(separator: bytes) -> np.ndarray:
        offsets = np.flatnonzero(data[:-1] == separator[0])
        return offsets[
            _IS_NON_SPACE_BYTE[data[offsets + 1]] & ~is_boundary[offsets + 1]
        ]

    # A space attaches to the following word, while a newline before a word is a separate piece.
    spaces = find_before_word(_SPACE)
    newlines = find_before_word(_NEWLINE)
    delims = np.flatnonzero(is_delimiter[data[1:]]) + 1
    is_boundary[
        np.concatenate(
            [spaces, newlines, newlines + 1, delims[_follows_a_letter(data, delims)]]
        )
    ] = True
    return np.flatnonzero(is_boundary)
