"""Token shard file format: bit-packed token ids that a training job can read with random access, without Spark.

All numbers are little-endian. A shard contains, in order:

- the token ids in blocks of ``BLOCK_IDS``, using ``width`` bits per id;
- each block's byte offset plus the final end offset (int64), then each block's CRC-32 (uint32);
- each document's token offset plus the final end offset (int64), then the ids (int64) and their validity flags (byte);
- the trailer: ``width``, ids per block, block count, document count and the magic bytes.

The index tables come last so that a writer never buffers more than one block of ids.
"""

from __future__ import annotations

import struct
import zlib
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from tillworks.llm.batches import lengths_to_offsets
from tillworks.llm.bit_packing import pack, unpack

# A multiple of eight, so that every block is byte-aligned.
BLOCK_IDS = 4096

_MAGIC = b"TWTOKEN1"
_TRAILER = "<IIQQ8s"


class ShardWriter:
    """Writes one shard to a stream. Call ``add`` for each batch of documents, then ``finish``."""

    def __init__(self, stream: BinaryIO, width: int) -> None:
        self.n_docs = self.n_tokens = 0
        self._stream, self._width = stream, width
        self._pending = np.empty(0, dtype=np.uint32)
        self._block_sizes: list[int] = []
        self._checksums: list[int] = []
        self._doc_ids = [pa.array([], pa.int64())]
        self._doc_lengths = [np.empty(0, dtype=np.int64)]

    def add(
        self, doc_ids: pa.Int64Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        self.n_docs, self.n_tokens = self.n_docs + len(doc_ids), self.n_tokens + len(
            token_ids
        )
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._doc_lengths.append(lengths)
        pending = np.concatenate([self._pending, token_ids])
        full_blocks, self._pending = np.split(
            pending, [len(pending) - len(pending) % BLOCK_IDS]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> None:
        self._write_blocks(self._pending)
        doc_ids = pa.concat_arrays(self._doc_ids)
        tables = (
            lengths_to_offsets(np.array(self._block_sizes, dtype=np.int64)),
            self._checksums,
            lengths_to_offsets(np.concatenate(self._doc_lengths)),
            doc_ids.fill_null(0),
            doc_ids.is_valid(),
        )
        for values, (dtype, _) in zip(
            tables, _table_layout(len(self._checksums), self.n_docs), strict=True
        ):
            self._stream.write(np.asarray(values).astype(dtype).tobytes())
        self._stream.write(
            struct.pack(
                _TRAILER,
                self._width,
                BLOCK_IDS,
                len(self._checksums),
                self.n_docs,
                _MAGIC,
            )
        )

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        data = pack(token_ids, self._width)
        block_bytes = BLOCK_IDS * self._width // 8
        for start in range(0, len(data), block_bytes):
            block = data[start : start + block_bytes]
            self._block_sizes.append(len(block))
            self._checksums.append(zlib.crc32(block))
        self._stream.write(data)


class ShardReader:
    """Random-access reader for a shard in any seekable binary file. Reads only the requested blocks."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        offset = file.seek(0, 2) - struct.calcsize(_TRAILER)
        if offset < 0 or not (
            trailer := self._read(offset, struct.calcsize(_TRAILER))
        ).endswith(_MAGIC):
            raise ValueError("not a token shard, or one that was cut off")
        self.width, self._block_ids, n_blocks, n_docs, _ = struct.unpack(
            _TRAILER, trailer
        )
        tables = []
        for dtype, count in reversed(_table_layout(n_blocks, n_docs)):
            size = count * np.dtype(dtype).itemsize
            offset -= size
            tables.append(np.frombuffer(self._read(offset, size), dtype))
        has_id, doc_ids, self.doc_offsets, self._checksums, self._block_offsets = tables
        self.doc_ids = pa.array(doc_ids, pa.int64(), mask=has_id == 0)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the shard-relative range ``[start, stop)``."""
        if not 0 <= start <= stop <= self.doc_offsets[-1]:
            raise IndexError(f"the shard has no tokens {start} to {stop}")
        start_block = start // self._block_ids
        stop_block = -(-stop // self._block_ids)
        offsets = (
            self._block_offsets[start_block : stop_block + 1]
            - self._block_offsets[start_block]
        )
        data = self._read(self._block_offsets[start_block], offsets[-1])
        for block, begin, end in zip(
            range(start_block, stop_block), offsets, offsets[1:]
        ):
            if zlib.crc32(data[begin:end]) != self._checksums[block]:
                raise ValueError(f"block {block} of the token shard is damaged")
        token_offset = start_block * self._block_ids
        return unpack(data, self.width, stop - token_offset)[start - token_offset :]

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index``. Its document id is ``doc_ids[index]``."""
        return self.tokens(self.doc_offsets[index], self.doc_offsets[index + 1])

    def _read(self, offset: int, size: int) -> bytes:
        self._file.seek(int(offset))
        return self._file.read(int(size))


def _table_layout(n_blocks: int, n_docs: int) -> list[tuple[str, int]]:
    return [
        ("<i8", n_blocks + 1),
        ("<u4", n_blocks),
        ("<i8", n_docs + 1),
        ("<i8", n_docs),
        ("u1", n_docs),
    ]
