"""Tokenize texts into words that each use a single Unicode script."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.batches import (
    to_bytes_and_offsets,
    mark_group_starts,
    from_bytes,
    lengths_to_offsets,
)

# Inclusive code point ranges of the Unicode blocks that contain each script's letters.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x02FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# A script's id is its index in this list. Letters outside all ranges map to "Other".
SCRIPTS = [*SCRIPT_RANGES, "Other"]

_MARK, _NO_LETTER = len(SCRIPTS), len(SCRIPTS) + 1


class Words(NamedTuple):
    """Per-word arrays: ``text`` index, ``start`` and ``end`` in code points, ``script`` id and ``spelling`` id.

    Spellings are dictionary-encoded: ``letters`` concatenates their lowercase code points, delimited by ``offsets``.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    script: np.ndarray
    spelling: np.ndarray
    letters: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts into maximal runs of same-script letters. Combining marks join the preceding character."""
    joined = "".join(f" {text}" for text in texts.to_pylist()) or " "
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    script_table, lowercase_table = _build_character_tables(
        np.flatnonzero(np.bincount(code_points))
    )
    scripts = script_table[code_points]

    starts = np.flatnonzero(mark_group_starts(scripts) & (scripts != _MARK))
    starts = starts[mark_group_starts(scripts[starts])]
    boundaries = np.append(starts, len(code_points))
    is_word = scripts[starts] != _NO_LETTER
    spellings = (
        from_bytes(lowercase_table[code_points], code_points.itemsize * boundaries)
        .filter(is_word)
        .dictionary_encode()
    )
    data, offsets = to_bytes_and_offsets(spellings.dictionary)

    starts = starts[is_word]
    ends = boundaries[1:][is_word]
    text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1) + 1
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, text_starts))
    )
    spans = (starts - text_starts[text_idx], ends - text_starts[text_idx])
    spelling_fields = (
        spellings.indices.to_numpy(),
        data.view(np.uint32),
        offsets // code_points.itemsize,
    )
    return Words(text_idx, *spans, scripts[starts], *spelling_fields)


def _build_character_tables(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build script and lowercase lookup tables for ``code_points``, which must be sorted in ascending order."""
    characters = [chr(code_point) for code_point in code_points.tolist()]
    categories = np.array(
        [unicodedata.category(character)[0] for character in characters]
    )
    scripts = np.full(len(code_points), SCRIPTS.index("Other"))
    for script_id, ranges in enumerate(SCRIPT_RANGES.values()):
        for first, last in ranges:
            scripts[(first <= code_points) & (code_points <= last)] = script_id
    script_table = np.zeros(code_points[-1] + 1, np.uint8)
    lowercase_table = np.zeros(code_points[-1] + 1, np.uint32)
    script_table[code_points] = np.select(
        [categories == "L", categories == "M"], [scripts, _MARK], _NO_LETTER
    )
    lowercase_table[code_points] = [
        ord(character.lower()[0]) for character in characters
    ]
    return script_table, lowercase_table
