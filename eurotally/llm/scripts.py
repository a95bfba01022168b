"""Unicode script detection and tokenization into single-script words."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from eurotally.llm.words import (
    PackedTexts,
    WordSpans,
    lengths_to_offsets,
    decode_texts,
    find_words,
    pack_utf8,
)

# Inclusive code point ranges of each script's Unicode blocks. Letters in any other block map to "Other".
SCRIPTS = {
    "Latin": (
        (0x0041, 0x036F),
        (0x1D00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F), (0xA640, 0xA69F)),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": (
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Oriya": ((0x0B00, 0x0B7F),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF), (0x1C90, 0x1CBF)),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": (
        (0x3005, 0x3007),
        (0x3400, 0x4DBF),
        (0x4E00, 0x9FFF),
        (0xF900, 0xFAFF),
        (0x20000, 0x323AF),
    ),
    "Other": ((0x0000, 0x10FFFF),),
}


class ScriptWords(NamedTuple):
    """Dictionary-encoded words, with character spans in ``places`` and vocabulary indices in ``codes``.

    Each vocabulary entry has its lowercase code points, script id (1-based index into ``SCRIPTS``) and letter count.
    """

    places: WordSpans
    codes: np.ndarray
    vocabulary: PackedTexts
    scripts: np.ndarray
    n_letters: np.ndarray


def split_words_by_script(texts: pa.Array) -> ScriptWords:
    """Split texts into single-script runs of letters and combining marks.

    Runs without a letter are dropped. Null texts have no words.
    """
    strings = decode_texts(texts)
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    distinct_points = np.flatnonzero(np.bincount(code_points, minlength=1))
    characters = [chr(code_point) for code_point in distinct_points.tolist()]
    lowercase_points = [ord(character.lower()[0]) for character in characters]
    size = max([0, *distinct_points[-1:], *lowercase_points]) + 1
    script_lookup = np.zeros(size, np.uint8)
    lowercase_lookup = np.zeros(size, np.uint32)
    is_letter = np.zeros(size, bool)
    script_lookup[distinct_points] = [
        _get_script_id(character) for character in characters
    ]
    lowercase_lookup[distinct_points] = lowercase_points
    is_letter[lowercase_points] = [character.isalpha() for character in characters]

    char_scripts = script_lookup.take(code_points)
    text_offsets = lengths_to_offsets([len(text) for text in strings])
    (starts, ends, bounds), words = find_words(
        PackedTexts(lowercase_lookup.take(code_points), text_offsets), char_scripts
    )
    encoded = words.dictionary_encode()
    codes = encoded.indices.to_numpy()
    packed = pack_utf8(encoded.dictionary)
    vocabulary = PackedTexts(packed.units.view(np.uint32), packed.bounds // 4)
    scripts = np.zeros(len(encoded.dictionary), np.int64)
    scripts[codes] = char_scripts[starts]
    n_letters = np.diff(
        lengths_to_offsets(is_letter[vocabulary.units])[vocabulary.bounds]
    )

    has_letter = (n_letters > 0)[codes]
    base_offsets = np.repeat(text_offsets[:-1], np.diff(bounds))
    spans = WordSpans(
        (starts - base_offsets)[has_letter],
        (ends - base_offsets)[has_letter],
        lengths_to_offsets(has_letter)[bounds],
    )
    return ScriptWords(spans, codes[has_letter], vocabulary, scripts, n_letters)


def _get_script_id(character: str) -> int:
    if unicodedata.category(character)[0] not in "LM":
        return 0
    code_point = ord(character)
    script_ranges = enumerate(SCRIPTS.values(), 1)
    return next(
        script_id
        for script_id, ranges in script_ranges
        if any(first <= code_point <= last for first, last in ranges)
    )
