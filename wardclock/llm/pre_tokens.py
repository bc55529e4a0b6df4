"""Pre-tokenization for byte pair encoding (BPE). Merges never cross pre-token boundaries."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import regex

# Standard byte-level BPE pattern: contractions, then runs of letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTION = regex.compile("'s|'t|'re|'ve|'m|'ll|'d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Hex ranges of the code points that became letters or digits after Unicode 16.0.
_NEWER_CHARACTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191
    191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2
    1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""


def split(texts: list[str], pattern: str = SPLIT_PATTERN) -> pa.ListArray:
    """Split each text into the UTF-8 encoded pre-tokens that match `pattern`.

    The default pattern uses a vectorized implementation with Unicode 16.0 letters and digits, matching
    tiktoken. Any other pattern follows the semantics of the installed `regex` module.
    """
    if pattern != SPLIT_PATTERN:
        matches = (
            [match[0] for match in regex.finditer(pattern, text) if match[0]]
            for text in texts
        )
        return pa.array(matches, pa.list_(pa.binary()))
    joined_text = "".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    code_points = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32)
    token_starts = _find_token_starts(joined_text, code_points, text_offsets)

    utf8_bytes = joined_text.encode()
    byte_offsets = np.flatnonzero(
        np.frombuffer(utf8_bytes + b" ", np.uint8) & 0xC0 != 0x80
    )
    buffers = [
        None,
        pa.py_buffer(byte_offsets[token_starts].astype(np.int32)),
        pa.py_buffer(utf8_bytes),
    ]
    pre_tokens = pa.Array.from_buffers(pa.binary(), len(token_starts) - 1, buffers)
    return pa.ListArray.from_arrays(
        np.searchsorted(token_starts, text_offsets).astype(np.int32), pre_tokens
    )


def _find_token_starts(
    joined_text: str, code_points: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return the start offset of each `SPLIT_PATTERN` match in the concatenated texts, plus the final end offset."""
    char_classes = _code_point_classes().take(code_points)
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[text_offsets] = True
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    # The last whitespace character before a word is its own pre-token, except that a space is attached to the word.
    is_last_space = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_boundary[1:-1]
    )
    is_start[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
    is_start[:-2] |= is_last_space

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for start, text_end in zip(
        apostrophes.tolist(),
        text_offsets[np.searchsorted(text_offsets, apostrophes, "right")].tolist(),
    ):
        if contraction := _CONTRACTION.match(joined_text, start, text_end):
            is_start[start + 1], is_start[contraction.end()] = False, True
    return np.flatnonzero(is_start)


@cache
def _code_point_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = char_class
    for bounds in (hex_range.split("-") for hex_range in _NEWER_CHARACTERS.split()):
        char_classes[int(bounds[0], 16) : int(bounds[-1], 16) + 1] = _OTHER
    return char_classes
