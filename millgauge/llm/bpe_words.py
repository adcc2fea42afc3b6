"""Pre-tokenization for byte-level BPE: split texts into the words within which merges apply.

A word is an English contraction; a run of letters, of numbers or of symbols with an optional
leading space; or a run of whitespace, excluding its last character if more text follows.
"""

import re
from collections.abc import Collection

import numpy as np
import regex

from millgauge.llm.hashing import SPACE_BYTE, LOW_BYTE_MASKS, sliding_uint64
from millgauge.llm.ragged import Ragged, spread

CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

# Letters and numbers added after Unicode 16. The tokenizers library treats them as symbols.
_NEWER_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-3FFFF
"""
_NEWER_UNICODE_CHARS = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_RANGES
)

# A character's class is the index of the capture group that matches it.
_CHAR_CLASS_PATTERN = regex.compile(
    rf"(\s)|(?![{_NEWER_UNICODE_CHARS}])(?:(\p{{L}})|(\p{{N}}))|(.)"
)
_WHITESPACE_CLASS = 1


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    return np.array(
        [_CHAR_CLASS_PATTERN.match(chr(cp)).lastindex for cp in code_points.tolist()],
        np.uint8,
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each UTF-8 byte belongs to."""
    classes = _classify_code_points(np.arange(128)).take(data, mode="clip")
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    classes[non_ascii] = _classify_code_points(distinct)[inverse][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return classes


def _find_token_spans(texts: Ragged, tokens: Collection[bytes]) -> np.ndarray:
    """Return the start and end offsets of ``tokens``, using leftmost-longest matching."""
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(tokens, key=len, reverse=True)))
    )
    data, spans = texts.values.data, []
    if tokens and pattern.search(data):
        row_bounds = zip(texts.starts, texts.ends)
        spans = [
            match.span()
            for bounds in row_bounds
            for match in pattern.finditer(data, *bounds)
        ]
    return np.array(spans, np.int64).reshape(-1, 2).T


def pretokenize(texts: Ragged, special_tokens: Collection[bytes]) -> Ragged:
    """Split texts into one row per word. A special token is both a word and a text boundary."""
    data = texts.values
    classes = _classify_bytes(texts.values)
    special_starts, special_ends = _find_token_spans(texts, special_tokens)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[texts.offsets] = is_boundary[special_starts] = is_boundary[
        special_ends
    ] = True
    is_start = is_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]

    is_space = classes == _WHITESPACE_CLASS
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1])
    is_start[last_spaces[data[last_spaces] == SPACE_BYTE] + 1] = False
    while (is_continuation := data[last_spaces] & 0xC0 == 0x80).any():
        last_spaces -= is_continuation
    is_start[last_spaces] = True

    apostrophes = np.flatnonzero(is_start[:-1] & (data == ord("'")))
    lookahead = sliding_uint64(data)[apostrophes]
    for word in CONTRACTIONS:
        matches = apostrophes[
            lookahead & LOW_BYTE_MASKS[len(word)] == int.from_bytes(word, "little")
        ]
        matches = matches[
            ~is_boundary[matches + 1] & ~is_boundary[matches + len(word) - 1]
        ]
        is_start[matches + 1], is_start[matches + len(word)] = False, True

    is_start[spread(special_starts + 1, special_ends - special_starts - 1)] = False
    return Ragged(data, np.flatnonzero(is_start))
