"""Pre-tokenization: split texts into the words that byte-level BPE encodes independently."""

import re
from collections.abc import Iterable
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex

from tillbook.llm.batches import lengths_to_offsets

# The published reference pattern for pre-tokenization.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
_OTHER, _LETTER, _NUMBER, _BLANK = range(4)


def build_joinable_pair_mask(tokens: Iterable[bytes]) -> np.ndarray:
    """Return a mask, indexed by ``256 * first + second``, of the byte pairs found in any token."""
    mask = np.zeros(1 << 16, bool)
    mask[
        [first << 8 | second for token in tokens for first, second in pairwise(token)]
    ] = True
    return mask


def pretokenize(
    texts: list[str], joinable_mask: np.ndarray | None = None
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return all ``SPLIT_PATTERN`` matches as UTF-8, and the number of matches per text.

    Boundaries are derived from character classes, which is several times faster than the regex.
    Given a mask from ``build_joinable_pair_mask``, words are also split wherever no merge can
    cross. This yields shorter, more frequently repeated words without changing the tokens.
    """
    joined = "".join(texts)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    char_classes = _character_classes().take(code_points)
    is_word_start = np.zeros(len(code_points) + 1, bool)
    is_word_start[1:-1] = char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word; if it is a space, it joins that word.
    is_word_start[text_offsets] = False
    last_whitespace = np.flatnonzero(is_word_start[1:] & (char_classes == _BLANK))
    is_word_start[last_whitespace] = True
    is_word_start[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")
    is_word_start[text_offsets] = True

    quote_positions = np.flatnonzero(is_word_start[:-1] & (code_points == ord("'")))
    text_ends = text_offsets[text_offsets.searchsorted(quote_positions, "right")]
    for quote_pos, text_end in zip(quote_positions.tolist(), text_ends.tolist()):
        if contraction := _CONTRACTION.match(joined, quote_pos, text_end):
            is_word_start[quote_pos + 1], is_word_start[contraction.end()] = False, True

    data = np.frombuffer(joined.encode() + b"\0", np.uint8)
    is_lead_byte = data & 0xC0 != 0x80
    is_boundary = np.zeros(len(data), bool)
    is_boundary[is_lead_byte] = is_word_start
    if joinable_mask is not None:
        is_boundary[1:] |= ~joinable_mask.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
    return words, np.diff(
        word_offsets.searchsorted(np.flatnonzero(is_lead_byte)[text_offsets])
    )


@cache
def _character_classes() -> np.ndarray:
    all_chars = str(np.arange(0x110000, dtype="<u4"), "utf-32-le", "surrogatepass")
    classes = np.full(len(all_chars), _OTHER, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}+",
        _NUMBER: r"\p{N}+",
        _BLANK: r"\s+",
    }.items():
        for match in regex.finditer(pattern, all_chars):
            classes[match.start() : match.end()] = char_class
    return classes
