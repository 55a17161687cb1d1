"""NumPy character and token arrays for a batch of texts, used for feature hashing."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from tillbook.llm.batches import lengths_to_offsets

SPACE, MARK, DIGIT, LETTER, CAPITAL = range(5)

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Characters:
    """Concatenated texts, with a newline before each text and after the last one.

    ``codes`` holds the lowercased code points and ``kinds`` their character classes. Text ``i``
    starts at index ``breaks[i] + 1``.
    """

    codes: np.ndarray
    kinds: np.ndarray
    breaks: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Characters":
        code_points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        packed = _character_table().take(code_points)
        char_classes = packed.astype(np.uint8)
        return cls(
            packed >> 8,
            char_classes,
            lengths_to_offsets([len(text) + 1 for text in texts]),
        )


@dataclass(frozen=True)
class Tokens:
    """The tokens in a batch of texts: alphanumeric runs and single punctuation marks or symbols.

    ``start`` and ``end`` are offsets into the text at index ``text_no``. ``word`` is the hash of the
    lowercased token. ``first``, ``last`` and ``before`` are the classes of the token's first
    character, its last character and the preceding character.
    """

    text_no: np.ndarray
    start: np.ndarray
    end: np.ndarray
    word: np.ndarray
    first: np.ndarray
    last: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Tokens":
        characters = Characters.of(texts)
        char_classes = characters.kinds
        is_alnum = char_classes >= DIGIT
        is_non_space = char_classes != SPACE
        is_boundary = ~(is_alnum[:-1] & is_alnum[1:])
        start = np.flatnonzero(is_boundary & is_non_space[1:]) + 1
        end = np.flatnonzero(is_boundary & is_non_space[:-1]) + 1
        # With polynomial prefix hashes, any token's hash takes a single subtraction.
        powers, inverse_powers = _hash_power_tables(len(char_classes).bit_length())
        prefix_hashes = np.cumsum(
            characters.codes * powers[: len(char_classes)], dtype=np.uint32
        )
        token_hashes = (
            prefix_hashes[end - 1] - prefix_hashes[start - 1]
        ) * inverse_powers[start]
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(start.searchsorted(characters.breaks))
        )
        text_starts = characters.breaks[text_indices] + 1
        return cls(
            text_no=text_indices,
            start=start - text_starts,
            end=end - text_starts,
            word=token_hashes,
            first=char_classes[start],
            last=char_classes[end - 1],
            before=char_classes[start - 1],
        )

    def __len__(self) -> int:
        return len(self.start)


def combine(hashes: np.ndarray | int, values: np.ndarray) -> np.ndarray:
    """Mix ``values`` into 32-bit ``hashes`` so that the high bits depend on all inputs."""
    return ((hashes ^ (hashes >> 15)) + values) * _HASH_MULTIPLIER


@cache
def _character_table() -> np.ndarray:
    """Build a lookup table from code point to ``lowercase_code_point << 8 | character_class``."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    chars = code_points.view("U1")
    is_letter = np.strings.isalpha(chars)
    conditions = [
        is_letter & np.strings.isupper(chars),
        is_letter,
        np.strings.isdecimal(chars),
        np.strings.isspace(chars),
    ]
    char_classes = np.select(conditions, [CAPITAL, LETTER, DIGIT, SPACE], MARK).astype(
        np.uint32
    )
    uppercase_codes = np.flatnonzero(char_classes == CAPITAL)
    code_points[uppercase_codes] = [
        ord(chr(code).lower()[0]) for code in uppercase_codes
    ]
    return code_points << 8 | char_classes


@cache
def _hash_power_tables(bits: int) -> tuple[np.ndarray, np.ndarray]:
    bases = (int(_HASH_MULTIPLIER), pow(int(_HASH_MULTIPLIER), -1, 1 << 32))
    return tuple(
        np.cumprod(np.full(1 << bits, base, np.uint32), dtype=np.uint32)
        for base in bases
    )
