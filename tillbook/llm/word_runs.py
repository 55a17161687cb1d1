"""Case- and whitespace-insensitive hashing of word sequences over a batch of texts.

A window is a fixed-length sequence of words. Its anchor is the minimum hash of its shorter n-grams,
so identical windows have the same anchor regardless of position (Schleimer et al., "Winnowing",
SIGMOD 2003). Adjacent windows usually share that n-gram, in which case they merge into one segment.
"""

import re
from collections.abc import Sequence
from itertools import chain

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from tillbook.llm.batches import concat_ranges
from tillbook.llm.characters import SPACE, Characters

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class TokenizedTexts:
    """Flattened words of a batch of texts. A word sequence is addressed by start index and size.

    ``start`` and ``end`` are character offsets into the text at index ``text_no``. Each word
    includes its trailing whitespace, and a text's first word also includes its leading whitespace,
    so concatenating the words reproduces the text.
    """

    def __init__(self, texts: Sequence[str]):
        characters = Characters.of(texts)
        non_space = characters.kinds != SPACE
        self._texts = texts
        self._origins = characters.breaks[:-1] + 1
        self._places = np.flatnonzero(non_space[1:] & ~non_space[:-1]) + 1
        self._bounds = self._places.searchsorted(characters.breaks)
        word_counts = np.diff(self._bounds)
        self.text_no = np.repeat(np.arange(len(texts)), word_counts)
        self.start = self._places - self._origins[self.text_no]
        self.start[self._bounds[:-1][word_counts > 0]] = 0
        self.end = np.roll(self.start, -1)
        self.end[self._bounds[1:][word_counts > 0] - 1] = (
            np.diff(characters.breaks)[word_counts > 0] - 1
        )

        encoded_words = map(
            str.encode, chain.from_iterable(text.lower().split() for text in texts)
        )
        hashes = np.fromiter(
            map(xxh3_64_intdigest, encoded_words), np.uint64, len(self.start)
        )
        # Polynomial prefix hashes give the hash of any word sequence with a single subtraction.
        powers, self._inverses = (
            np.cumprod(np.full(len(hashes), base, np.uint64))
            for base in (_HASH_MULTIPLIER, pow(_HASH_MULTIPLIER, -1, 1 << 64))
        )
        self._prefixes = np.insert(np.cumsum(hashes * powers), 0, 0)

    def digests(self, starts: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Return a signed 64-bit hash of each word sequence."""
        shifted = self._prefixes[starts + size] - self._prefixes[starts]
        return (shifted * self._inverses[starts]).view(np.int64)

    def units(self, delimiter: re.Pattern) -> tuple[np.ndarray, np.ndarray]:
        """Split each text after every ``delimiter`` match and return start indices and sizes."""
        split_offsets = [
            text_offset + match.end()
            for text_offset, text in zip(self._origins.tolist(), self._texts)
            for match in delimiter.finditer(text)
        ]
        bounds = np.union1d(self._bounds, self._places.searchsorted(split_offsets))
        return bounds[:-1], np.diff(bounds)

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` words within a single text."""
        return concat_ranges(
            self._bounds[:-1], np.maximum(np.diff(self._bounds) - size + 1, 0)
        )

    def stretches(self, window_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each segment's start index, size and anchor. Every window is in exactly one."""
        starts = self.windows(window_size)
        if not len(starts):
            return starts, starts, starts
        # Shorter n-grams give fewer segments but more chance matches; this only affects cost.
        ngram_size = window_size // 3 + 1
        ngram_hashes = self.digests(
            np.arange(len(self.start) - ngram_size + 1), ngram_size
        )
        anchor_indices = (
            starts
            + sliding_window_view(ngram_hashes, window_size - ngram_size + 1).argmin(
                axis=1
            )[starts]
        )
        first_windows = np.flatnonzero(np.diff(anchor_indices, prepend=-1))
        sizes = np.diff(first_windows, append=len(starts)) + window_size - 1
        return starts[first_windows], sizes, ngram_hashes[anchor_indices[first_windows]]
