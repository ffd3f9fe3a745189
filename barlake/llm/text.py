"""Vectorised tokenisation and hashing. A batch of texts is one character array, avoiding a Python loop over words."""

from collections.abc import Sequence
from enum import IntEnum
from typing import NamedTuple

import numpy as np

from barlake.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    find_runs,
    span_hashes,
)

# Spark regex equivalent of TextBatch.words(): a word is a run of anything but ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class CharClass(IntEnum):
    """Character classes. Caseless letters count as lowercase."""

    SPACE = 0
    PUNCTUATION = 1
    SYMBOL = 2
    DIGIT = 3
    LOWER = 4
    UPPER = 5


class Tokens(NamedTuple):
    """The tokens of a text batch, in order, with their character offsets, hashes and source text indices."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` tokens that fits within a single text."""
        return np.flatnonzero(
            np.arange(len(self.owners)) + width <= self.bounds[self.owners + 1]
        )

    def subset(self, mask: np.ndarray) -> "Tokens":
        """Return the tokens where ``mask`` is true."""
        bounds = sizes_to_offsets(mask)[self.bounds]
        return Tokens(
            self.starts[mask],
            self.ends[mask],
            self.hashes[mask],
            self.owners[mask],
            bounds,
        )


class TextBatch:
    """UTF-8 texts decoded to code points, with a newline after each text. Malformed bytes become U+FFFD."""

    def __init__(self, encoded_texts: Sequence[bytes]):
        texts = [text.decode(errors="replace") for text in encoded_texts]
        self.bounds = sizes_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        self.codes = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def kinds(self) -> np.ndarray:
        """Return the :class:`CharClass` of every character."""
        alphabet = self._alphabet().view("U1")
        table = np.full(len(alphabet), CharClass.SYMBOL, np.uint8)
        table[np.strings.isspace(alphabet)] = CharClass.SPACE
        table[np.isin(alphabet, list(".,;:!?'\"()-–—‘’“”«»¿¡。、"))] = (
            CharClass.PUNCTUATION
        )
        table[np.strings.isdigit(alphabet)] = CharClass.DIGIT
        table[np.strings.isalpha(alphabet)] = CharClass.LOWER
        table[np.strings.isupper(alphabet)] = CharClass.UPPER
        return table.take(self.codes)

    def lowered(self) -> np.ndarray:
        """Return the code points with Unicode-aware lowercasing applied."""
        table = self._alphabet()
        uppercase_codes = np.flatnonzero(np.strings.isupper(table.view("U1")))
        table[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
        return table.take(self.codes)

    def among(self, characters: str) -> np.ndarray:
        """Return a boolean mask of the characters that are in ``characters``."""
        return np.isin(
            self._alphabet(), [ord(character) for character in characters]
        ).take(self.codes)

    def words(self) -> Tokens:
        """Split on ASCII whitespace and hash each word, ignoring ASCII case."""
        codes = self.codes
        # Unsigned subtraction wraps around, so one comparison tests both ends of a range.
        in_word = (codes != ord(" ")) & (codes - ord("\t") > 4)
        return self.tokens(in_word, codes + (codes - ord("A") < 26) * np.uint32(32))

    def terms(self, prefix_length: int | None = None) -> Tokens:
        """Split into lowercased alphanumeric terms, hashing only the first ``prefix_length`` characters if given."""
        return self.tokens(
            self.kinds() >= CharClass.DIGIT, self.lowered(), prefix_length
        )

    def tokens(
        self, classes: np.ndarray, codes: np.ndarray, prefix_length: int | None = None
    ) -> Tokens:
        """Split into runs of characters with the same nonzero class and hash each run's ``codes``."""
        starts, ends = find_runs(classes)
        bounds = np.searchsorted(starts, self.bounds)
        hashes = span_hashes(
            codes,
            starts,
            ends if prefix_length is None else np.minimum(ends, starts + prefix_length),
        )
        return Tokens(starts, ends, hashes, offsets_to_row_indices(bounds), bounds)

    def _alphabet(self) -> np.ndarray:
        """Return all code points up to the largest in the batch, for building lookup tables."""
        return np.arange(self.codes.max(initial=0) + 1, dtype=np.uint32)
