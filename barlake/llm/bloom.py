"""A blocked Bloom filter over 64-bit hashes. Each key's bits share one word, so a lookup takes one memory read."""

import numpy as np

_BITS_PER_KEY = 4


def word_indices(keys: np.ndarray, n_words: int | np.ndarray) -> np.ndarray:
    """Map each key to a word index in a filter of ``n_words`` words. ``n_words`` must be less than 2**32."""
    return ((keys >> 32) * np.uint64(n_words) >> 32).view(np.int64)


def bit_masks(keys: np.ndarray) -> np.ndarray:
    """Return the mask of bits that each key sets in its word."""
    mask = np.zeros(len(keys), np.uint64)
    for shift in range(0, 6 * _BITS_PER_KEY, 6):
        mask |= np.uint64(1) << (keys >> shift & 63)
    return mask


def insert(words: np.ndarray, keys: np.ndarray) -> None:
    """Add keys to a filter in place."""
    np.bitwise_or.at(words, word_indices(keys, len(words)), bit_masks(keys))


def contains(
    words: np.ndarray,
    keys: np.ndarray,
    offset: int | np.ndarray = 0,
    n_words: int | np.ndarray | None = None,
) -> np.ndarray:
    """Test each key for membership. False positives are possible; false negatives are not.

    If ``words`` holds several concatenated filters, ``offset`` and ``n_words`` locate the filter for each key.
    """
    mask = bit_masks(keys)
    return (
        words[offset + word_indices(keys, len(words) if n_words is None else n_words)]
        & mask
        == mask
    )
