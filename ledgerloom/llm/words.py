"""Hashing of words and word n-grams.

Words are delimited by ASCII whitespace: space and the control characters from tab to carriage return. Texts are
processed as UTF-8 bytes, because `bytes.split` uses exactly these delimiters and `bytes.lower` only affects A-Z.
"""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(
        np.int64
    )


def position_weights(ngram_size: int) -> np.ndarray:
    """Return an odd 64-bit multiplier for each position in an n-gram of `ngram_size` words."""
    return hash_words([b"%d" % position for position in range(ngram_size)]) | 1


def hash_ngrams(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of every n-gram, where n is `len(weights)`. The input must contain at least one n-gram."""
    return np.correlate(hashes, weights)
