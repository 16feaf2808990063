"""64-bit word and n-gram hashes, computed as NumPy arrays within a task."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import xxhash

# Odd constants from the SplitMix64 generator.
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class TokenizedBatch(NamedTuple):
    """The words of a batch of texts, concatenated into flat arrays."""

    hashes: np.ndarray
    text: np.ndarray
    """The index of the text that each word belongs to."""
    position: np.ndarray
    """The zero-based position of each word in its text."""
    counts: np.ndarray
    """The number of words in each text."""


def hash_words(text: bytes) -> np.ndarray:
    """Split `text` on ASCII whitespace and hash each word."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def split_words(texts: Iterable[bytes]) -> TokenizedBatch:
    """Tokenize one or more texts into a batch of word hashes."""
    hashes = [hash_words(text) for text in texts]
    counts = np.array([len(word_hashes) for word_hashes in hashes], np.int64)
    text_indices = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    positions = (
        np.arange(len(text_indices)) - (np.cumsum(counts) - counts)[text_indices]
    )
    return TokenizedBatch(
        np.concatenate(hashes), text_indices, positions.astype(np.int32), counts
    )


def hash_ngrams(
    words: np.ndarray, starts: np.ndarray, length: int, family: int = 0
) -> np.ndarray:
    """Hash the `length`-word n-gram at each start index. Hash families 0 and 1 are independent."""
    hashes = np.full(len(starts), length, np.uint64)
    for offset in range(length):
        hashes *= _MULTIPLIERS[family]
        hashes += words[offset:].take(starts)
    hashes ^= hashes >> 32
    hashes *= _MULTIPLIERS[-1]
    return hashes ^ (hashes >> 29)


def mark_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values along the last axis."""
    is_run_start = np.ones(sorted_values.shape, bool)
    is_run_start[..., 1:] = sorted_values[..., 1:] != sorted_values[..., :-1]
    return is_run_start
