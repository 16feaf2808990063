"""Task-local shingling, MinHash LSH keys, and exact Jaccard comparison of small groups of sets."""

from dataclasses import dataclass

import numpy as np

from fleetmart.llm.hashing import hash_ngrams, mark_run_starts, hash_words

_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class TensoredBands:
    """LSH banding with two collections of half keys; each left-right pair keys one hash table.

    See Christiani, "Fast Locality-Sensitive Hashing Frameworks for Approximate Near Neighbor
    Search" (2019). The defaults produce 400 tables with 6 minhashes per key from only 120
    minhashes, whereas independent bands would need 2,400.
    """

    halves: int = 20
    """The number of half keys in each collection."""
    rows: int = 3
    """The number of minhashes in a half key."""

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no bucket."""
        return 1 - (1 - (1 - similarity**self.rows) ** self.halves) ** 2

    def permutations(self) -> np.ndarray:
        """Return one odd multiplier per minhash. Each permutes the 32-bit integers."""
        num_hashes = 2 * self.halves * self.rows
        seeds = hash_words(b" ".join(b"%d" % i for i in range(num_hashes)))
        return (seeds | 1).astype(np.uint32)[:, np.newaxis]

    def half_keys(self, shingles: np.ndarray, permutations: np.ndarray) -> np.ndarray:
        """Return the half keys of a shingle set: left (even) keys, then right (odd) keys."""
        shingles32 = shingles.astype(np.uint32)
        signature = np.full(len(permutations), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(shingles32), _SHINGLE_BATCH_SIZE):
            permuted = permutations * shingles32[start : start + _SHINGLE_BATCH_SIZE]
            np.minimum(signature, permuted.min(axis=1), out=signature)
        indexed_signature = np.arange(len(signature), dtype=np.uint64) << 32 | signature
        keys = hash_ngrams(
            indexed_signature, np.arange(0, len(signature), self.rows), self.rows
        )
        return keys.view(np.int64) << 1 | np.repeat([0, 1], self.halves)


def hash_shingles(text: bytes, length: int) -> np.ndarray:
    """Return sorted, distinct shingle hashes. Text shorter than `length` words is one shingle."""
    word_hashes = hash_words(text.lower())
    if not len(word_hashes):
        return word_hashes
    length = min(length, len(word_hashes))
    hashes = np.sort(
        hash_ngrams(word_hashes, np.arange(len(word_hashes) - length + 1), length)
    )
    return hashes[mark_run_starts(hashes)]


def cluster_similar_sets(
    shingle_sets: list[np.ndarray], threshold_pct: int
) -> np.ndarray:
    """Label each set with the lowest index in its connected component of the similarity graph."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    overlap = _intersection_sizes(shingle_sets, sizes)
    adjacency = (overlap > 0) & (
        100 * overlap >= threshold_pct * (sizes[:, np.newaxis] + sizes - overlap)
    )
    labels = np.arange(len(shingle_sets))
    while True:
        min_labels = (
            np.where(adjacency, labels, len(shingle_sets)).min(axis=1).clip(max=labels)
        )
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]


def _intersection_sizes(
    shingle_sets: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes as a product of incidence matrices.

    Only shingles in two or more sets are included, so only off-diagonal entries are valid.
    """
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    is_run_start = mark_run_starts(shingles[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    set_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1

    overlap = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, _SHINGLE_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _SHINGLE_BATCH_SIZE]))
        incidence = np.zeros(
            (len(shingle_sets), columns[batch][-1] - start + 1), np.float32
        )
        incidence[set_indices[batch], columns[batch] - start] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap
