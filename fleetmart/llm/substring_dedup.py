"""Exact substring deduplication across documents, using sparsely sampled anchor n-grams.

A difference cover is a set of remainders, modulo a period, whose differences take every value. For
any two occurrences of a passage, some shift smaller than the period aligns both with a remainder
of the cover (Burkhardt and Kärkkäinen, "Fast Lightweight Suffix Array Construction and Checking",
2003). With anchors of `window - period + 1` words at the cover's positions, two identical windows
therefore always contain an identical anchor at the same offset.

1. Hash and count only the anchors across the corpus: 6 of every 31 positions by default.
2. Expand each repeated anchor in both directions into the candidate windows that contain it.
3. Group candidates by fingerprint and keep only those in the document with the smallest id.
   Grouping compares all occurrences of an anchor at once, without materializing the pairs.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetmart.llm.hashing import TokenizedBatch, hash_ngrams, split_words
from fleetmart.llm.shards import (
    DEFAULT_BLOCK_BYTES,
    Block,
    DocumentBlocks,
    KeyGroups,
    join_totals,
)

_MAX_DOC_ID = np.iinfo(np.int64).max
_IS_SPACE = np.array([bytes([code]).isspace() for code in range(256)])


@dataclass(frozen=True)
class DifferenceCover:
    """A set of remainders whose pairwise differences take every value modulo the period."""

    period: int = 31
    remainders: tuple[int, ...] = (0, 1, 3, 8, 12, 18)

    def __post_init__(self):
        differences = {
            (a - b) % self.period for a in self.remainders for b in self.remainders
        }
        if len(differences) < self.period or not set(self.remainders) <= differences:
            raise ValueError(
                f"{self.remainders} is no difference cover modulo {self.period}"
            )


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 50,
    cover: DifferenceCover = DifferenceCover(),
    block_bytes: int = DEFAULT_BLOCK_BYTES,
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id.

    Returns one row per input row: `doc_id`, the deduplicated `text`, `n_words` and `n_removed`.

    Text is split on ASCII whitespace and compared without normalization, using a 128-bit
    fingerprint of each window. A word and its trailing whitespace are removed if the word is in a
    sequence of `window` words that also occurs in a document with a smaller id. Duplicates are
    detected on the original input, not on the deduplicated text.

    Null text is treated as empty. Repeats within a document are kept, and rows with the same id
    are not deduplicated against each other. Null ids sort last. Other columns are ignored.
    """
    if window < cover.period:
        raise ValueError(
            "the window must be at least as long as the period of the cover"
        )
    blocks = DocumentBlocks(documents, block_bytes)
    shape = {"window": window, "cover": cover}
    anchors = blocks.entries(partial(_count_anchors, **shape))
    anchor_counts = join_totals(anchors, np.add, blocks.count)
    candidate_windows = blocks.entries(
        partial(_get_min_doc_id_per_window, **shape), anchor_counts
    )
    min_doc_ids = join_totals(candidate_windows, np.minimum, blocks.count)
    return blocks.apply(
        partial(_remove_duplicate_windows, **shape),
        "doc_id long, text string, n_words long, n_removed long",
        anchor_counts,
        min_doc_ids,
    )


def _find_anchors(
    words: TokenizedBatch, window: int, cover: DifferenceCover
) -> tuple[np.ndarray, KeyGroups]:
    """Return the start offsets and grouped hash keys of the anchor n-grams."""
    anchor_length = window - cover.period + 1
    text_length = words.counts[words.text]
    on_cover = np.isin(np.arange(cover.period), cover.remainders)[
        words.position % cover.period
    ]
    in_bounds = (words.position + anchor_length <= text_length) & (
        text_length >= window
    )
    starts = np.flatnonzero(on_cover & in_bounds)
    return starts, KeyGroups(hash_ngrams(words.hashes, starts, anchor_length))


def _find_candidate_windows(
    words: TokenizedBatch,
    anchor_counts: np.ndarray,
    window: int,
    cover: DifferenceCover,
) -> tuple[np.ndarray, KeyGroups]:
    """Return the start offsets and grouped hash keys of windows containing a repeated anchor."""
    anchor_starts, anchors = _find_anchors(words, window, cover)
    repeated_starts = anchor_starts[anchors.spread(anchor_counts) > 1]
    is_candidate = _coverage_mask(
        len(words.hashes), repeated_starts - cover.period + 1, cover.period
    )
    starts = np.flatnonzero(
        is_candidate & (words.position + window <= words.counts[words.text])
    )
    return starts, KeyGroups(
        *(hash_ngrams(words.hashes, starts, window, family) for family in (0, 1))
    )


def _count_anchors(block: Block, **shape) -> tuple[np.ndarray, np.ndarray]:
    _, anchors = _find_anchors(split_words(block.texts), **shape)
    return anchors.distinct, anchors.counts


def _get_min_doc_id_per_window(block: Block, **shape) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(block.texts)
    starts, windows = _find_candidate_windows(words, block.answers[0], **shape)
    return windows.distinct, windows.reduce(
        np.minimum, _get_doc_ids(block)[words.text[starts]]
    )


def _remove_duplicate_windows(
    block: Block, window: int, cover: DifferenceCover
) -> pa.Table:
    words, (anchor_counts, min_doc_ids) = split_words(block.texts), block.answers
    starts, windows = _find_candidate_windows(words, anchor_counts, window, cover)
    is_duplicate = windows.spread(min_doc_ids) < _get_doc_ids(block)[words.text[starts]]
    removed = _coverage_mask(len(words.hashes), starts[is_duplicate], window)
    removed_by_doc = np.split(removed, np.cumsum(words.counts)[:-1])
    deduplicated_texts = pa.array(
        map(_remove_words, block.texts, removed_by_doc), pa.binary()
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "text": deduplicated_texts.view(pa.string()),
            "n_words": words.counts,
            "n_removed": np.bincount(words.text[removed], minlength=len(words.counts)),
        }
    )


def _get_doc_ids(block: Block) -> np.ndarray:
    return block.doc_ids.fill_null(_MAX_DOC_ID).to_numpy()


def _coverage_mask(size: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of positions in any `[start, start + length)`. `starts` must be ascending."""
    ends = np.zeros(size, np.int64)
    ends[np.maximum(starts, 0)] = starts + length
    return np.maximum.accumulate(ends) > np.arange(size)


def _remove_words(text: bytes, removed: np.ndarray) -> bytes:
    if not removed.any():
        return text
    data = np.frombuffer(text, np.uint8)
    is_space = _IS_SPACE[data]
    word_numbers = np.cumsum(~is_space & np.append(True, is_space[:-1]), dtype=np.int32)
    return data[~np.append(False, removed)[word_numbers]].tobytes()
