"""Score documents with a stupid-backoff n-gram language model.

See Brants et al., "Large Language Models in Machine Translation" (2007). The model is just a table
of n-gram counts, so scoring is a join:

1. Explode documents into n-grams of every length up to the model order.
2. Hash-partition and count the n-grams to build each partition of the count table.
3. Join each partition to the exploded n-grams that hash to it.
4. Score each word by its longest n-gram with a nonzero count, and sum the scores per document.

The rows of these tables are shuffled in packed batches; see `shards`.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.hashing import TokenizedBatch, hash_ngrams, split_words
from fleetmart.llm.shards import (
    DEFAULT_BLOCK_BYTES,
    Block,
    DocumentBlocks,
    KeyGroups,
    join_totals,
)

# N-grams are keyed by 56 bits of their hash. With a trillion n-grams, one in 70,000 collides.
_KEY_BITS = 56

_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_unknown long, log10_score double, perplexity double"
)


def score_documents(
    documents: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = DEFAULT_BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_unknown`, `log10_score` and `perplexity` for each input row.

    N-gram counts come from all of `corpus`. If it is omitted, they come from all other rows of
    `documents` (leave-one-out), so no text is predicted from itself; duplicate rows still count
    towards each other. Text is split on ASCII whitespace, and only A-Z is lowercased. A word scores
    count(n-gram) / count(its first n - 1 words), multiplied by `backoff` for each longer n-gram
    that was unseen. An out-of-vocabulary word backs off once more, to 1 / (total word count + 1).

    Null or empty text has no words, a score of 0 and a null perplexity. IDs are passed through,
    including nulls, and other columns are ignored.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff above 0 and at most 1")
    blocks = DocumentBlocks(documents, block_bytes)
    if corpus is None:
        num_shards = blocks.count
        ngrams = blocks.entries(partial(_emit_ngram_counts, order=order, weight=1))
    else:
        corpus_blocks = DocumentBlocks(corpus, block_bytes)
        num_shards = blocks.count + corpus_blocks.count
        corpus_ngrams = corpus_blocks.entries(
            partial(_emit_ngram_counts, order=order, weight=1), shards=num_shards
        )
        query_ngrams = blocks.entries(
            partial(_emit_ngram_counts, order=order, weight=0), shards=num_shards
        )
        ngrams = query_ngrams.unionByName(
            corpus_ngrams.withColumn("block", F.lit(None))
        )
    counts = join_totals(ngrams, np.add, num_shards)
    score_block = partial(
        _aggregate_document_scores,
        order=order,
        backoff=backoff,
        leave_out=corpus is None,
    )
    return blocks.apply(score_block, _SCORES_SCHEMA, counts)


def _ngram_keys(words: TokenizedBatch, length: int) -> np.ndarray:
    """Return the key of the n-gram ending at each word that has enough preceding words."""
    starts = np.flatnonzero(words.position >= length - 1) - (length - 1)
    return hash_ngrams(words.hashes, starts, length) << (64 - _KEY_BITS)


def _count_ngrams(words: TokenizedBatch, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted keys and counts. The empty n-gram ends at every word, giving the word count."""
    all_keys = np.concatenate(
        [_ngram_keys(words, length) for length in range(order + 1)]
    )
    return np.unique(all_keys, return_counts=True)


def _emit_ngram_counts(
    block: Block, order: int, weight: int
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = _count_ngrams(split_words(map(bytes.lower, block.texts)), order)
    return keys[np.newaxis], counts * weight


def _aggregate_document_scores(
    block: Block, order: int, backoff: float, leave_out: bool
) -> pa.Table:
    words = split_words(map(bytes.lower, block.texts))
    table_keys, (table_counts,) = _count_ngrams(words, order)[0], block.answers

    def lookup_ngram_counts(length: int) -> np.ndarray:
        is_ngram_end = words.position >= length - 1
        key_groups = KeyGroups(_ngram_keys(words, length))
        table_indices = key_groups.spread(
            np.searchsorted(table_keys, key_groups.distinct[0])
        )
        counts = np.zeros(len(is_ngram_end), np.int64)
        counts[is_ngram_end] = table_counts[table_indices]
        if leave_out:
            doc_groups = KeyGroups(
                words.text[is_ngram_end].astype(np.int64) * len(table_keys)
                + table_indices
            )
            counts[is_ngram_end] -= doc_groups.spread(doc_groups.counts)
        return counts

    max_lengths = np.minimum(words.position + 1, order)
    lower_order_counts = lookup_ngram_counts(0)
    scores = max_lengths * np.log10(backoff) - np.log10(lower_order_counts + 1)
    is_unknown = np.ones(len(scores), bool)
    for length in range(1, order + 1):
        counts = lookup_ngram_counts(length)
        seen = np.flatnonzero(counts)
        context_counts = np.maximum(
            lower_order_counts[seen - (length > 1)], counts[seen]
        )
        penalty = (max_lengths[seen] - length) * np.log10(backoff)
        scores[seen] = np.log10(counts[seen] / context_counts) + penalty
        is_unknown[seen] = False
        lower_order_counts = counts

    doc_scores = np.bincount(words.text, scores, len(words.counts)).astype(float)
    perplexity = 10 ** (-doc_scores / np.maximum(words.counts, 1))
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": words.counts,
            "n_unknown": np.bincount(
                words.text[is_unknown], minlength=len(words.counts)
            ),
            "log10_score": doc_scores,
            "perplexity": pa.array(perplexity, mask=words.counts == 0),
        }
    )
