import math
import random

import numpy as np
import pytest

from fleetmart.llm.shards import KeyGroups
from fleetmart.llm.substring_dedup import DifferenceCover, remove_repeated_passages
from tests.compare import as_tuples, assert_rows_equal, sort_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_random_words

SMALL_COVER = DifferenceCover(7, (0, 1, 3))


def assert_matches_window_hashing(spark, rows, window, **options):
    def iter_windows(words):
        return enumerate(
            zip(*(words[offset:] for offset in range(window)), strict=False)
        )

    tokenized_docs = [
        (n, math.inf if n is None else n, (text or "").encode().split())
        for n, text in rows
    ]
    first_seen, expected = {}, []
    for _, sort_key, words in tokenized_docs:
        for _, ngram in iter_windows(words):
            first_seen[ngram] = min(sort_key, first_seen.get(ngram, sort_key))
    for doc_id, sort_key, words in tokenized_docs:
        starts = [
            start
            for start, ngram in iter_windows(words)
            if first_seen[ngram] < sort_key
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        retained_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        expected.append((doc_id, retained_words, len(words), len(removed_positions)))

    result_df = remove_repeated_passages(
        documents(spark, rows, clashing=True), window, **options
    )
    actual = [
        (n, text.encode().split(), *counts) for n, text, *counts in as_tuples(result_df)
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert any(row[-1] for row in expected)


def test_detects_window_length_duplicate_at_every_offset_pair(spark):
    rng, texts = random.Random(1), []
    for first_offset in range(31):
        for second_offset in range(31):
            passage = generate_random_words(rng, 50)
            texts += [
                generate_random_words(rng, offset) + passage
                for offset in (first_offset, second_offset)
            ]
    texts += [passage[1:] + ["other"], ["other"] + passage[:-1]]
    assert_matches_window_hashing(spark, list(enumerate(map(" ".join, texts))), 50)


def test_overlapping_matches_with_many_documents_and_edge_case_rows(spark):
    rng = random.Random(2)
    texts = [
        " ".join(generate_random_words(rng, rng.randrange(60), 2)) for _ in range(120)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *[texts[5]] * 60,
        " ".join(generate_random_words(rng, 60_000, 3)),
        "z " * 40,
    ]
    rows = [
        *enumerate(texts, -3),
        (None, texts[9]),
        (None, "y " * 12),
        (None, "y " * 12),
    ]
    rows += [(500, "x " * 12), (500, "x " * 12)]
    assert_matches_window_hashing(
        spark, rows, 10, cover=SMALL_COVER, block_bytes=15_000
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, "a b c d e f g"),
        (2, " Start:\n\na  b c d\te f g\nend.\n"),
        (3, "A b c d e f g"),
    ]
    assert_rows_equal(
        remove_repeated_passages(documents(spark, rows), 7, SMALL_COVER),
        [(*rows[0], 7, 0), (2, " Start:\n\nend.\n", 9, 7), (*rows[2], 7, 0)],
    )
    assert_rows_equal(remove_repeated_passages(documents(spark, [])), [])


def test_rejects_settings_that_could_miss_matches(spark):
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(7, (0, 1, 2))
    with pytest.raises(ValueError, match="period"):
        remove_repeated_passages(documents(spark, []), window=30)


def test_second_hash_resolves_first_hash_collisions():
    groups = KeyGroups(
        np.array([5, 5, 1, 5], np.uint64), np.array([7, 8, 7, 7], np.uint64)
    )
    assert groups.spread(groups.counts).tolist() == [2, 1, 1, 2]
