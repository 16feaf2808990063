import math
import random
from collections import Counter

import pytest

from fleetmart.llm.language_model import score_documents
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_random_words


def tokenize(text):
    return tuple((text or "").encode().lower().split())


def count_ngrams(text, order):
    words = tokenize(text)
    ends = range(1, len(words) + 1)
    return Counter(
        words[end - n : end] for end in ends for n in range(min(order, end) + 1)
    )


def compute_reference_scores(rows, order, corpus=None):
    training_rows = rows if corpus is None else corpus
    corpus_counts = sum(
        (count_ngrams(text, order) for _, text in training_rows), Counter()
    )
    for doc_id, text in rows:
        counts, words = corpus_counts - count_ngrams(
            text if corpus is None else "", order
        ), tokenize(text)

        def score(ngram):
            if not ngram:
                return 1 / (counts[()] + 1)
            return (
                counts[ngram] / counts[ngram[:-1]]
                if counts[ngram]
                else 0.4 * score(ngram[1:])
            )

        ends = range(1, len(words) + 1)
        log_score = math.fsum(
            math.log10(score(words[max(0, end - order) : end])) for end in ends
        )
        oov_count = sum(not counts[(word,)] for word in words)
        yield doc_id, len(words), oov_count, log_score, (
            10 ** (-log_score / len(words)) if words else None
        )


def generate_documents(seed):
    rng = random.Random(seed)
    texts = [
        " ".join(generate_random_words(rng, rng.randrange(40), 3 + n))
        for n in range(60)
    ]
    return [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "W1 w1"]),
        (3, texts[3]),
        (None, "w1 w2 w0"),
    ]


def test_scores_match_hand_computed_example(spark):
    scored_df = score_documents(
        documents(spark, [(1, "a b c x")]), documents(spark, [(9, "a b a c")])
    )
    likelihood = (2 / 4) * (1 / 2) * (0.4**2 / 4) * (0.4**3 / 5)
    assert_rows_equal(scored_df, [(1, 4, 1, math.log10(likelihood), likelihood**-0.25)])


@pytest.mark.parametrize("order", [1, 3, 5])
def test_scores_use_leave_one_out_counts(spark, order):
    rows = generate_documents(order)
    scored_df = score_documents(
        documents(spark, rows, clashing=True), order=order, block_bytes=500
    )
    assert_rows_equal(scored_df, compute_reference_scores(rows, order))


@pytest.mark.parametrize("corpus", [generate_documents(7), []], ids=["filled", "empty"])
def test_scores_use_counts_from_separate_corpus(spark, corpus):
    rows = generate_documents(8)
    scored_df = score_documents(documents(spark, rows), documents(spark, corpus))
    assert_rows_equal(scored_df, compute_reference_scores(rows, 3, corpus))


def test_handles_long_text_and_empty_table(spark):
    rows = [(1, "a b c " * 40_000 + "end"), (2, "c end")]
    assert_rows_equal(
        score_documents(documents(spark, rows)), compute_reference_scores(rows, 3)
    )
    assert_rows_equal(score_documents(documents(spark, [])), [])
