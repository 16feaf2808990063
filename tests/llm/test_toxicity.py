"""Tests for toxicity classification. All abusive texts are synthetic test data."""

import random

import numpy as np
import pytest

from fleetmart.llm.label_model import fit_label_model
from fleetmart.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from fleetmart.llm.toxicity_voters import LabelingFunctions, extract_terms
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    documents,
    generate_random_words,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def corpus(toxic_words, num_docs=600):
    """Yield (doc_id, text) rows in which every fifth text contains three of the toxic words."""
    rng = random.Random(4)
    for doc_id in range(num_docs):
        words = generate_random_words(rng, 30, 400) + rng.sample(
            toxic_words, 0 if doc_id % 5 else 3
        )
        yield doc_id, " ".join(words)


def test_label_model_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(50_000) < 0.2
    rates = np.where(
        is_toxic[:, np.newaxis], [0.7, 0.5, 0.6, 0.4, 0.1], [0.01, 0.02, 0.05, 0.1, 0.1]
    )
    votes = rng.random(rates.shape) < rates
    correlated_votes = votes[:, 3] & (rng.random(len(is_toxic)) < 0.95)
    votes = np.column_stack([votes, correlated_votes]).astype(int)
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(vote_patterns, counts, np.full(len(counts), np.nan))
    true_accuracies = is_toxic @ votes / votes.sum(axis=0)
    assert model.accuracies(vote_patterns, counts) == pytest.approx(
        true_accuracies, abs=0.03
    )
    assert model.class_shares[1] == pytest.approx(0.2, abs=0.02)
    assert model.parents[5] == 3 or model.parents[3] == 5
    assert model.posterior(np.array([[0, 0, 0, 1, 0, 1]]))[0] < 0.15


def test_labeling_functions_match_keywords_and_patterns():
    labeling_functions = LabelingFunctions({"further": frozenset({"blorg*"})})

    def get_matching_functions(text):
        vote_mask = labeling_functions.ballot(text.encode())
        return {
            name
            for n, name in enumerate(labeling_functions.names)
            if vote_mask >> n & 1
        }

    assert get_matching_functions("A skilful, idiomatic reply: 2*x.") == set()
    assert get_matching_functions("You are such an “IDIOT”!!!") == {
        "insults",
        "name_calling",
        "exclamations",
    }
    assert get_matching_functions("Shut up, d**n blorgling") == {
        "dismissal",
        "masked_word",
        "further",
    }
    assert extract_terms("Élan—vitality".encode()) == {
        "élan",
        "vitality",
        "vital*",
        "vitalit*",
    }


def test_classifier_generalizes_beyond_labeling_functions_without_labels(spark):
    rows = corpus(["idiot", "scum", "bastard", "zorg", "moron", "vile"])
    model = train_toxicity_model(
        documents(spark, rows), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert model.score(b"w1 idiot w2 scum") > 0.8 > 0.1 > model.score(b"w1 w2 w3")
    assert model.score(b"w1 zorg") > 5 * model.score(b"w1 w2")
    assert model.voter_accuracies["insults"] > 0.9


def test_learns_new_language_from_labels_and_handles_edge_case_rows(spark):
    rows = [
        *corpus(["zorg", "quux", "blarg", "fnord"]),
        *enumerate(EDGE_CASE_TEXTS, 1001),
        (None, "w1"),
    ]
    rows += [rows[1], (2000, "w1 w2 " * 100_000 + "zorg quux fnord")]
    labels = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (0, 0),
        (7, None),
        (None, 1),
        (1001, 0),
    ]
    docs_df = documents(spark, rows, clashing=True)
    model = train_toxicity_model(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), sample_size=400
    )

    non_toxic_df = drop_toxic(docs_df, model)
    dropped_ids = {row[0] for row in rows} - {
        row.doc_id for row in non_toxic_df.collect()
    }
    assert dropped_ids == {*range(0, 600, 5), 2000}
    assert_other_columns_preserved(non_toxic_df)
    scores = [row.toxicity for row in score_toxicity(docs_df, model).collect()]
    assert len(scores) == len(rows) and 0 <= min(scores) <= max(scores) <= 1


def test_model_trained_on_empty_table_predicts_non_toxic(spark):
    empty_df = documents(spark, [])
    model = train_toxicity_model(
        empty_df, spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
    )
    assert model.score(b"") < 0.1
    assert score_toxicity(empty_df, model).collect() == []
