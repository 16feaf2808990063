"""A toxicity classifier trained by weak supervision.

1. Learn additional lexicons from the few labelled documents, in any language.
2. Apply the labeling functions (learned lexicons, fixed lexicons and regex patterns) to every
   training document.
3. Fit a generative label model to the vote counts. It estimates the accuracies and correlations of
   the labeling functions, and converts each document's votes into a probability of being toxic.
4. Fit a logistic regression on terms to those soft labels. It also learns terms that no labeling
   function covers, and is the only model used to score documents.
"""

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.columns import apply_text_udf, text_bytes
from fleetmart.llm.joins import join_lookup
from fleetmart.llm.label_model import fit_label_model
from fleetmart.llm.toxicity_voters import LabelingFunctions, extract_terms
from fleetmart.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.3

_LEARNED_LEXICONS = 6
_TERMS_PER_DOCUMENT = 3
_CANDIDATES_PER_TERM = 25
_MIN_EVIDENCE = 6.0
_MAX_TERMS_PER_BATCH = 300_000

# Labels are stored as integer thousandths so that their sums do not depend on row order.
_CERTAIN = 1000
_HASH_RANGE = 1 << 62

_FIT_ITERATIONS = 400
_TERM_PENALTY, _SHARED_PENALTY = 1.0, 0.02
_UNTRAINED_BIAS = -3.0
_TYPICAL_TERMS = 300


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model, with the labeling function statistics learned in training."""

    bias: float
    length_weight: float
    term_weights: Mapping[str, float]
    voter_accuracies: Mapping[str, float]
    voter_dependencies: Mapping[str, str]

    def score(self, text: bytes) -> float:
        """Return the probability that a text is toxic."""
        terms = extract_terms(text)
        weights = (self.term_weights[term] for term in terms & self.term_weights.keys())
        return float(
            _sigmoid(
                self.bias
                + self.length_weight * _length_feature(terms)
                + math.fsum(weights)
            )
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    max_terms: int = 2000,
) -> ToxicityModel:
    """Train a model on `documents`, given `labels` (`doc_id`, `toxic`) for any subset of them.

    Lexicons are learned from all labelled documents and the label model from all documents. Only
    the classifier is fitted on a sample, of at most `sample_size` distinct texts selected by hash.
    Each term selection step learns at most `max_terms` terms.

    Null text is treated as empty. Labels with a null value or id are ignored, and conflicting
    labels resolve to toxic. With no labels, only the fixed labeling functions apply; with no
    documents, the model classifies nothing as toxic.
    """
    gold_labels = labels.dropna(subset=["doc_id", "toxic"]).select(
        F.col("doc_id").cast("long").alias("key"),
        (F.col("toxic").cast("int") > 0).alias("toxic"),
    )
    gold_labels = materialize(
        gold_labels.groupBy("key").agg(F.max("toxic").cast("int").alias("note"))
    )
    train_df = join_lookup(
        documents.select("doc_id", "text"),
        F.col("doc_id").cast("long"),
        gold_labels,
        "known",
    )
    train_df = train_df.select("text", (F.col("known") * _CERTAIN).alias("label"))

    learned_terms = _select_toxic_terms(
        materialize(train_df.dropna(subset="label").distinct()), max_terms
    )
    stride = _LEARNED_LEXICONS
    lfs = LabelingFunctions(
        {f"learned_{n}": frozenset(learned_terms[n::stride]) for n in range(stride)}
    )
    votes_df = documents.select(
        "doc_id", apply_text_udf(lambda: lfs.ballot, "long", "text").alias("b")
    )
    # At most three rows per vote combination of the 18 labeling functions, for any corpus size.
    vote_counts = (
        votes_df.join(gold_labels, F.col("doc_id") == F.col("key"), "left")
        .groupBy("b", F.col("note").cast("double").alias("known"))
        .count()
        .toArrow()
        .sort_by([("b", "ascending"), ("known", "ascending")])
    )
    vote_masks, known_labels, counts = (
        column.to_numpy() for column in vote_counts.columns
    )
    bit_positions = np.arange(len(lfs.names))
    votes = vote_masks[:, np.newaxis] >> bit_positions & 1
    label_model = fit_label_model(votes, counts, known_labels)

    def get_soft_label(text: bytes, label: int | None) -> int:
        if label is not None:
            return label
        doc_votes = np.array([lfs.ballot(text) >> bit_positions & 1])
        return round(_CERTAIN * label_model.posterior(doc_votes)[0])

    hash_fraction = F.pmod(F.xxhash64("text"), F.lit(_HASH_RANGE)) / _HASH_RANGE
    sample_df = train_df.filter(
        hash_fraction <= sample_size / max(int(counts.sum()), 1)
    )
    sample_df = sample_df.groupBy("text").agg(F.max("label").alias("label"))
    labelled_df = sample_df.withColumn(
        "label", apply_text_udf(lambda: get_soft_label, "int", "text", "label")
    )
    labelled_df = materialize(labelled_df)
    lexicons = [
        *lfs.lexicons.values(),
        frozenset(_select_toxic_terms(labelled_df, max_terms)),
    ]

    names = lfs.names
    return ToxicityModel(
        *_fit_classifier(labelled_df, lexicons, sample_size),
        dict(zip(names, label_model.accuracies(votes, counts).tolist(), strict=True)),
        {
            names[n]: names[parent]
            for n, parent in enumerate(label_model.parents)
            if parent >= 0
        },
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` score from 0 to 1, computed per row from the full text without a shuffle.

    Null text is scored as empty, and duplicate rows get the same score.
    """
    return documents.withColumn(
        "toxicity", apply_text_udf(lambda: model.score, "double", "text")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return documents.filter(
        apply_text_udf(lambda: model.score, "double", "text") < threshold
    )


def _select_toxic_terms(labelled_df: DataFrame, max_terms: int) -> list[str]:
    """Return the terms that indicate toxicity in a materialized table, most often selected first.

    A candidate term occurs mostly in toxic texts, significantly more than expected by chance. Each
    toxic text then contributes only its top few candidates, so a text with many near-duplicates
    cannot fill the lexicon with its non-toxic words.
    """
    num_docs, num_toxic = labelled_df.agg(
        F.count("*"), F.sum("label") / _CERTAIN
    ).first()
    if not num_toxic or num_toxic == num_docs:
        return []
    base_rate = num_toxic / num_docs
    toxic_freq = F.col("toxic")
    doc_freq = F.col("texts")
    log_likelihood_ratio = sum(
        F.when(observed > 0, observed * F.log(observed / (doc_freq * rate))).otherwise(
            0.0
        )
        for observed, rate in (
            (toxic_freq, base_rate),
            (doc_freq - toxic_freq, 1 - base_rate),
        )
    )
    candidates = (
        labelled_df.select(text_bytes("text"), "label")
        .mapInArrow(_count_terms, "term string, texts long, labels long")
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), (F.sum("labels") / _CERTAIN).alias("toxic"))
        .filter(
            (toxic_freq >= doc_freq * (1 + base_rate) / 2)
            & (log_likelihood_ratio >= _MIN_EVIDENCE)
        )
        .orderBy(F.desc(toxic_freq / (doc_freq + 2)), "term")
        .take(_CANDIDATES_PER_TERM * max_terms)
    )
    ranks = {row.term: rank for rank, row in enumerate(candidates)}

    def get_top_terms(text: bytes) -> list[str]:
        return heapq.nsmallest(
            _TERMS_PER_DOCUMENT, extract_terms(text) & ranks.keys(), ranks.get
        )

    term_counts = (
        labelled_df.filter(2 * F.col("label") >= _CERTAIN)
        .select(
            apply_text_udf(lambda: get_top_terms, "array<string>", "text").alias(
                "terms"
            )
        )
        .select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
    )
    return [
        row.term for row in term_counts.orderBy(F.desc("count"), "term").take(max_terms)
    ]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies and label sums per term, in batches of bounded size."""
    doc_freqs, label_sums = Counter(), Counter()

    def flush() -> pa.RecordBatch:
        columns = [
            list(doc_freqs),
            list(doc_freqs.values()),
            [label_sums.get(term, 0) for term in doc_freqs],
        ]
        doc_freqs.clear()
        label_sums.clear()
        return pa.record_batch(columns, ["term", "texts", "labels"])

    for batch in batches:
        for text, label in zip(batch[0], batch[1].to_pylist(), strict=True):
            terms = extract_terms(text.as_py())
            doc_freqs.update(terms)
            if label:
                label_sums.update(dict.fromkeys(terms, label))
            if len(doc_freqs) >= _MAX_TERMS_PER_BATCH:
                yield flush()
    if doc_freqs:
        yield flush()


def _fit_classifier(
    labelled_df: DataFrame, lexicons: Sequence[frozenset[str]], sample_size: int
) -> tuple[float, float, dict[str, float]]:
    """Fit the classifier and return its bias, length weight and term weights.

    A term's weight is its own coefficient plus a shared coefficient for each lexicon it is in. Only
    the former is strongly regularized, so a rare term shrinks towards the weight of its lexicon.
    """
    vocabulary = sorted(frozenset().union(*lexicons))
    num_shared = 2 + len(lexicons)
    term_features = {
        term: [
            num_shared + i,
            *(2 + n for n, lexicon in enumerate(lexicons) if term in lexicon),
        ]
        for i, term in enumerate(vocabulary)
    }

    def extract_features(text: bytes) -> tuple[list[int], list[float]]:
        terms = extract_terms(text)
        counts = Counter(
            i
            for term in sorted(terms & term_features.keys())
            for i in term_features[term]
        )
        return [0, 1, *counts], [1.0, _length_feature(terms), *counts.values()]

    features = apply_text_udf(
        lambda: extract_features, "columns array<int>, values array<double>", "text"
    )
    design = labelled_df.select(
        F.xxhash64("text").alias("draw"), "label", features.alias("row")
    )
    design = (
        design.orderBy("draw").limit(sample_size).select("label", "row.*").toArrow()
    )
    columns = design["columns"].combine_chunks()
    values = design["values"].combine_chunks()
    weights = _fit_logistic_regression(
        columns.value_parent_indices().to_numpy(),
        columns.flatten().to_numpy(),
        values.flatten().to_numpy(),
        design["label"].to_numpy() / _CERTAIN,
        np.repeat([_SHARED_PENALTY, _TERM_PENALTY], [num_shared, len(vocabulary)]),
    ).tolist()
    term_weights = {
        term: sum(weights[i] for i in term_features[term]) for term in vocabulary
    }
    return _UNTRAINED_BIAS + weights[0], weights[1], term_weights


def _fit_logistic_regression(rows, columns, values, targets, penalties) -> np.ndarray:
    """Fit L2-regularized weights on a sparse matrix using resilient backpropagation (Rprop)."""
    weights = np.zeros(len(penalties))
    steps = np.full(len(penalties), 0.1)
    last_direction = np.zeros(len(penalties))
    for _ in range(_FIT_ITERATIONS):
        log_odds = _UNTRAINED_BIAS + np.bincount(
            rows, values * weights[columns], len(targets)
        )
        errors = (_sigmoid(log_odds) - targets)[rows]
        gradient = np.bincount(columns, values * errors, len(weights))
        direction = np.sign(gradient + penalties * weights)
        sign_product = direction * last_direction
        steps = np.minimum(
            steps * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1.0),
            1.0,
        )
        last_direction = np.where(sign_product < 0, 0.0, direction)
        weights -= last_direction * steps
    return weights


def _length_feature(terms: set[str]) -> float:
    """Return the log-scaled term count, which offsets chance term matches in long texts."""
    return math.log1p(len(terms) / _TYPICAL_TERMS)


def _sigmoid(log_odds):
    return np.exp(-np.logaddexp(0, -log_odds))
