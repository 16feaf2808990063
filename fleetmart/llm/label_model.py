"""A generative label model for weak supervision with noisy positive-or-abstain votes.

See Ratner et al., "Data Programming" (2016). The true label is a latent variable that generates the
votes of the labeling functions (LFs). Each LF may also depend on one other LF, so that correlated
LFs are not double-counted. These dependencies form a forest, built using conditional mutual
information (Friedman et al., "Bayesian Network Classifiers", 1997). The model is fitted by
expectation-maximisation on document counts per vote pattern, a table whose size is independent of
the corpus size.
"""

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 300
_CONVERGENCE_TOLERANCE = 1e-8

# Priors for the negative and positive class: an LF's vote rate, and the document pseudo-count.
# They also break the symmetry between the two labels.
_PRIOR_RATES = np.array([0.005, 0.25])
_PRIOR_DOCUMENTS = np.array([19.0, 1.0])


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model. Votes are a 0/1 matrix with one column per labeling function (LF)."""

    class_shares: np.ndarray
    parents: np.ndarray
    """The index of each LF's parent in the dependency forest, or -1 for a root."""
    rates: np.ndarray
    """The probability of a positive vote, indexed by label, parent vote and LF."""

    def log_chances(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log-probability of each label and each row of votes."""
        rates = self.rates[
            :, _parent_votes(votes, self.parents), np.arange(votes.shape[1])
        ]
        log_likelihood = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
        return log_likelihood + np.log(self.class_shares)[:, np.newaxis]

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive label for each row of votes."""
        log_negative, log_positive = self.log_chances(votes)
        return np.exp(log_positive - np.logaddexp(log_negative, log_positive))

    def accuracies(self, votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the estimated precision of each LF, or 0 if it always abstained."""
        return (counts * self.posterior(votes)) @ votes / np.maximum(counts @ votes, 1)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit a model given each vote pattern's document count and label (NaN if unlabeled).

    Dependencies are added greedily while the log-likelihood gain exceeds the penalty for their two
    parameters. Adding them all at once would explain away the agreement that identifies the label.
    Each step tries two edges: the strongest by conditional and by marginal mutual information. The
    latter is needed because a fit without that edge may have attributed the pair's correlation to
    the label. With no labeled data, three independent groups of active LFs must remain for the
    label to be identifiable.
    """
    min_groups = 3 if np.isnan(labels).all() else 1
    log_likelihood, model, weights = _fit(
        votes, counts, labels, np.full(votes.shape[1], -1)
    )
    while ((model.parents < 0) & votes.any(axis=0)).sum() > min_groups:
        candidate_fits = [
            _fit(
                votes,
                counts,
                labels,
                _add_best_edge(
                    model.parents, _compute_mutual_information(votes, mi_weights)
                ),
            )
            for mi_weights in (weights, [counts])
        ]
        best_fit = max(candidate_fits, key=lambda fit: fit[0])
        if best_fit[0] - log_likelihood <= np.log(counts.sum() + 2):
            break
        log_likelihood, model, weights = best_fit
    return model


def _fit(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, parents: np.ndarray
) -> tuple[float, LabelModel, np.ndarray]:
    """Run expectation-maximisation for a fixed dependency structure.

    Return the log-likelihood, the model and each row's expected document count per label.
    """
    rates = np.broadcast_to(
        _PRIOR_RATES[:, np.newaxis, np.newaxis], (2, 2, len(parents))
    )
    model = LabelModel(_PRIOR_DOCUMENTS / _PRIOR_DOCUMENTS.sum(), parents, rates)
    contradicts_label = np.array([labels == 1, labels == 0])
    log_likelihood = -np.inf
    for _ in range(_MAX_ITERATIONS):
        log_joint = np.where(contradicts_label, -np.inf, model.log_chances(votes))
        log_marginal = np.logaddexp(*log_joint)
        weights = counts * np.exp(log_joint - log_marginal)
        model = _estimate_parameters(votes, weights, parents)
        prev_log_likelihood = log_likelihood
        log_likelihood = counts @ log_marginal
        if (
            abs(log_likelihood - prev_log_likelihood)
            <= _CONVERGENCE_TOLERANCE * counts.sum()
        ):
            break
    return log_likelihood, model, weights


def _estimate_parameters(
    votes: np.ndarray, weights: np.ndarray, parents: np.ndarray
) -> LabelModel:
    """Run the M-step on label-weighted rows, smoothing sparse cases to the LF's overall rate."""
    pseudo_counts = _PRIOR_DOCUMENTS[:, np.newaxis]
    class_counts = weights.sum(axis=1, keepdims=True) + pseudo_counts
    base_rates = (
        weights @ votes + pseudo_counts * _PRIOR_RATES[:, np.newaxis]
    ) / class_counts
    parent_masks = [_parent_votes(votes, parents) == vote for vote in (0, 1)]
    rates = [
        (weights @ (votes * mask) + base_rates) / (weights @ mask + 1)
        for mask in parent_masks
    ]
    rates = np.stack(rates, axis=1).clip(1e-12, 1 - 1e-12)
    return LabelModel(class_counts.ravel() / class_counts.sum(), parents, rates)


def _compute_mutual_information(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the mutual information of each pair of LFs, summed over the rows of `weights`."""
    n_lfs = votes.shape[1]
    mutual_info = np.zeros((n_lfs, n_lfs))
    for weight in weights:
        total = weight.sum()
        positives = weight @ votes
        both = (votes.T * weight) @ votes
        first_only = positives[:, np.newaxis] - both
        contingency_cells = (
            (both, positives, positives),
            (first_only, positives, total - positives),
            (first_only.T, total - positives, positives),
            (
                total - both - first_only - first_only.T,
                total - positives,
                total - positives,
            ),
        )
        for observed, row_totals, col_totals in contingency_cells:
            expected = np.outer(row_totals, col_totals) / max(total, 1e-9)
            mutual_info += observed * np.log(
                np.maximum(observed, 1e-9) / np.maximum(expected, 1e-9)
            )
    return mutual_info


def _add_best_edge(parents: np.ndarray, gain: np.ndarray) -> np.ndarray:
    """Return a copy of the forest with the highest-gain edge between two of its trees added."""
    roots = np.arange(len(parents))
    for _ in parents:
        roots = np.where(parents[roots] >= 0, parents[roots], roots)
    gain = np.where(roots[:, np.newaxis] != roots, gain, -np.inf)
    parents = parents.copy()
    parent, node = np.unravel_index(gain.argmax(), gain.shape)
    while node >= 0:
        parents[node], parent, node = parent, node, parents[node]
    return parents


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents >= 0, votes[:, parents], 0)
