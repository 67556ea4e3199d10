"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

The model labels segments rather than individual tokens, so a feature can depend on an entire
segment. Label 0 is reserved for single tokens outside any entity and has an emission score of zero.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

# For each token, the (length, features) of the candidate segments ending there. All have the same feature count.
Lattice = Iterable[list[tuple[int, list[str]]]]
# Start token, end token (exclusive), and label.
Segment = tuple[int, int, int]

_LEARNING_RATE = 0.4


class _Example(NamedTuple):
    """A labelled lattice encoded as arrays. `uses` is the count matrix of candidates by `features`."""

    n_tokens: int
    ends: np.ndarray
    lengths: np.ndarray
    features: np.ndarray
    uses: np.ndarray
    true_labels: np.ndarray
    true_transitions: np.ndarray


class SemiCrf(NamedTuple):
    """A trained semi-CRF. Row 0 of the weights is reserved for features not seen in training."""

    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, lattice: Lattice) -> list[Segment]:
        """Return the entities of the best segmentation, decoding boundaries and labels jointly with Viterbi."""
        n_labels = len(self.transitions)
        best_scores = np.zeros(n_labels)
        entry_scores = [self.transitions[0]]
        backpointers = [np.zeros(n_labels, int)]
        best_lengths = []
        for end, candidates in enumerate(lattice, 1):
            lengths = [1, *(length for length, _ in candidates)]
            scores = np.array([entry_scores[end - length] for length in lengths])
            scores[0, 1:] = scores[1:, 0] = -np.inf
            if candidates:
                feature_ids = [
                    [self.features.get(name, 0) for name in names]
                    for _, names in candidates
                ]
                scores[1:] += self.weights[feature_ids].sum(axis=1)
            best_scores = scores.max(axis=0)
            best_lengths.append(np.array(lengths)[scores.argmax(axis=0)])
            next_scores = best_scores[:, None] + self.transitions
            entry_scores.append(next_scores.max(axis=0))
            backpointers.append(next_scores.argmax(axis=0))
        entities, end, label = [], len(best_lengths), int(best_scores.argmax())
        while end:
            start = end - int(best_lengths[end - 1][label])
            if label:
                entities.append((start, end, label))
            end, label = start, int(backpointers[start][label])
        return entities[::-1]


def _build_example(
    lattice: Lattice, entities: list[Segment], features: dict[str, int], n_labels: int
) -> _Example | None:
    """Build a training example, or return None if there are no candidates or an entity is not among them."""
    lattice = list(lattice)
    candidates = {
        (end - length, end): names
        for end, segments in enumerate(lattice, 1)
        for length, names in segments
    }
    if not candidates or any(
        (start, end) not in candidates for start, end, _ in entities
    ):
        return None
    feature_ids = np.array(
        [
            [features.setdefault(name, len(features) + 1) for name in names]
            for names in candidates.values()
        ]
    )
    unique_ids, columns = np.unique(feature_ids, return_inverse=True)
    feature_counts = np.zeros((len(candidates), len(unique_ids)), np.uint8)
    np.add.at(
        feature_counts,
        (np.arange(len(candidates))[:, None], columns.reshape(feature_ids.shape)),
        1,
    )
    true_labels = np.zeros((len(candidates), n_labels))
    true_transitions = np.zeros((n_labels, n_labels))
    path, prev_end = [0], 0
    for start, end, label in sorted(entities):
        true_labels[list(candidates).index((start, end)), label] = 1
        path = path + [0] * (start - prev_end) + [label]
        prev_end = end
    path += [0] * (len(lattice) - prev_end)
    np.add.at(true_transitions, (path[:-1], path[1:]), 1)
    starts, ends = np.array(list(candidates)).T
    return _Example(
        len(lattice),
        ends,
        ends - starts,
        unique_ids,
        feature_counts,
        true_labels,
        true_transitions,
    )


def _compute_expectations(
    example: _Example, weights: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each candidate's label marginals and the expected transition counts with forward-backward."""
    n_tokens = example.n_tokens
    n_labels = len(transitions)
    logsumexp = np.logaddexp.reduce
    starts = example.ends - example.lengths
    max_length = example.lengths.max()
    scores = np.full((n_tokens, n_tokens + 1, n_labels), -np.inf)
    scores[starts, example.ends, 1:] = example.uses @ weights[example.features, 1:]
    scores[np.arange(n_tokens), np.arange(n_tokens) + 1, 0] = 0
    alpha, alpha_start, beta, beta_start = np.full((4, n_tokens + 1, n_labels), -np.inf)
    alpha[0, 0], alpha_start[0], beta[n_tokens] = 0, transitions[0], 0
    for end in range(1, n_tokens + 1):
        window = slice(max(end - max_length, 0), end)
        alpha[end] = logsumexp(alpha_start[window] + scores[window, end])
        alpha_start[end] = logsumexp(alpha[end][:, None] + transitions)
    for start in reversed(range(n_tokens)):
        window = slice(start + 1, start + max_length + 1)
        beta_start[start] = logsumexp(scores[start, window] + beta[window])
        beta[start] = logsumexp(transitions + beta_start[start], axis=1)
    log_partition = beta[0, 0]
    marginals = np.exp(
        alpha_start[starts]
        + scores[starts, example.ends]
        + beta[example.ends]
        - log_partition
    )
    marginals[:, 0] = 0
    return marginals, np.exp(
        alpha[:, :, None] + transitions + beta_start[:, None, :] - log_partition
    ).sum(axis=0)


def fit_semi_crf(
    labelled: Iterable[tuple[Lattice, Sequence[Segment]]],
    n_labels: int,
    epochs: int = 3,
) -> SemiCrf:
    """Maximise the conditional likelihood of the given entities with AdaGrad."""
    features: dict[str, int] = {}
    examples = [
        encoded
        for lattice, gold in labelled
        if (encoded := _build_example(lattice, list(gold), features, n_labels))
    ]
    weights = np.zeros((len(features) + 1, n_labels))
    transitions = np.zeros((n_labels, n_labels))
    weight_accumulator = np.full_like(weights, 0.1)
    transition_accumulator = np.full_like(transitions, 1.0)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for example in (examples[index] for index in rng.permutation(len(examples))):
            marginals, expected_transitions = _compute_expectations(
                example, weights, transitions
            )
            gradient = example.uses.T @ (example.true_labels - marginals)
            weight_accumulator[example.features] += gradient**2
            weights[example.features] += (
                _LEARNING_RATE
                * gradient
                / np.sqrt(weight_accumulator[example.features])
            )
            gradient = example.true_transitions - expected_transitions
            transition_accumulator += gradient**2
            transitions += _LEARNING_RATE * gradient / np.sqrt(transition_accumulator)
    return SemiCrf(features, weights, transitions)
