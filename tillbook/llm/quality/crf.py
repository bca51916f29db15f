"""A linear-chain conditional random field (CRF) with binary labels."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

_TRAINING_STEPS = 200
_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class ChainField:
    """A CRF with emission score ``features @ weights`` for each true label, and transition score
    ``transitions[a, b]`` wherever label ``b`` follows label ``a``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the Viterbi labelling of each sequence ``features[bounds[i]:bounds[i + 1]]``."""
        scores = (features @ self.weights).tolist()
        transitions = self.transitions.tolist()
        labels = np.zeros(len(scores), bool)
        for start, stop in pairwise(bounds.tolist()):
            if stop > start:
                labels[start:stop] = _viterbi(scores[start:stop], transitions)
        return labels

    def marginals(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return true-label marginals and expected transition counts for equal-length sequences."""
        scores = (features @ self.weights)[..., None] * [0, 1]
        forward = scores.copy()
        backward = np.zeros_like(scores)
        for step in range(1, scores.shape[1]):
            incoming = forward[:, step - 1, :, None] + self.transitions
            forward[:, step] += np.logaddexp.reduce(incoming, axis=1)
            outgoing = (
                self.transitions + (scores[:, -step] + backward[:, -step])[:, None, :]
            )
            backward[:, -step - 1] = np.logaddexp.reduce(outgoing, axis=2)
        forward -= np.logaddexp.reduce(forward[:, -1], axis=1)[:, None, None]
        pairs = (
            forward[:, :-1, :, None]
            + self.transitions
            + (scores + backward)[:, 1:, None, :]
        )
        return np.exp(forward + backward)[..., 1], np.exp(pairs).sum(axis=(0, 1))

    def fitted(self, features: np.ndarray, labels: np.ndarray) -> "ChainField":
        """Return the MAP estimate for labelled sequences of equal length, optimised with Adam.

        The current parameters are the mean of a unit Gaussian prior, so a small training set
        changes them only slightly.
        """
        prior = np.append(self.weights, self.transitions)
        observed = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )
        model = self
        parameters = prior
        moment1 = 0.0
        moment2 = 0.0
        for step in range(1, _TRAINING_STEPS + 1):
            probs, expected = model.marginals(features)
            data_grads = (
                np.tensordot(labels - probs, features, axes=2),
                observed - expected.ravel(),
            )
            gradient = np.concatenate(data_grads) - (parameters - prior)
            moment1 = 0.9 * moment1 + 0.1 * gradient
            moment2 = 0.99 * moment2 + 0.01 * gradient**2
            direction = (
                moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
            )
            parameters = (
                parameters + _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
            )
            model = ChainField(parameters[:-4], parameters[-4:].reshape(2, 2))
        return model


def _viterbi(scores: list[float], transitions: list[list[float]]) -> list[bool]:
    (stay_false, to_true), (to_false, stay_true) = transitions
    false_score = 0.0
    true_score = scores[0]
    backpointers = []
    for score in scores[1:]:
        into_false = false_score + stay_false, true_score + to_false
        into_true = false_score + to_true, true_score + stay_true
        backpointers.append(
            (into_false[1] >= into_false[0], into_true[1] >= into_true[0])
        )
        false_score = max(into_false)
        true_score = max(into_true) + score
    labels = [true_score >= false_score]
    for prev_labels in reversed(backpointers):
        labels.append(prev_labels[labels[-1]])
    return labels[::-1]
