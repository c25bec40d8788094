"""A linear-chain conditional random field, vectorised over a batch of sequences.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001). Sequences are concatenated, and each time step
processes the same position in all of them. Every sequence has implicit start and end tokens with label 0.
"""

from typing import NamedTuple

import numpy as np

from wardline.llm import arrays

OUTSIDE_LABEL = 0

_STEP_SIZE = 0.2
_GRADIENT_MEMORY = 0.9
_SCALE_MEMORY = 0.99


class TokenSequences(NamedTuple):
    """A batch of token sequences. Each token has a segment of feature ids and a mask of allowed labels."""

    features: np.ndarray
    feature_bounds: np.ndarray
    allowed: np.ndarray
    bounds: np.ndarray

    def steps(self) -> list[np.ndarray]:
        """Return the token indices at each time step for all sequences that are long enough, longest first."""
        lengths = np.diff(self.bounds)
        starts = self.bounds[:-1][np.argsort(-lengths, kind="stable")]
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        return [starts[:n] + position for position, n in enumerate(batch_sizes)]


class Crf(NamedTuple):
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        tokens: TokenSequences,
        labels: np.ndarray,
        n_features: int,
        l2: float = 0.1,
        n_steps: int = 120,
    ) -> "Crf":
        """Maximise the L2-regularised conditional log-likelihood of the labels with full-batch Adam."""
        n_labels = tokens.allowed.shape[1]
        parameters = np.zeros((n_features + n_labels, n_labels))
        model = cls(parameters[:n_features], parameters[n_features:])
        moment1 = np.zeros_like(parameters)
        moment2 = np.zeros_like(parameters)
        for step in range(1, n_steps + 1):
            gradient = model.gradient(tokens, labels) - l2 * parameters
            moment1 += (1 - _GRADIENT_MEMORY) * (gradient - moment1)
            moment2 += (1 - _SCALE_MEMORY) * (gradient**2 - moment2)
            update = (
                moment1
                / (1 - _GRADIENT_MEMORY**step)
                / (np.sqrt(moment2 / (1 - _SCALE_MEMORY**step)) + 1e-8)
            )
            parameters += _STEP_SIZE * update
        return model

    def emissions(self, tokens: TokenSequences) -> np.ndarray:
        scores = [
            arrays.reduce_segments(
                np.add, column[tokens.features], tokens.feature_bounds
            )
            for column in self.weights.T
        ]
        return np.where(tokens.allowed, np.column_stack(scores), -np.inf)

    def gradient(self, tokens: TokenSequences, labels: np.ndarray) -> np.ndarray:
        """Compute observed minus expected counts with forward-backward. Weight rows precede transition rows."""
        scores = self.emissions(tokens)
        exp_transitions = np.exp(self.transitions)
        steps = tokens.steps()
        potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
        start_probs = np.eye(len(exp_transitions))[OUTSIDE_LABEL]
        # Row t of ``forward`` is the distribution of the label preceding token t, given the tokens before t.
        forward = np.tile(start_probs, (len(labels), 1))
        backward = np.tile(exp_transitions[:, OUTSIDE_LABEL], (len(labels), 1))
        for step in steps[1:]:
            forward[step] = _normalise_rows(
                forward[step - 1] @ exp_transitions * potentials[step - 1]
            )
        for step in reversed(steps[1:]):
            backward[step - 1] = _normalise_rows(
                (backward[step] * potentials[step]) @ exp_transitions.T
            )
        weighted_backward = potentials * backward
        weighted_backward /= (forward @ exp_transitions * weighted_backward).sum(
            axis=1, keepdims=True
        )
        residuals = (
            np.eye(len(exp_transitions))[labels]
            - forward @ exp_transitions * weighted_backward
        )

        last_indices = tokens.bounds[1:] - 1
        prev_labels = np.roll(labels, 1)
        prev_labels[tokens.bounds[:-1]] = OUTSIDE_LABEL
        transition_grads = -exp_transitions * (forward.T @ weighted_backward)
        np.add.at(transition_grads, (prev_labels, labels), 1)
        transition_grads[:, OUTSIDE_LABEL] += residuals[last_indices].sum(axis=0)
        token_indices = arrays.segment_ids(tokens.feature_bounds)
        weight_grads = [
            np.bincount(tokens.features, column[token_indices], len(self.weights))
            for column in residuals.T
        ]
        return np.vstack([np.column_stack(weight_grads), transition_grads])

    def decode(self, tokens: TokenSequences) -> np.ndarray:
        """Return the most likely labels using Viterbi decoding. Ties resolve to the smaller label."""
        best_scores = self.emissions(tokens)
        steps = tokens.steps()
        backpointers = np.zeros(best_scores.shape, np.int16)
        best_scores[tokens.bounds[:-1]] += self.transitions[OUTSIDE_LABEL]
        for step in steps[1:]:
            candidate_scores = best_scores[step - 1, :, None] + self.transitions
            backpointers[step] = candidate_scores.argmax(axis=1)
            best_scores[step] += candidate_scores.max(axis=1)
        labels = (best_scores + self.transitions[:, OUTSIDE_LABEL]).argmax(axis=1)
        for step in reversed(steps[1:]):
            labels[step - 1] = backpointers[step, labels[step]]
        return labels


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
