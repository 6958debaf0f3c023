"""Conditional random field (CRF) for graphs with cycles, such as skip chains (Sutton and McCallum, 2004).

Inference uses loopy belief propagation over all documents in a block at once. Arrays have one row per label.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

UNOBSERVED = -1
_LOG_ZERO = -1e9
_EDGE_BATCH_SIZE = 1 << 13


@dataclass(frozen=True)
class Graph:
    """The token nodes to label and the edges between them.

    Attributes:
        features: Feature index of each node, with one row per feature template.
        observed: Known label of each node, or ``UNOBSERVED`` if it must be inferred.
        edges: Left and right node indices for each edge type. All edges of a type share one potential.
    """

    features: np.ndarray
    observed: np.ndarray
    edges: Sequence[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class RandomField:
    """CRF log potentials: unary ``weights`` by label and feature, pairwise ``couplings`` by edge type and label pair.

    The number of ``rounds`` is fixed so that a document's labels never depend on other documents in the block.
    """

    weights: np.ndarray
    couplings: np.ndarray
    rounds: int = 5

    @classmethod
    def fit(
        cls,
        graph: Graph,
        labels: np.ndarray,
        shape: tuple[int, int],
        num_steps: int = 80,
        l2_penalty: float = 0.02,
    ) -> RandomField:
        """Maximize the L2-regularized log-likelihood with Adam, using beliefs to approximate the exact marginals.

        ``shape`` is (number of labels, number of features).
        """
        model = cls(np.zeros(shape), np.zeros((len(graph.edges), shape[0], shape[0])))
        parameters = (model.weights, model.couplings)
        moments = [np.zeros((2, *param.shape)) for param in parameters]
        for step in range(1, num_steps + 1):
            for param, grad, (mean, mean_sq) in zip(
                parameters, model.gradient(graph, labels), moments, strict=True
            ):
                grad -= l2_penalty * param
                mean += 0.2 * (grad - mean)
                mean_sq += 0.1 * (grad**2 - mean_sq)
                learning_rate = 0.4 * (1 - step / (num_steps + 1))
                param += (
                    learning_rate
                    * mean
                    / (1 - 0.8**step)
                    / (np.sqrt(mean_sq / (1 - 0.9**step)) + 0.05)
                )
        return model

    def marginals(self, graph: Graph) -> np.ndarray:
        """Estimate the marginal probability of each label at each node. Exact where the graph is a shallow tree."""
        return _softmax(self._propagate(graph)[0])

    def gradient(
        self, graph: Graph, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients (observed minus expected counts) for the weights and couplings."""
        beliefs, messages = self._propagate(graph)
        one_hot = np.eye(len(self.weights))[:, labels]
        errors = np.tile(one_hot - _softmax(beliefs), len(graph.features))
        weight_grads = [
            np.bincount(graph.features.ravel(), error, self.weights.shape[1])
            for error in errors
        ]
        coupling_grads = []
        for (left, right), potential, (forward, backward) in zip(
            graph.edges, np.exp(self.couplings), messages
        ):
            left_probs = _softmax(beliefs[:, left] - backward)
            right_probs = _softmax(beliefs[:, right] - forward)
            left_probs /= (left_probs * (potential @ right_probs)).sum(axis=0)
            coupling_grads.append(
                one_hot[:, left] @ one_hot[:, right].T
                - potential * (left_probs @ right_probs.T)
            )
        return np.array(weight_grads, float), np.array(coupling_grads)

    def _propagate(self, graph: Graph) -> tuple[np.ndarray, list[np.ndarray]]:
        """Run belief propagation and return node log beliefs and the forward/backward log messages per edge type."""
        labels = np.arange(len(self.weights))[:, None]
        beliefs = sum(
            self.weights.take(feature_indices, axis=1)
            for feature_indices in graph.features
        )
        beliefs[(graph.observed != UNOBSERVED) & (graph.observed != labels)] = _LOG_ZERO
        messages = [np.zeros((2, len(labels), len(left))) for left, _ in graph.edges]

        def send_messages(
            src: np.ndarray,
            dst: np.ndarray,
            potential: np.ndarray,
            outgoing: np.ndarray,
            incoming: np.ndarray,
        ):
            src_beliefs = beliefs.take(src, axis=1)
            for start in range(0, len(src), _EDGE_BATCH_SIZE):
                batch = slice(start, start + _EDGE_BATCH_SIZE)
                message = np.log(
                    potential @ _softmax(src_beliefs[:, batch] - incoming[:, batch])
                )
                for belief, delta in zip(beliefs, message - outgoing[:, batch]):
                    np.add.at(belief, dst[batch], delta)
                outgoing[:, batch] = message

        for _ in range(self.rounds):
            for (left, right), potential, (forward, backward) in zip(
                graph.edges, np.exp(self.couplings), messages
            ):
                send_messages(left, right, potential.T, forward, backward)
                send_messages(right, left, potential, backward, forward)
        return beliefs, messages


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(np.maximum(scores - scores.max(axis=0), -100))
    return exp_scores / exp_scores.sum(axis=0)
