"""Conditional random field (CRF) with inference by loopy belief propagation (sum-product).

Each node scores its labels with a weighted sum of features. An edge adds the weight for its kind when both
endpoints have the same label. Edges therefore propagate evidence without favouring any label, so repetition
alone never produces an entity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Use a fixed iteration count so that a document's labels don't depend on the other documents in its batch.
_MESSAGE_PASSING_ITERATIONS = 10
_DAMPING = 0.25
_TRAINING_STEPS = 80
_LEARNING_RATE = 1.5
_REGULARIZATION = 0.02


@dataclass(frozen=True)
class Graph:
    """CRF input: feature ids and values (one column per node), and each edge's endpoints, kind and value."""

    features: np.ndarray
    values: np.ndarray
    edges: np.ndarray
    edge_kinds: np.ndarray
    edge_values: np.ndarray


@dataclass(frozen=True)
class Crf:
    """CRF parameters: the sorted ids of known features, their per-label weights, and a weight per edge kind."""

    features: np.ndarray
    weights: np.ndarray
    couplings: np.ndarray

    def marginals(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's label probabilities and the probability that each edge's endpoints share a label."""
        feature_idx = np.minimum(
            np.searchsorted(self.features, graph.features), len(self.features) - 1
        )
        values = graph.values * (self.features[feature_idx] == graph.features)
        beliefs = scores = np.stack(
            [(weights[feature_idx] * values).sum(axis=0) for weights in self.weights]
        )

        num_edges = len(graph.edge_kinds)
        num_nodes = scores.shape[1]
        senders = graph.edges.ravel()
        receivers = graph.edges[::-1].ravel()
        agreement_bonus = np.expm1(self.couplings[graph.edge_kinds] * graph.edge_values)
        messages = np.zeros((len(scores), 2 * num_edges), np.float32)
        for _ in range(_MESSAGE_PASSING_ITERATIONS):
            # Cavity distribution: each sender's belief, excluding the message from its receiver.
            cavity_probs = _softmax(
                beliefs.take(senders, axis=1) - np.roll(messages, num_edges, axis=1)
            )
            messages = _DAMPING * messages + (1 - _DAMPING) * np.log(
                1 + np.tile(agreement_bonus, 2) * cavity_probs
            )
            beliefs = scores + np.stack(
                [np.bincount(receivers, row, num_nodes) for row in messages]
            ).astype(np.float32)
        same_label_probs = (
            cavity_probs[:, :num_edges] * cavity_probs[:, num_edges:]
        ).sum(axis=0)
        return _softmax(beliefs), (1 + agreement_bonus) * same_label_probs / (
            1 + agreement_bonus * same_label_probs
        )


def fit_crf(
    graph: Graph, labels: np.ndarray, label_count: int, edge_kind_count: int
) -> Crf:
    """Maximise the L2-regularised likelihood of the node ``labels`` with AdaGrad, using belief propagation marginals."""
    features, feature_idx = np.unique(graph.features.ravel(), return_inverse=True)
    crf = Crf(
        features,
        np.zeros((label_count, len(features)), np.float32),
        np.zeros(edge_kind_count, np.float32),
    )
    one_hot_labels = np.arange(label_count)[:, None] == labels
    has_same_label = labels[graph.edges[0]] == labels[graph.edges[1]]
    squared_grad_sums = [
        np.full(params.shape, 1e-8) for params in (crf.weights, crf.couplings)
    ]
    for _ in range(_TRAINING_STEPS):
        node_marginals, edge_marginals = crf.marginals(graph)
        gradients = (
            np.stack(
                [
                    np.bincount(feature_idx, (graph.values * error).ravel())
                    for error in one_hot_labels - node_marginals
                ]
            ),
            np.bincount(
                graph.edge_kinds,
                graph.edge_values * (has_same_label - edge_marginals),
                edge_kind_count,
            ),
        )
        for params, gradient, squared_grad_sum in zip(
            (crf.weights, crf.couplings), gradients, squared_grad_sums
        ):
            gradient = gradient - _REGULARIZATION * params
            squared_grad_sum += gradient**2
            params += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return crf


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
