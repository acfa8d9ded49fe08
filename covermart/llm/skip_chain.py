"""Skip-chain conditional random field (CRF) with inference by loopy belief propagation.

Sutton and McCallum, "Collective segmentation and labeling of distant entities in information
extraction", 2004.
"""

from dataclasses import dataclass

import numpy as np

FEATURE_SLOTS = 1 << 18
_MAX_SWEEPS = 12
_CONVERGENCE_TOLERANCE = 0.02
_FEW_EDGES = 1000
_TRAINING_STEPS = 80
_STEP_SIZE = 0.3
_MOMENTUM = 0.85
_HISTORY_DECAY = 0.8
# A smoothed L1 penalty lets one informative feature outweigh many uninformative words.
_LASSO, _LASSO_WIDTH = 0.5, 0.25
_NODE_RIDGE, _EDGE_RIDGE = 0.05, 1.0
# Rarer features would only cause overfitting.
_MIN_FEATURE_COUNT = 6


@dataclass(frozen=True)
class Graph:
    """Tokens to label: ``features`` has a column per node, and ``edges`` one per edge."""

    features: np.ndarray
    edges: np.ndarray
    edge_kinds: np.ndarray


class SkipChainField:
    """CRF with a weight per label and feature, and a weight per label pair and edge kind.

    All edges of a kind share one potential, which propagates evidence from one mention of a word
    to its other mentions.
    """

    def __init__(self, labels: int, edge_kinds: int):
        self.node_weights = np.zeros((labels, FEATURE_SLOTS), np.float32)
        self.edge_weights = np.zeros((labels, labels, edge_kinds))
        self.prior = np.zeros((labels, 1), np.float32)

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal probability of each label (row) for each node (column)."""
        return self._beliefs(self.node_weights, graph)[0]

    def fit(self, graph: Graph, true_labels: np.ndarray) -> None:
        """Maximize the true labels' likelihood with RMSProp, estimating expectations from beliefs.

        Labeled tokens are so rare that their weights need momentum to grow large enough.
        The learning rate decays over the second half of training so that the weights converge.
        """
        slots, features, counts = np.unique(
            graph.features, return_inverse=True, return_counts=True
        )
        graph = Graph(features, graph.edges, graph.edge_kinds)
        node_weights = np.zeros((len(self.node_weights), len(slots)), np.float32)
        true_nodes = np.eye(len(node_weights)).take(true_labels, axis=1)
        self.prior[:, 0] = np.log1p(true_nodes.sum(axis=1))
        true_edges = (
            true_nodes[:, None, graph.edges[0]] * true_nodes[None, :, graph.edges[1]]
        )
        kind_one_hot = np.eye(self.edge_weights.shape[2])[graph.edge_kinds]
        true_pair_counts = true_edges @ kind_one_hot
        parameters = node_weights, self.edge_weights
        sq_grads = [np.ones_like(weights) for weights in parameters]
        velocities = [np.zeros_like(weights) for weights in parameters]
        for step in range(_TRAINING_STEPS):
            node_beliefs, edge_beliefs = self._beliefs(node_weights, graph)
            errors = true_nodes - node_beliefs
            feature_grads = sum(
                _sum_by_group(errors, row, len(slots)) for row in features
            )
            penalty = (
                _LASSO * np.tanh(node_weights / _LASSO_WIDTH)
                + _NODE_RIDGE * node_weights
            )
            grads = (
                feature_grads * (counts >= _MIN_FEATURE_COUNT) - penalty,
                true_pair_counts
                - edge_beliefs @ kind_one_hot
                - _EDGE_RIDGE * self.edge_weights,
            )
            for weights, sq_grad, velocity, grad in zip(
                parameters, sq_grads, velocities, grads
            ):
                sq_grad[:] = _HISTORY_DECAY * sq_grad + grad**2
                velocity[:] = _MOMENTUM * velocity + grad / np.sqrt(sq_grad)
                weights += (
                    _STEP_SIZE * min(1, 2 - 2 * step / _TRAINING_STEPS) * velocity
                )
        self.node_weights[:, slots] = node_weights

    def _beliefs(
        self, node_weights: np.ndarray, graph: Graph
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute node and edge beliefs with several sweeps of loopy belief propagation.

        Messages are initialized as if every node had label 0, the majority class. After the first
        sweep, only edges of nodes whose incoming messages changed need to be updated.
        """
        potentials = np.exp(self.edge_weights, dtype=np.float32).take(
            graph.edge_kinds, axis=2
        )
        messages = np.log([potentials[:, 0], potentials[0]])
        logits = (
            sum(node_weights.take(slots, axis=1) for slots in graph.features)
            + self.prior
        )
        for nodes, incoming in zip(graph.edges, messages, strict=True):
            logits += _sum_by_group(incoming, nodes, logits.shape[1])
        cavity = np.empty_like(messages)
        active = slice(None)
        for _ in range(_MAX_SWEEPS):
            ends, previous = graph.edges[:, active], messages[..., active]
            head, tail = (
                _softmax(logits.take(ends[n], axis=1) - previous[n]) for n in range(2)
            )
            to_head = np.einsum("te,hte->he", tail, potentials[..., active])
            to_tail = np.einsum("he,hte->te", head, potentials[..., active])
            updated = np.log([to_head, to_tail])
            changed = np.zeros(logits.shape[1], bool)
            for nodes, deltas in zip(ends, updated - previous, strict=True):
                for label_logits, delta in zip(logits, deltas, strict=True):
                    np.add.at(label_logits, nodes, delta)
                changed[nodes[np.abs(deltas).max(axis=0) > _CONVERGENCE_TOLERANCE]] = (
                    True
                )
            messages[..., active], cavity[0][:, active], cavity[1][:, active] = (
                updated,
                head,
                tail,
            )
            active = np.flatnonzero(changed[graph.edges[0]] | changed[graph.edges[1]])
            # Indexing the active edges is only faster if they are a small part of a large graph.
            if 3 * len(active) + _FEW_EDGES > len(graph.edge_kinds):
                active = slice(None)
        edge_beliefs = cavity[0][:, None] * potentials * cavity[1][None]
        return _softmax(logits), edge_beliefs / edge_beliefs.sum(axis=(0, 1))


def _sum_by_group(
    rows: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.array([np.bincount(group_ids, row, num_groups) for row in rows])


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits = np.ascontiguousarray(logits)
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
