"""A skip-chain conditional random field with inference by loopy belief propagation.

In addition to the edges between adjacent tokens, skip edges with their own potential link distant
mentions of the same word, so evidence about one mention propagates to the others (Sutton and
McCallum, "Collective segmentation and labeling of distant entities in information extraction",
2004). Message updates are vectorized over a batch of texts, using arrays with one row per label.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

FEATURE_BITS = 18

_MESSAGE_PASSING_ROUNDS = 5
_MIN_LOG_SCORE = -20.0
_RATE, _DECAY = 0.7, 0.001
# Training margin for the true label, which makes the model more robust to unseen phrasing.
_MARGIN = 3.0


@dataclass(frozen=True)
class TokenGraph:
    """The graph over the concatenated tokens of a batch of texts.

    ``features`` has one column of hashed features per token, ``firsts`` holds the index of each
    text's first token, and each column of ``skips`` holds the two endpoints of a skip edge.
    """

    features: np.ndarray
    firsts: np.ndarray
    skips: np.ndarray


@dataclass(frozen=True)
class SkipChainCrf:
    """A CRF defined by log potentials for feature-label pairs, chain edges and skip edges."""

    weights: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def marginals(self, graph: TokenGraph) -> np.ndarray:
        """Return the marginal probability of each label (rows) for each token (columns)."""
        return _Beliefs(self, graph).of_tokens()


def fit_crf(
    batches: Sequence[tuple[TokenGraph, np.ndarray]], n_labels: int, epochs: int = 3
) -> SkipChainCrf:
    """Fit a CRF by maximum likelihood with AdaGrad, using beliefs to approximate expectations."""
    shapes = [(1 << FEATURE_BITS, n_labels), (n_labels, n_labels), (n_labels, n_labels)]
    parameters = [np.zeros(shape, np.float32) for shape in shapes]
    grad_sq_sums = [np.ones(shape, np.float32) for shape in shapes]
    model = SkipChainCrf(*parameters)
    for graph, labels in list(batches) * epochs:
        active_features, gradients = _compute_gradients(
            model, graph, np.eye(n_labels, dtype=np.float32)[:, labels]
        )
        for param, grad_sq_sum, rows, gradient in zip(
            parameters, grad_sq_sums, (active_features, ..., ...), gradients
        ):
            gradient -= _DECAY * param[rows]
            grad_sq_sum[rows] += gradient**2
            param[rows] += _RATE * gradient / np.sqrt(grad_sq_sum[rows])
    return model


def _compute_gradients(
    model: SkipChainCrf, graph: TokenGraph, one_hot_labels: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the active features and the gradients for them, the chain edges and the skip edges.

    Each gradient is the observed counts minus the expected counts.
    """
    beliefs = _Beliefs(model, graph, handicap=_MARGIN * one_hot_labels)
    active_features, feature_indices = np.unique(graph.features, return_inverse=True)
    errors = np.tile(one_hot_labels - beliefs.of_tokens(), len(graph.features))
    feature_grad = np.stack(
        [np.bincount(feature_indices.ravel(), error) for error in errors], axis=1
    )
    edge_targets = np.setdiff1d(
        np.arange(one_hot_labels.shape[1]), graph.firsts, assume_unique=True
    )
    chain_grad = one_hot_labels[:, edge_targets - 1] @ one_hot_labels[
        :, edge_targets
    ].T - beliefs.of_chain_edges(edge_targets)
    skip_grad = (
        one_hot_labels[:, graph.skips[0]] @ one_hot_labels[:, graph.skips[1]].T
        - beliefs.of_skip_edges()
    )
    # Keep same-label potentials neutral, or repetition alone could turn a word into an entity.
    np.fill_diagonal(skip_grad, 0)
    return active_features, [feature_grad, chain_grad, skip_grad + skip_grad.T]


class _Beliefs:
    """The belief propagation state after a fixed number of message-passing rounds."""

    def __init__(
        self, model: SkipChainCrf, graph: TokenGraph, handicap: np.ndarray | float = 0.0
    ):
        self._chain = np.exp(model.chain)
        self._skip = np.exp(model.skip)
        scores = sum(model.weights.take(row, axis=0) for row in graph.features).T.copy()
        scores -= handicap
        # A token's evidence combines its unary score with all incoming skip-edge messages.
        evidence = _stable_exp(scores)
        forward = np.ones_like(evidence)
        backward = np.ones_like(evidence)

        senders = graph.skips.ravel()
        receivers = graph.skips[::-1].ravel()
        skip_tokens, receiver_indices = np.unique(receivers, return_inverse=True)
        skip_messages = np.ones((len(scores), len(senders)), np.float32)
        for _ in range(_MESSAGE_PASSING_ROUNDS):
            forward[:, 1:] = _normalize_messages(self._chain.T @ (evidence * forward))[
                :, :-1
            ]
            backward[:, :-1] = _normalize_messages(self._chain @ (evidence * backward))[
                :, 1:
            ]
            forward[:, graph.firsts] = backward[:, graph.firsts - 1] = 1
            # An outgoing message excludes the incoming message on the same edge.
            reverse_messages = np.roll(skip_messages, len(senders) // 2, axis=1)
            self._unheard = _normalize_messages(
                (evidence * forward * backward).take(senders, axis=1) / reverse_messages
            )
            skip_messages = _normalize_messages(self._skip @ self._unheard)
            log_incoming = np.stack(
                [
                    np.bincount(receiver_indices, row, len(skip_tokens))
                    for row in np.log(skip_messages)
                ]
            )
            evidence[:, skip_tokens] = _stable_exp(
                scores.take(skip_tokens, axis=1) + log_incoming.astype(np.float32)
            )
        self._evidence = evidence
        self._forward = forward
        self._backward = backward

    def of_tokens(self) -> np.ndarray:
        return _normalize_messages(self._evidence * self._forward * self._backward)

    def of_chain_edges(self, edge_targets: np.ndarray) -> np.ndarray:
        """Return expected label-pair counts, summed over chain edges ending at ``edge_targets``."""
        left = _normalize_messages(self._evidence * self._forward)[:, edge_targets - 1]
        right = _normalize_messages(self._evidence * self._backward)[:, edge_targets]
        return _expected_pair_counts(left, self._chain, right)

    def of_skip_edges(self) -> np.ndarray:
        left, right = np.split(self._unheard, 2, axis=1)
        return _expected_pair_counts(left, self._skip, right)


def _expected_pair_counts(
    left: np.ndarray, potential: np.ndarray, right: np.ndarray
) -> np.ndarray:
    normalizers = (left * (potential @ right)).sum(axis=0)
    return potential * ((left / normalizers) @ right.T)


def _stable_exp(scores: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(scores - scores.max(axis=0), _MIN_LOG_SCORE))


def _normalize_messages(messages: np.ndarray) -> np.ndarray:
    messages *= 1 / messages.sum(axis=0)
    return messages
