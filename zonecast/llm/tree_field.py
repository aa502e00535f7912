"""A tree-structured conditional random field (CRF), with exact inference by sum-product message passing.

Node features define unary potentials, and edges define pairwise potentials over parent and child states. Messages
pass up from the leaves and down from the roots one level at a time, vectorized over all trees in a batch.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from zonecast.llm.texts import run_offsets

_LBFGS_HISTORY_SIZE = 20


@dataclass(frozen=True)
class Forest:
    """Trees stored as arrays indexed by node. `levels` groups nodes by depth; `features` has one row per feature."""

    parents: np.ndarray
    levels: list[np.ndarray]
    features: np.ndarray
    n_feature_codes: int
    edge_kinds: np.ndarray
    n_edge_kinds: int


def group_nodes_by_depth(depths: np.ndarray) -> list[np.ndarray]:
    """Group node indices by depth, starting with the roots."""
    order = np.argsort(depths, kind="stable")
    return np.split(order, run_offsets(depths[order])[1:-1])


def subtree_sums(
    parents: np.ndarray, levels: list[np.ndarray], values: np.ndarray
) -> np.ndarray:
    """Sum `values` over each node and all of its descendants."""
    sums = values.astype(np.int64)
    for nodes in reversed(levels[1:]):
        np.add.at(sums, parents[nodes], sums[nodes])
    return sums


def in_marked_subtree(
    parents: np.ndarray, levels: list[np.ndarray], is_marked: np.ndarray
) -> np.ndarray:
    """Return a mask of the nodes that are marked or have a marked ancestor."""
    mask = is_marked.copy()
    for nodes in levels[1:]:
        mask[nodes] |= mask[parents[nodes]]
    return mask


@dataclass(frozen=True)
class TreeCRF:
    """CRF log-potentials, indexed by (feature code, state) for nodes and (kind, parent state, child state) for edges."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(self, forest: Forest) -> np.ndarray:
        """Return the marginal probability of each state for every node."""
        return self._sum_product(forest)[0]

    def _sum_product(self, forest: Forest) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the node marginals, the pairwise parent-child marginals, and the log partition function."""
        beliefs = sum(
            self.node_weights.take(codes, axis=0) for codes in forest.features
        )
        edge_probs = np.zeros((len(beliefs), *self.edge_weights.shape[1:]))
        for nodes in reversed(forest.levels[1:]):
            edge_probs[nodes], message = _softmax_and_logsumexp(
                self.edge_weights[forest.edge_kinds[nodes]] + beliefs[nodes, None, :]
            )
            np.add.at(beliefs, forest.parents[nodes], message)

        # `edge_probs` now holds P(child state | parent state), so the downward pass only scales by parent marginals.
        node_probs = np.empty_like(beliefs)
        node_probs[forest.levels[0]], log_partitions = _softmax_and_logsumexp(
            beliefs[forest.levels[0]]
        )
        for nodes in forest.levels[1:]:
            edge_probs[nodes] *= node_probs[forest.parents[nodes], :, None]
            node_probs[nodes] = edge_probs[nodes].sum(axis=1)
        return node_probs, edge_probs, log_partitions.sum()

    @classmethod
    def fit(
        cls,
        forest: Forest,
        labels: np.ndarray,
        n_states: int,
        max_iter: int = 80,
        l2_reg: float = 1.0,
    ) -> TreeCRF:
        """Fit by L2-regularized maximum likelihood. The log-likelihood gradient is observed minus expected counts."""

        def unpack_weights(weights: np.ndarray) -> TreeCRF:
            node_weights, edge_weights = np.split(
                weights, [forest.n_feature_codes * n_states]
            )
            return cls(
                node_weights.reshape(-1, n_states),
                edge_weights.reshape(-1, n_states, n_states),
            )

        def count_features(
            node_probs: np.ndarray, edge_probs: np.ndarray
        ) -> np.ndarray:
            edge_counts = _sum_by_feature_code(
                forest.edge_kinds[None],
                edge_probs.reshape(len(edge_probs), -1),
                forest.n_edge_kinds,
            )
            return np.concatenate(
                [
                    _sum_by_feature_code(
                        forest.features, node_probs, forest.n_feature_codes
                    ),
                    edge_counts,
                ]
            )

        observed_states = np.eye(n_states)[labels]
        observed_pairs = (
            observed_states[forest.parents, :, None] * observed_states[:, None, :]
        )
        observed_pairs[forest.levels[0]] = 0
        observed_counts = count_features(observed_states, observed_pairs)

        def compute_loss_and_grad(weights: np.ndarray) -> tuple[float, np.ndarray]:
            node_probs, edge_probs, log_partition = unpack_weights(
                weights
            )._sum_product(forest)
            loss = (
                log_partition
                - observed_counts @ weights
                + l2_reg * weights @ weights / 2
            )
            return (
                loss,
                count_features(node_probs, edge_probs)
                - observed_counts
                + l2_reg * weights,
            )

        return unpack_weights(
            _minimize_lbfgs(
                compute_loss_and_grad, np.zeros(len(observed_counts)), max_iter
            )
        )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimize a strictly convex function using L-BFGS with backtracking line search.

    `objective` must return the function's value and gradient.
    """
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, grad = objective(x)
    for _ in range(max_iter):
        if np.abs(grad).max() < 1e-3:
            break
        step, alphas = -grad, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        delta_x, delta_grad = (
            history[-1] if history else (grad / np.linalg.norm(grad), grad)
        )
        step = step * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
        for delta_x, delta_grad in history:
            step = (
                step
                + (alphas.pop() - delta_grad @ step / (delta_x @ delta_grad)) * delta_x
            )
        while (trial := objective(x + step))[0] > value + 1e-4 * grad @ step:
            step = step / 2
        history.append((step, trial[1] - grad))
        x, (value, grad) = x + step, trial
    return x


def _softmax_and_logsumexp(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and log-sum-exp over the last axis."""
    scores_by_state = np.ascontiguousarray(np.moveaxis(scores, -1, 0))
    max_scores = scores_by_state.max(axis=0)
    exp_scores = np.exp(scores_by_state - max_scores)
    total = exp_scores.sum(axis=0)
    return np.moveaxis(exp_scores / total, 0, -1), max_scores + np.log(total)


def _sum_by_feature_code(
    features: np.ndarray, values: np.ndarray, n_codes: int
) -> np.ndarray:
    """Sum each column of `values` over the nodes with each feature code, and return the flattened totals."""
    columns = np.ascontiguousarray(values.T)
    totals = [
        sum(np.bincount(codes, column, n_codes) for codes in features)
        for column in columns
    ]
    return np.column_stack(totals).ravel()
