"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_NUM_EDGE_TYPES = 3

# Training chains are split into chunks of at most this length to limit padding.
_CHAIN_LENGTH = 48


class Chain(NamedTuple):
    """A training sequence with feature names, an incoming edge type and a label per position."""

    features: Sequence[Sequence[str]]
    edges: Sequence[int]
    labels: Sequence[bool]


@dataclass(frozen=True)
class ChainModel:
    """Feature weights for the positive label, and ``transitions[edge][previous][next]`` scores."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(
        self, features: Sequence[Sequence[str]], edges: Sequence[int]
    ) -> list[bool]:
        """Return the most probable labels using the Viterbi algorithm. Ties resolve to False."""
        neg_score = pos_score = 0.0
        backpointers = []
        for names, edge in zip(features, edges):
            trans = self.transitions[edge] if backpointers else [[0, 0], [0, 0]]
            to_neg, to_pos = (
                (neg_score + trans[0][j], pos_score + trans[1][j]) for j in (0, 1)
            )
            backpointers.append((to_neg[1] > to_neg[0], to_pos[1] > to_pos[0]))
            neg_score = max(to_neg)
            pos_score = max(to_pos) + sum(
                [self.weights.get(name, 0.0) for name in names]
            )
        labels, label = [], pos_score > neg_score
        for backpointer in reversed(backpointers):
            labels.append(label)
            label = backpointer[int(label)]
        return labels[::-1]


def train_chain_model(
    chains: Iterable[Chain], l2_penalty: float = 1.0, iterations: int = 120
) -> ChainModel:
    """Maximize the L2-regularized conditional likelihood using resilient propagation (Rprop)."""
    data = _TrainingData(chains)
    parameters = np.zeros(len(data.names) + _NUM_EDGE_TYPES * 4)
    steps = np.full_like(parameters, 0.05)
    prev_gradient = np.zeros_like(parameters)
    for _ in range(iterations):
        gradient = data.gradient(*data.split(parameters)) - l2_penalty * parameters
        sign_product = np.sign(gradient * prev_gradient)
        steps = np.minimum(
            steps * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1), 0.5
        )
        prev_gradient = np.where(sign_product < 0, 0, gradient)
        parameters += np.sign(prev_gradient) * steps
    weights, transitions = data.split(parameters)
    return ChainModel(dict(zip(data.names, weights.tolist())), transitions.tolist())


class _TrainingData:
    """Training chains batched into padded arrays of shape (position, chain)."""

    def __init__(self, chains: Iterable[Chain]) -> None:
        chunks = [
            Chain(*(column[start : start + _CHAIN_LENGTH] for column in chain))
            for chain in chains
            for start in range(0, len(chain.labels), _CHAIN_LENGTH)
        ]
        self.names = sorted(
            {name for chunk in chunks for names in chunk.features for name in names}
        )
        feature_index = {name: i for i, name in enumerate(self.names)}
        self.present, self.edges, self.labels = np.zeros(
            (3, _CHAIN_LENGTH, len(chunks)), int
        )
        cells, features = [], []
        for chunk_index, chunk in enumerate(chunks):
            idx = slice(len(chunk.labels)), chunk_index
            self.present[idx], self.edges[idx], self.labels[idx] = (
                1,
                chunk.edges,
                chunk.labels,
            )
            for position, names in enumerate(chunk.features):
                cells += [position * len(chunks) + chunk_index] * len(names)
                features += sorted(feature_index[name] for name in names)
        self.cells = np.array(cells, int)
        self.features = np.array(features, int)

    def split(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return parameters[: len(self.names)], parameters[len(self.names) :].reshape(
            -1, 2, 2
        )

    def gradient(self, weights: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return observed minus expected feature counts, using a scaled forward-backward pass."""
        scores = np.bincount(self.cells, weights[self.features], self.labels.size)
        emissions = np.exp(
            np.multiply.outer(scores.reshape(self.labels.shape), [-0.5, 0.5])
        )
        mask = self.present[1:, :, None, None]
        potentials = (
            np.where(mask, np.exp(transitions)[self.edges[1:]], 1)
            * emissions[1:, :, None]
        )

        forward = emissions.copy()
        backward = np.ones_like(emissions)
        for t in range(1, _CHAIN_LENGTH):
            forward[t] = _normalize(
                np.einsum("ci,cij->cj", forward[t - 1], potentials[t - 1])
            )
            backward[-1 - t] = _normalize(
                np.einsum("cij,cj->ci", potentials[-t], backward[-t])
            )
        joint = forward[:-1, :, :, None] * potentials * backward[1:, :, None]
        joint = _normalize(joint.reshape(*joint.shape[:2], 4))

        residuals = (self.labels - _normalize(forward * backward)[..., 1]).ravel()
        pair_residuals = np.eye(4)[2 * self.labels[:-1] + self.labels[1:]] - joint
        edge_one_hot = (
            np.eye(_NUM_EDGE_TYPES)[self.edges[1:]] * self.present[1:, :, None]
        )
        return np.concatenate(
            [
                np.bincount(self.features, residuals[self.cells], len(self.names)),
                np.tensordot(edge_one_hot, pair_residuals, ((0, 1), (0, 1))).ravel(),
            ]
        )


def _normalize(scores: np.ndarray) -> np.ndarray:
    return scores / (scores @ np.ones(scores.shape[-1]))[..., None]
