"""Learn a partitioning of the unit sphere from a sample of unit vectors.

Based on Dong, Indyk, Razenshteyn and Wagner, "Learning space partitions for nearest neighbor search"
(2020): split the sample's k-NN graph into balanced partitions, then train a small neural network to
predict which partitions contain a vector's neighbours.
"""

import math
from dataclasses import dataclass

import numpy as np

GRAPH_NEIGHBOURS = 15
# Maximum fraction by which a partition may exceed the average size.
MAX_IMBALANCE = 0.05

_HIDDEN = 128
_BATCH = 256
_STEPS = 1_200
_RATE = 0.01


@dataclass(frozen=True)
class Router:
    """A classifier with one hidden layer. The last row of each weight matrix is its bias."""

    hidden: np.ndarray
    output: np.ndarray

    def activations(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden layer activations and the logits for each partition."""
        hidden = np.maximum(unit_vectors @ self.hidden[:-1] + self.hidden[-1], 0)
        return hidden, hidden @ self.output[:-1] + self.output[-1]

    def routes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, sorted by descending probability."""
        return np.argsort(
            -self.activations(unit_vectors)[1], axis=1, kind="stable"
        ).astype(np.int32)


def train_router(
    unit_vectors: np.ndarray, num_partitions: int, seed: int = 0
) -> Router:
    """Train a router on a sample of at least `num_partitions` unit vectors."""
    rng = np.random.default_rng(seed)
    unit_vectors = unit_vectors.astype(np.float32)
    graph = build_knn_graph(unit_vectors)
    labels = partition_graph(unit_vectors, graph, num_partitions, rng)
    return _fit_classifier(
        unit_vectors,
        _count_neighbour_votes(graph, labels, num_partitions)
        / np.float32(graph.shape[1]),
        rng,
    )


def build_knn_graph(unit_vectors: np.ndarray) -> np.ndarray:
    """Return the indices of each vector's nearest neighbours, including the vector itself."""
    k = min(GRAPH_NEIGHBOURS + 1, len(unit_vectors))
    blocks = np.array_split(unit_vectors, math.ceil(len(unit_vectors) / _BATCH))
    return np.concatenate(
        [np.argpartition(block @ unit_vectors.T, -k)[:, -k:].copy() for block in blocks]
    )


def partition_graph(
    unit_vectors: np.ndarray,
    graph: np.ndarray,
    num_partitions: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Assign each node a partition using size-constrained label propagation, initialised with balanced k-means."""
    centroids = unit_vectors[
        rng.choice(len(unit_vectors), num_partitions, replace=False)
    ]
    for _ in range(8):
        labels = _assign_partitions(unit_vectors @ centroids.T)
        centroids = np.eye(num_partitions, dtype=np.float32)[labels].T @ unit_vectors
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True) + 1e-12
    for _ in range(8):
        votes = _count_neighbour_votes(graph, labels, num_partitions)
        np.add.at(votes, (graph, labels[:, None]), 1)
        new_labels = _assign_partitions(votes + unit_vectors @ centroids.T)
        if (new_labels[graph] == new_labels[:, None]).sum() <= (
            labels[graph] == labels[:, None]
        ).sum():
            break
        labels = new_labels
    return labels


def _count_neighbour_votes(
    graph: np.ndarray, labels: np.ndarray, num_partitions: int
) -> np.ndarray:
    votes = np.zeros((len(graph), num_partitions), np.float32)
    np.add.at(votes, (np.arange(len(graph))[:, None], labels[graph]), 1)
    return votes


def _assign_partitions(affinity: np.ndarray) -> np.ndarray:
    """Greedily assign each node to its best partition with spare capacity, accepting the highest-affinity nodes first."""
    capacity = np.full(
        affinity.shape[1],
        math.ceil(len(affinity) / affinity.shape[1] * (1 + MAX_IMBALANCE)),
    )
    labels = np.full(len(affinity), -1)
    while len(unassigned := np.flatnonzero(labels < 0)):
        best_partitions = np.where(capacity > 0, affinity[unassigned], -np.inf).argmax(
            axis=1
        )
        for partition in np.unique(best_partitions):
            candidates = unassigned[best_partitions == partition]
            accepted = candidates[
                np.argsort(-affinity[candidates, partition], kind="stable")[
                    : capacity[partition]
                ]
            ]
            labels[accepted], capacity[partition] = partition, capacity[
                partition
            ] - len(accepted)
    return labels


def _fit_classifier(
    unit_vectors: np.ndarray, targets: np.ndarray, rng: np.random.Generator
) -> Router:
    """Minimise cross-entropy against soft targets using the Adam optimiser."""
    shapes = ((unit_vectors.shape[1] + 1, _HIDDEN), (_HIDDEN + 1, targets.shape[1]))
    router = Router(
        *(
            rng.normal(0, scale, shape).astype(np.float32)
            for scale, shape in zip((0.5, 0.05), shapes)
        )
    )
    first_moments = [0.0, 0.0]
    second_moments = [0.0, 0.0]
    for step in range(_STEPS):
        batch = rng.integers(len(unit_vectors), size=_BATCH)
        hidden, logits = router.activations(unit_vectors[batch])
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        grad_logits = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets[batch]
        )
        grad_hidden = grad_logits @ router.output[:-1].T * (hidden > 0)
        layers = (router.hidden, unit_vectors[batch], grad_hidden), (
            router.output,
            hidden,
            grad_logits,
        )
        for layer, (weights, inputs, grad_output) in enumerate(layers):
            grad = np.vstack([inputs.T @ grad_output, grad_output.sum(axis=0)])
            first_moments[layer], second_moments[layer] = (
                0.9 * first_moments[layer] + 0.1 * grad,
                0.99 * second_moments[layer] + 0.01 * grad**2,
            )
            weights -= (
                _RATE
                * (1 - step / _STEPS)
                * first_moments[layer]
                / (np.sqrt(second_moments[layer]) + 1e-8)
            )
    return router
