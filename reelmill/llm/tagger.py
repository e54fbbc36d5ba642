"""A character-level BiLSTM-CRF implemented in NumPy.

The architecture follows Huang, Xu and Yu, "Bidirectional LSTM-CRF models for sequence tagging"
(2015). Arrays are time-major with the batch axis last, so each time step is a few vectorised
operations over hundreds of windows. Both directions are computed in the same step.
"""

from collections.abc import Iterable, Iterator

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    vocab_size: int,
    num_tags: int,
    embed_dim: int,
    hidden_size: int,
    rng: np.random.Generator,
) -> Weights:
    """Initialise random weights for embeddings of size `embed_dim` and `hidden_size` hidden units per direction."""
    input_size = hidden_size + embed_dim + 1
    weights = {
        "embedding": rng.normal(0, 1, (embed_dim, vocab_size)),
        # Per direction, maps [hidden state, embedding, bias] to the input, forget and output gates and the cell candidate.
        "gates": rng.normal(
            0, 0.7 / np.sqrt(input_size), (2, 4 * hidden_size, input_size)
        ),
        "emission": rng.normal(0, 1 / np.sqrt(hidden_size), (2, num_tags, hidden_size)),
        "bias": np.zeros((num_tags, 1)),
        "transitions": 4 * (np.eye(num_tags) - 1),
    }
    weights["gates"][:, hidden_size : 2 * hidden_size, -1] = np.linspace(
        0, 1.5, hidden_size
    )
    return {name: values.astype(np.float32) for name, values in weights.items()}


def decode(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return the most probable tags for symbols of shape (position, window), using Viterbi decoding."""
    best_scores = _compute_emissions(weights, windows, _run_bilstm(weights, windows))
    transitions = weights["transitions"]
    untagged_scores = (
        best_scores[:, 0].sum(axis=0, dtype=float)
        + (len(best_scores) - 1) * transitions[0, 0]
    )
    for position in range(1, len(best_scores)):
        best_scores[position] += (
            best_scores[position - 1][:, None] + transitions[:, :, None]
        ).max(axis=0)

    # Skip backtracking for windows where no path outscores the all-zero tag sequence.
    tags = np.zeros(windows.shape, np.int8)
    tagged_indices = np.flatnonzero(
        best_scores[-1].max(axis=0) > untagged_scores + 0.05
    )
    scores = best_scores[:, :, tagged_indices]
    transition_scores = 0
    for position in reversed(range(len(best_scores) if len(tagged_indices) else 0)):
        tags[position, tagged_indices] = best_tags = (
            scores[position] + transition_scores
        ).argmax(axis=0)
        transition_scores = transitions[:, best_tags]
    return tags


def fit(
    weights: Weights,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    steps: int,
    rate: float,
) -> Weights:
    """Train on `steps` batches of (windows, tags) using Adam with gradient clipping and learning rate decay."""
    weights = {name: values.copy() for name, values in weights.items()}
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step, (windows, tags) in zip(range(1, steps + 1), batches):
        _, grads = loss_and_gradients(weights, windows, tags)
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads.values()))
        step_size = (
            rate
            * min(1, 2 * (1 - step / (steps + 1)))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for name, grad in grads.items():
            grad = grad / max(grad_norm, 1)
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * grad
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * grad**2
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights


def loss_and_gradients(
    weights: Weights, windows: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Return the negative log-likelihood of the tags, averaged over windows, and its gradients."""
    steps = list(_run_bilstm(weights, windows))
    loss, d_emission, d_transition = _crf_loss(
        _compute_emissions(weights, windows, steps), weights["transitions"], tags
    )
    grads = {name: np.zeros_like(values) for name, values in weights.items()}
    grads["transitions"], grads["bias"] = (
        d_transition,
        d_emission.sum(axis=(0, 2))[:, None],
    )

    hidden_size = weights["emission"].shape[2]
    d_emission = np.stack([d_emission, d_emission[::-1]], axis=1).astype(
        weights["gates"].dtype
    )
    d_hidden, d_cell, d_embedded = 0, 0, []
    for (inputs, gates, prev_cell, cell_tanh, hidden), d_output in zip(
        reversed(steps), d_emission[::-1]
    ):
        input_gate, forget_gate, output_gate, candidate = gates
        grads["emission"] += d_output @ hidden.mT
        d_hidden = d_hidden + weights["emission"].mT @ d_output
        d_cell = d_cell + d_hidden * output_gate * (1 - cell_tanh**2)
        d_gates = [
            2 * d_cell * candidate * input_gate * (1 - input_gate),
            2 * d_cell * prev_cell * forget_gate * (1 - forget_gate),
            2 * d_hidden * cell_tanh * output_gate * (1 - output_gate),
            d_cell * input_gate * (1 - candidate**2),
        ]
        d_gates = np.concatenate(d_gates, axis=1)
        grads["gates"] += d_gates @ inputs.mT
        d_inputs = weights["gates"].mT @ d_gates
        d_hidden = d_inputs[:, :hidden_size]
        d_cell = d_cell * forget_gate
        d_embedded.append(d_inputs[:, hidden_size:-1])

    d_embedded = np.array(d_embedded)
    for row, values in zip(
        grads["embedding"], (d_embedded[::-1, 0] + d_embedded[:, 1]).swapaxes(0, 1)
    ):
        row += np.bincount(windows.ravel(), values.ravel(), len(row))
    return loss, grads


def _run_bilstm(
    weights: Weights, windows: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Run both LSTM directions, yielding (inputs, gates, previous cell state, tanh of cell state, hidden state) per step."""
    (embed_dim, _), hidden_size, batch_size = (
        weights["embedding"].shape,
        weights["emission"].shape[2],
        windows.shape[1],
    )
    hidden = cell = np.zeros((2, hidden_size, batch_size), weights["gates"].dtype)
    for symbols in np.stack([windows, windows[::-1]], axis=1):
        inputs = np.empty((2, hidden_size + embed_dim + 1, batch_size), hidden.dtype)
        inputs[:, :hidden_size], inputs[:, -1] = hidden, 1
        inputs[:, hidden_size:-1] = (
            weights["embedding"].take(symbols, axis=1).swapaxes(0, 1)
        )
        gates = (
            np.tanh(weights["gates"] @ inputs)
            .reshape(2, 4, hidden_size, batch_size)
            .swapaxes(0, 1)
        )
        # Compute the sigmoid gates as a scaled and shifted tanh, which is faster.
        gates[:3] *= 0.5
        gates[:3] += 0.5
        prev_cell = cell
        cell = gates[1] * cell + gates[0] * gates[3]
        cell_tanh = np.tanh(cell)
        hidden = gates[2] * cell_tanh
        yield inputs, gates, prev_cell, cell_tanh, hidden


def _compute_emissions(
    weights: Weights, windows: np.ndarray, steps: Iterable[tuple[np.ndarray, ...]]
) -> np.ndarray:
    scores = np.tile(weights["bias"], (len(windows), 1, windows.shape[1]))
    for position, (*_, hidden) in enumerate(steps):
        forward, backward = weights["emission"] @ hidden
        scores[position] += forward
        scores[-1 - position] += backward
    return scores


def _crf_loss(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the CRF loss and its emission and transition gradients, using the scaled forward-backward algorithm."""
    batch_size = tags.shape[1]
    emissions = (emissions - emissions.max(axis=1, keepdims=True)).astype(float)
    exp_emissions = np.exp(emissions)
    exp_transitions = np.exp(transitions.astype(float))
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    scales = np.ones((len(exp_emissions), 1, batch_size))
    for position in range(len(exp_emissions)):
        if position:
            forward[position] *= exp_transitions.T @ forward[position - 1]
        scales[position] = forward[position].sum(axis=0)
        forward[position] /= scales[position]
    exp_emissions /= scales
    for position in reversed(range(1, len(exp_emissions))):
        backward[position - 1] = exp_transitions @ (
            exp_emissions[position] * backward[position]
        )

    one_hot_tags = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        float
    )
    observed_counts = (one_hot_tags[:-1] @ one_hot_tags[1:].mT).sum(axis=0)
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_emissions * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (one_hot_tags * emissions).sum()
        - (observed_counts * transitions).sum()
    )
    return (
        loss / batch_size,
        (forward * backward - one_hot_tags) / batch_size,
        (expected_counts - observed_counts) / batch_size,
    )
