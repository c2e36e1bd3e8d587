"""A bidirectional gated recurrent network with attention pooling, and its optimiser, in NumPy."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """The logistic function, in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def initial_weights(inputs: int, hidden: int, chance: np.random.Generator) -> Weights:
    """Per direction the reset, update and proposal weights; then those of attention and output."""
    weights = {
        "input": chance.normal(0, inputs**-0.5, (2, 3 * hidden, inputs)),
        "state": chance.normal(0, 0.5 * hidden**-0.5, (2, 3 * hidden, hidden)),
        "bias": np.zeros((2, 3 * hidden, 1)),
        "heads": chance.normal(0, hidden**-0.5, (2, 2 * hidden)),
        "offset": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def run_network(
    weights: Weights, inputs: np.ndarray, present: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """One logit per sequence, and the function that takes their gradient back.

    ``inputs`` is step x sequence x feature. ``present`` is step x sequence and false for padding,
    which changes no state and gets no attention. The function returns the gradients of the weights
    and of the inputs. Both directions advance together along a leading axis.
    """
    steps, sequences = present.shape
    hidden = weights["state"].shape[2]
    both = np.stack([inputs, inputs[::-1]], axis=1)
    moving = np.stack([present, present[::-1]], axis=1)[:, :, None].astype(inputs.dtype)
    states = np.zeros((steps + 1, 2, hidden, sequences), inputs.dtype)
    trace = []
    for step in range(steps):
        fed = weights["input"] @ both[step].swapaxes(1, 2) + weights["bias"]
        recalled = weights["state"] @ states[step]
        gates = sigmoid(fed[:, :-hidden] + recalled[:, :-hidden])
        reset, update = gates[:, :hidden], gates[:, hidden:] * moving[step]
        proposal = np.tanh(fed[:, -hidden:] + reset * recalled[:, -hidden:])
        states[step + 1] = states[step] + update * (proposal - states[step])
        trace.append((reset, update, proposal, recalled[:, -hidden:]))
    joined = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    energy, value = (weights["heads"] @ joined).swapaxes(0, 1)
    energy = np.where(present, energy, -np.inf)
    attention = np.exp(energy - energy.max(axis=0))
    attention /= attention.sum(axis=0)
    # The output layer is linear, so pooling its values equals applying it to the pooled state.
    pooled = (attention * value).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_heads = np.stack([attention * (value - pooled), attention], axis=1) * d_logits
        d_joined = weights["heads"].T @ d_heads
        d_states = np.stack([d_joined[:, :hidden], d_joined[::-1, hidden:]], axis=1)
        d_fed, d_recalled = np.empty((2, steps, 2, 3 * hidden, sequences), inputs.dtype)
        d_state = 0
        for step, (reset, update, proposal, memory) in reversed(list(enumerate(trace))):
            d_state = d_state + d_states[step]
            d_proposal = d_state * update * (1 - proposal**2)
            d_update = d_state * (proposal - states[step]) * update * (1 - update)
            d_reset = d_proposal * memory * reset * (1 - reset)
            d_fed[step] = d_recalled[step] = np.concatenate(
                [d_reset, d_update, d_proposal], axis=1
            )
            d_recalled[step, :, -hidden:] *= reset
            d_state = (
                d_state * (1 - update)
                + weights["state"].swapaxes(1, 2) @ d_recalled[step]
            )
        d_both = d_fed.swapaxes(2, 3) @ weights["input"]
        gradients = {
            "input": (d_fed @ both).sum(axis=0),
            "state": (d_recalled @ states[:-1].swapaxes(2, 3)).sum(axis=0),
            "bias": d_fed.sum(axis=(0, 3))[:, :, None],
            "heads": (d_heads @ joined.swapaxes(1, 2)).sum(axis=0),
            "offset": d_logits.sum(keepdims=True),
        }
        return gradients, d_both[:, 0] + d_both[::-1, 1]

    return pooled + weights["offset"], backward


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015); it changes ``weights`` in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._moments = {
            name: np.zeros_like([values, values]) for name, values in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Weights, rate: float) -> None:
        """Move every weight against its smoothed and normalised gradient."""
        self._steps += 1
        rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            mean, square = self._moments[name]
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            self._weights[name] -= rate * mean / (np.sqrt(square) + 1e-6)
