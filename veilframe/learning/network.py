"""The arithmetic of a dense classifier on one batch of examples, as run inside a task.

``layers`` gives the widths from input to output: two numbers for a linear model, three for a network with one
hidden layer of rectified units. ``weights`` is flat; each layer has its matrix, output after output, and then its
biases. A single output is the log-odds of class 1 against class 0.

Inputs have a row per example. Scores have a column per example, which lets NumPy reduce over the few classes for
all examples at once. Everything is computed in the precision of the inputs. For a gradient, the weights, inputs and
labels may have a leading axis, with one entry for each of several models.
"""

import itertools
from collections.abc import Sequence

import numpy as np

Layer = tuple[np.ndarray, np.ndarray]


def layer_widths(inputs: int, hidden: int, outputs: int) -> list[int]:
    """The ``layers`` of a model; ``hidden`` is 0 for a linear one."""
    return [inputs, hidden, outputs] if hidden else [inputs, outputs]


def _unpack_layers(weights: np.ndarray, layers: Sequence[int]) -> list[Layer]:
    """Each layer's matrix and column of biases, as views of ``weights``."""
    parts, start = [], 0
    for inputs, outputs in itertools.pairwise(layers):
        end = start + inputs * outputs
        matrix = weights[..., start:end].reshape(*weights.shape[:-1], outputs, inputs)
        parts.append((matrix, weights[..., end : end + outputs, None]))
        start = end + outputs
    return parts


def initial_weights(layers: Sequence[int], rng: np.random.Generator) -> np.ndarray:
    """Zeros, except for hidden layers' matrices, which are drawn so as to keep the scale of their input."""
    weights = np.zeros(
        sum((inputs + 1) * outputs for inputs, outputs in itertools.pairwise(layers))
    )
    for matrix, _ in _unpack_layers(weights, layers)[:-1]:
        matrix[:] = rng.normal(scale=np.sqrt(2 / matrix.shape[1]), size=matrix.shape)
    return weights


def standardize(
    features: np.ndarray, centre: Sequence[float], gain: Sequence[float]
) -> np.ndarray:
    """(feature - centre) · gain, with one centre and gain per channel. Pixels come out in single precision."""
    scaling = np.array([centre, gain], dtype=np.result_type(features, np.float32))
    centres, gains = scaling.repeat(features.shape[1] // len(centre), axis=1)
    inputs = features.astype(scaling.dtype)
    inputs -= centres
    inputs *= gains
    return inputs


def _forward(
    parts: list[Layer], inputs: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    activations = [inputs.mT]
    for matrix, bias in parts[:-1]:
        activations.append(np.maximum(matrix @ activations[-1] + bias, 0))
    output = parts[-1][0] @ activations[-1] + parts[-1][1]
    return activations, (
        np.concatenate([np.zeros_like(output), output], -2)
        if output.shape[-2] == 1
        else output
    )


def class_scores(
    weights: np.ndarray, layers: Sequence[int], inputs: np.ndarray
) -> np.ndarray:
    """One score per class and example."""
    return _forward(
        _unpack_layers(weights.astype(inputs.dtype, copy=False), layers), inputs
    )[1]


def softmax(scores: np.ndarray) -> np.ndarray:
    """The class probabilities."""
    powers = np.exp(scores - scores.max(axis=-2, keepdims=True))
    return powers / powers.sum(axis=-2, keepdims=True)


def cross_entropy(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Each example's loss."""
    shifted = scores - scores.max(axis=0)
    return np.log(np.exp(shifted).sum(axis=0)) - shifted[labels, np.arange(len(labels))]


def _squared_norms(columns: np.ndarray) -> np.ndarray:
    return np.einsum("...ij,...ij->...j", columns, columns)[..., None, :]


def gradient_sum(
    weights: np.ndarray,
    layers: Sequence[int],
    inputs: np.ndarray,
    labels: np.ndarray,
    clip_norm: float | None = None,
) -> tuple[np.ndarray, int]:
    """The sum of the examples' cross-entropy gradients, each clipped to ``clip_norm``, and how many were clipped.

    An example's gradient in a layer is the outer product of its error and its input, so its length follows from
    theirs and no per-example gradient is ever built.
    """
    parts = _unpack_layers(weights.astype(inputs.dtype, copy=False), layers)
    activations, scores = _forward(parts, inputs)
    error = softmax(scores) - (
        labels[..., None, :] == np.arange(scores.shape[-2], dtype=labels.dtype)[:, None]
    )
    errors = [error[..., -layers[-1] :, :]]
    for (matrix, _), activation in zip(parts[:0:-1], activations[:0:-1]):
        errors.insert(0, (matrix.mT @ errors[0]) * (activation > 0))

    clipped = 0
    if clip_norm is not None:
        squares = sum(
            _squared_norms(e) * (_squared_norms(a) + 1)
            for e, a in zip(errors, activations)
        )
        shrink = clip_norm / np.maximum(np.sqrt(squares), clip_norm)
        errors, clipped = [e * shrink for e in errors], int((shrink < 1).sum())
    pieces = [
        piece
        for e, a in zip(errors, activations)
        for piece in (e @ a.mT, e.sum(axis=-1))
    ]
    return (
        np.concatenate(
            [piece.reshape(*weights.shape[:-1], -1) for piece in pieces], axis=-1
        ),
        clipped,
    )
