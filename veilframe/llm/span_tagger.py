"""A character-level bidirectional LSTM with CRF transitions (Lample et al. 2016), in NumPy.

Arrays have shape (time, features, batch), so each time step takes a few vectorized operations over a whole batch of
windows. Both directions are computed in the same step, stacked along a leading axis of size two.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from veilframe.llm.arrays import segment_ids, ranges, run_offsets
from veilframe.llm.texts import code_points, translate

WINDOW, OVERLAP = 512, 64
_WINDOWS_PER_BATCH = 640
_EMBEDDING, _HIDDEN = 8, 8
_OTHER_LETTER = 128
_OTHER_SIGN = 129
_PADDING = ord(" ")
_OUTSIDE = 0


class Span(NamedTuple):
    """A labeled character range from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


Example = tuple[str, Sequence[Span]]


def _encode_char(character: str) -> int:
    """Map a character to its id. ASCII uses its lowercase code; digits share one id, as does all whitespace."""
    if character.isspace():
        return _PADDING
    if character.isascii():
        return ord("0" if character.isdigit() else character.lower())
    return _OTHER_LETTER if character.isalpha() else _OTHER_SIGN


def resolve_overlaps(scored: Iterable[tuple[Span, float]]) -> list[Span]:
    """Select the non-overlapping candidate spans with the highest total score (weighted interval scheduling)."""
    candidates = sorted(scored, key=lambda entry: (entry[0].end, entry))
    ends = [span.end for span, _ in candidates]
    best_totals, selected = [0.0], []
    for span, score in candidates:
        best_totals.append(
            max(best_totals[-1], best_totals[bisect_right(ends, span.start)] + score)
        )
    position = len(candidates)
    while position:
        if best_totals[position] > best_totals[position - 1]:
            selected.append(candidates[position - 1][0])
            position = bisect_right(ends, selected[-1].start)
        else:
            position -= 1
    return selected[::-1]


class SpanTagger:
    """Tags each character as outside (0) or with a span kind (1 and up). A span is a run of identical tags."""

    def __init__(self, kinds: Sequence[str], seed: int = 0):
        self.kinds = tuple(kinds)
        num_tags = len(kinds) + 1
        rng = np.random.default_rng(seed)
        weights = {
            "embedding": rng.normal(0, 0.5, (_EMBEDDING, _OTHER_SIGN + 1)),
            # Per direction, maps [embedding, hidden state, 1] to the input, forget and output gates and cell candidate.
            "gates": rng.normal(0, 0.25, (2, 4 * _HIDDEN, _EMBEDDING + _HIDDEN + 1)),
            "emission": rng.normal(0, 0.1, (num_tags, 2 * _HIDDEN)),
            "bias": 2 * np.eye(num_tags, 1),
            "transition": 2 * np.eye(num_tags) - 2,
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def _encode(self, char_ids: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Return both directions' hidden states per character. ``tape`` records activations for the backward pass."""
        steps, batch_size = char_ids.shape
        embedding = np.ascontiguousarray(self.weights["embedding"].T)
        weights = self.weights["gates"]
        inputs = np.zeros((2, _EMBEDDING + _HIDDEN + 1, batch_size), weights.dtype)
        inputs[:, -1] = 1
        cell = np.zeros_like(inputs[:, :_HIDDEN])
        states = np.empty((steps, 2, _HIDDEN, batch_size), weights.dtype)
        for step, step_ids in enumerate(
            np.ascontiguousarray(np.stack([char_ids, char_ids[::-1]], axis=1))
        ):
            inputs[:, :_EMBEDDING] = embedding.take(step_ids, axis=0).swapaxes(1, 2)
            gates = weights @ inputs
            np.tanh(gates, out=gates)
            # The sigmoid is a scaled tanh, so one call covers all three gates and the candidate.
            gates[:, : 3 * _HIDDEN] += 1
            gates[:, : 3 * _HIDDEN] *= 0.5
            i_gate, f_gate, o_gate, candidate = gates.reshape(
                2, 4, _HIDDEN, batch_size
            ).swapaxes(0, 1)
            c_prev, cell = cell, f_gate * cell
            cell += i_gate * candidate
            c_tanh = np.tanh(cell)
            if tape is not None:
                tape.append(
                    (inputs.copy(), i_gate, f_gate, o_gate, candidate, c_prev, c_tanh)
                )
            states[step, 0], states[-1 - step, 1] = np.multiply(
                o_gate, c_tanh, out=inputs[:, _EMBEDDING:-1]
            )
        return states.reshape(steps, 2 * _HIDDEN, batch_size)

    def _crf_gradients(
        self, emissions: np.ndarray, tags: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the negative log-likelihood of ``tags`` and its gradients for the emissions and transitions."""
        transitions = self.weights["transition"]
        potentials = np.exp(emissions.astype(np.float64))
        exp_transitions = np.exp(transitions.astype(np.float64))
        forward = potentials.copy()
        backward = np.ones_like(potentials)
        scales = np.empty(tags.shape)
        for step in range(len(tags)):
            if step:
                forward[step] *= exp_transitions.T @ forward[step - 1]
            scales[step] = forward[step].sum(axis=0)
            forward[step] /= scales[step]
        weighted_backward = potentials / scales[:, None]
        for step in range(len(tags) - 1, 0, -1):
            weighted_backward[step] *= backward[step]
            backward[step - 1] = exp_transitions @ weighted_backward[step]
        one_hot = np.eye(len(exp_transitions))[tags].swapaxes(1, 2)
        observed_counts = (one_hot[:-1] @ one_hot[1:].swapaxes(1, 2)).sum(axis=0)
        expected_counts = exp_transitions * (
            forward[:-1] @ weighted_backward[1:].swapaxes(1, 2)
        ).sum(axis=0)
        loss = (
            np.log(scales).sum()
            - (one_hot * emissions).sum()
            - (observed_counts * transitions).sum()
        )
        return (
            loss,
            (forward * backward - one_hot).astype(emissions.dtype),
            expected_counts - observed_counts,
        )

    def gradients(
        self, char_ids: np.ndarray, tags: np.ndarray
    ) -> tuple[float, dict[str, np.ndarray]]:
        """Return the loss and its gradient for every weight, given inputs of shape (time, batch)."""
        tape, weights = [], self.weights
        states = self._encode(char_ids, tape)
        loss, d_emissions, d_transition = self._crf_gradients(
            weights["emission"] @ states + weights["bias"], tags
        )
        d_states = weights["emission"].T @ d_emissions
        d_states = np.stack([d_states[:, :_HIDDEN], d_states[::-1, _HIDDEN:]], axis=1)
        d_gates = np.zeros_like(weights["gates"])
        d_embedded = []
        d_hidden = 0
        d_cell = 0
        for d_state, (inputs, i_gate, f_gate, o_gate, candidate, c_prev, c_tanh) in zip(
            d_states[::-1], tape[::-1]
        ):
            d_hidden = d_hidden + d_state
            d_cell = d_cell + d_hidden * o_gate * (1 - c_tanh**2)
            sigmoid_gates = (
                (i_gate, d_cell * candidate),
                (f_gate, d_cell * c_prev),
                (o_gate, d_hidden * c_tanh),
            )
            gate_grads = [
                2 * gate * (1 - gate) * d_gate for gate, d_gate in sigmoid_gates
            ]
            d_preactivations = np.concatenate(
                [*gate_grads, d_cell * i_gate * (1 - candidate**2)], axis=1
            )
            d_gates += d_preactivations @ inputs.swapaxes(1, 2)
            d_inputs = weights["gates"].swapaxes(1, 2) @ d_preactivations
            d_embedded.append(d_inputs[:, :_EMBEDDING])
            d_hidden = d_inputs[:, _EMBEDDING:-1]
            d_cell = d_cell * f_gate
        d_embedded = np.array(d_embedded)
        d_features = (d_embedded[::-1, 0] + d_embedded[:, 1]).swapaxes(0, 1)
        return loss, {
            "embedding": np.array(
                [
                    np.bincount(char_ids.ravel(), row.ravel(), _OTHER_SIGN + 1)
                    for row in d_features
                ]
            ),
            "gates": d_gates,
            "emission": (d_emissions @ states.swapaxes(1, 2)).sum(axis=0),
            "bias": d_emissions.sum(axis=(0, 2))[:, None],
            "transition": d_transition,
        }

    def as_arrays(self, examples: Sequence[Example]) -> tuple[np.ndarray, np.ndarray]:
        """Convert examples to character ids and tags of shape (time, batch). Spans are clipped to their text."""
        steps = max(len(text) for text, _ in examples) or 1
        points, _ = code_points(pa.array([text.ljust(steps) for text, _ in examples]))
        tags = np.full((steps, len(examples)), _OUTSIDE)
        for column, (text, spans) in enumerate(examples):
            for kind, start, end in spans:
                tags[slice(*np.clip([start, end], 0, len(text))), column] = (
                    self.kinds.index(kind) + 1
                )
        return translate(points, _encode_char, np.uint8).reshape(-1, steps).T, tags

    def fit(
        self, batches: Sequence[Sequence[Example]], step_size: float = 0.04
    ) -> None:
        """Run one Adam step per batch, with gradient clipping and a learning rate that decays to zero."""
        moments = {
            name: np.zeros((2, *values.shape)) for name, values in self.weights.items()
        }
        for step, batch in enumerate(batches, 1):
            _, gradients = self.gradients(*self.as_arrays(batch))
            scale = max(
                len(batch),
                np.sqrt(sum((values**2).sum() for values in gradients.values())) / 5,
            )
            lr = (
                step_size
                * min(1, 2 * (1 - (step - 1) / len(batches)))
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for name, (first_moment, second_moment) in moments.items():
                first_moment += 0.1 * (gradients[name] / scale - first_moment)
                second_moment += 0.01 * ((gradients[name] / scale) ** 2 - second_moment)
                self.weights[name] -= (
                    lr * first_moment / (np.sqrt(second_moment) + 1e-8)
                )

    def _decode(self, char_ids: np.ndarray) -> Iterator[tuple[int, Span, float]]:
        """Viterbi-decode a batch of windows, yielding (window index, span, score relative to the outside tag)."""
        emission = self.weights["emission"]
        bias = self.weights["bias"]
        emission_scores = (emission - emission[_OUTSIDE]) @ self._encode(char_ids)
        emission_scores += bias - bias[_OUTSIDE]
        transitions = (
            self.weights["transition"] - self.weights["transition"][_OUTSIDE, _OUTSIDE]
        )
        trellis = emission_scores.copy()
        for step in range(1, len(trellis)):
            trellis[step] += (trellis[step - 1, :, None] + transitions[:, :, None]).max(
                axis=0
            )
        # The all-outside path scores exactly 0, so only windows with a positive score need backtracking.
        positive_windows = np.flatnonzero(trellis[-1].max(axis=0) > 0)
        trellis, tags = trellis[:, :, positive_windows], np.empty(
            (len(trellis), len(positive_windows)), np.intp
        )
        tags[-1] = trellis[-1].argmax(axis=0)
        for step in range(len(trellis) - 2, -1, -1):
            tags[step] = (
                trellis[step] + transitions.take(tags[step + 1], axis=1)
            ).argmax(axis=0)
        for window, path in zip(positive_windows, tags.T):
            for start, end in pairwise(run_offsets(path).tolist()):
                if (tag := path[start]) != _OUTSIDE:
                    score = (
                        emission_scores[start:end, tag, window].sum()
                        + (end - start - 1) * transitions[tag, tag]
                    )
                    yield window, Span(self.kinds[tag - 1], start, end), float(score)

    def tag(self, texts: pa.Array) -> dict[int, list[Span]]:
        """Return the predicted spans keyed by row index, omitting texts that have none.

        Each text is split into overlapping windows, so any span of up to ``OVERLAP`` characters fits within one window.
        All windows are decoded, then overlapping candidate spans are resolved across the whole text.
        """
        points, offsets = code_points(texts)
        lengths = np.diff(offsets)
        stride = WINDOW - OVERLAP
        window_counts = np.maximum(-((OVERLAP - lengths) // stride), lengths > 0)
        rows = segment_ids(window_counts)
        window_offsets = stride * ranges(0, window_counts)
        char_ids = sliding_window_view(
            np.pad(translate(points, _encode_char, np.uint8), (0, WINDOW)), WINDOW
        )
        candidates = defaultdict(list)
        for batch in np.array_split(
            np.arange(len(rows)), len(rows) // _WINDOWS_PER_BATCH + 1
        ):
            row, offset = rows[batch], window_offsets[batch]
            windows = char_ids[offsets[row] + offset]
            windows[np.arange(WINDOW) >= (lengths[row] - offset)[:, None]] = _PADDING
            for window, (kind, start, end), score in self._decode(windows.T):
                start = int(offset[window] + start)
                end = int(min(offset[window] + end, lengths[row[window]]))
                if start < end:
                    candidates[int(row[window])].append((Span(kind, start, end), score))
        return {row: resolve_overlaps(scored) for row, scored in candidates.items()}
