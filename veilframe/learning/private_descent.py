"""DP-SGD: gradient descent with per-example clipping and noise (Abadi et al. 2016).

Each step samples examples independently using a keyed hash of their IDs, sums the clipped gradients, and adds noise
once to the total. Each run draws its own samples and noise, and uses its configured step size.
All runs train together on one copy of the examples; see :mod:`veilframe.learning.data_parallel`.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from veilframe.functions.literals import to_ddl
from veilframe.functions.noise import make_rng, resolve_seed
from veilframe.learning import data_parallel
from veilframe.learning.blocks import MODEL_SCHEMA, draw_sql, derive_salt
from veilframe.learning.network import initial_weights, layer_widths
from veilframe.validation import require_positive


@dataclass(frozen=True)
class DPSGDConfig:
    """Settings shared by all runs. ``hidden=0`` gives a linear model, which with one output is logistic regression.

    Each step samples examples independently with probability ``sample_rate``. Training is not private without a
    ``clip_norm``.
    """

    outputs: int
    hidden: int = 0
    sample_rate: float = 1.0
    clip_norm: float | None = 1.0
    momentum: float = 0.9

    def __post_init__(self) -> None:
        if not 0 < self.sample_rate <= 1:
            raise ValueError(
                f"the sample rate must lie in (0, 1], got {self.sample_rate}"
            )
        require_positive(clip_norm=self.clip_norm)

    @property
    def steps_per_epoch(self) -> int:
        """The number of steps needed to sample each example once in expectation."""
        return math.ceil(1 / self.sample_rate)


class PrivateRun(data_parallel.Run):
    """DP-SGD training state for one row of settings, as described in :func:`train_dp_sgd`."""

    takes = draw_sql("{}") + " <= {}"

    def __init__(self, settings: dict, descent: DPSGDConfig, seed: str) -> None:
        if settings["noise_multiplier"] and descent.clip_norm is None:
            raise ValueError("noise protects nothing unless gradients are clipped")
        self.clip_norm = descent.clip_norm
        self.sample_rate = settings.get("sample_rate", descent.sample_rate)
        self._secret = make_rng(seed, descent, sorted(settings.items())).bytes(32).hex()
        layers = layer_widths(settings["width"], descent.hidden, descent.outputs)
        weights = initial_weights(layers, make_rng(settings["dataset"]))
        epochs = range(1, settings["epochs"] + 1)
        steps_per_epoch = settings.get("steps_per_epoch", descent.steps_per_epoch)
        super().__init__(
            settings, layers, weights, epochs, steps_per_epoch, descent.momentum
        )

    def _chance(self, steps: int) -> float:
        """Return the probability that an example is sampled at least once in ``steps`` steps."""
        return (
            self.sample_rate
            if steps == 1
            else -math.expm1(steps * math.log1p(-self.sample_rate))
        )

    def draw(self, step: int, steps: int = 1) -> tuple[int, int]:
        """Return the secret salt and the inclusive upper bound on the signed 64-bit hash that define a sample.

        The sample contains the examples selected in any of the ``steps`` consecutive steps starting at ``step``.
        """
        return (
            derive_salt(self._secret, step, "sample"),
            math.floor(self._chance(steps) * 2**64) - 2**63 - 1,
        )

    def deal(self, span: range, num_examples: int) -> list[np.ndarray]:
        """Return the batch for each step in ``span``, as indices into the ``num_examples`` examples sampled for it.

        The gaps between an example's selections are geometrically distributed, with the first selection conditioned on
        falling within the span. This is equivalent to sampling every example independently at every step.
        """
        rng = make_rng(self._secret, span[0], "deal")
        indices = np.arange(num_examples)
        selections = [np.empty(0, int)]
        first_gaps = np.log1p(
            -self._chance(len(span)) * rng.random(num_examples)
        ) / math.log1p(-self.sample_rate)
        step_offsets = np.minimum(first_gaps.astype(int), len(span) - 1)
        while len(indices):
            selections.append(step_offsets * num_examples + indices)
            step_offsets = step_offsets + rng.geometric(
                self.sample_rate, len(step_offsets)
            )
            indices = indices[step_offsets < len(span)]
            step_offsets = step_offsets[step_offsets < len(span)]
        step_offsets, indices = np.divmod(
            np.sort(np.concatenate(selections)), num_examples
        )
        return np.split(indices, np.searchsorted(step_offsets, np.arange(1, len(span))))

    def slope(self, step: int, gradient: np.ndarray) -> np.ndarray:
        """Add noise to the gradient sum and divide by the expected batch size, since the actual size is not public."""
        noise_std = self.settings["noise_multiplier"] * (self.clip_norm or 0)
        noise = make_rng(self._secret, step, "noise").normal(
            scale=noise_std, size=len(gradient)
        )
        return (gradient + noise) / (self.sample_rate * self.settings["examples"])


def train_dp_sgd(
    examples: DataFrame,
    runs: DataFrame,
    keys: Sequence[str],
    descent: DPSGDConfig,
    seed: str | None = None,
    *,
    together: bool = True,
) -> DataFrame:
    """Train one model per row of ``runs`` on its dataset's ``examples`` and return a snapshot for every ``epoch``.

    Each row holds the run's ``keys``, including ``dataset``; the dataset's number of ``examples``, feature ``width``,
    ``centre`` and ``gain``; and the run's ``epochs``, ``step_size`` and ``noise_multiplier``. It may also override
    ``sample_rate`` and ``steps_per_epoch``. Sampling is keyed by step and example, so a retried task gets the same
    batch. Each snapshot includes the run's cumulative training time in ``seconds``.
    """
    seed, schema = (
        resolve_seed(seed),
        f"{to_ddl(runs, keys)}, epoch int, seconds double, {MODEL_SCHEMA}",
    )
    private_runs = (
        PrivateRun(row.asDict(), descent, seed)
        for row in runs.filter("examples > 0").toLocalIterator()
    )
    examples = examples.select("dataset", "example_id", "features", "label")
    return data_parallel.train(
        examples, ["dataset"], private_runs, schema, together=together
    )
