"""Language identification by the lowest cross-entropy among character models, with calibrated rejection."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veilframe.arrow import append_columns, repeat_row, split_by_key, to_matrix
from veilframe.functions.literals import quoted
from veilframe.llm.corpus import in_sample, map_texts, select_texts, sanitize_text
from veilframe.llm.kneser_ney import SLICE_BYTES, CharacterModels, gram_slices
from veilframe.llm.texts import struct_column
from veilframe.runtime import checkpoint, spread

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
_PREDICTION_TYPE = (
    "struct<lang_pred: string, score: double, cross_entropy: double, rejected: boolean>"
)
_SCORING_BYTES = 8 * SLICE_BYTES
_FOLDS = 3


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class LanguageModel:
    """Character n-gram models and the calibration parameters that convert their cross-entropies to probabilities.

    ``sharpness`` is the inverse softmax temperature over the known languages. The probability that a text is in any of
    them is a logistic function (``intercept``, ``slope``) of its cross-entropy divided by the ``typical`` (median)
    cross-entropy of its predicted language.
    """

    languages: Sequence[str] = ()
    models: CharacterModels | None = None
    typical: Sequence[float] = ()
    sharpness: float = 1.0
    intercept: float = np.inf
    slope: float = 0.0

    def _predict(self, min_known_prob: float, texts: pa.Array) -> pa.Array:
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        predicted_langs = UNDETERMINED
        score = 0.0
        min_entropy = np.nan
        known_prob = 1.0
        if self.models:
            entropies, lengths = self.models.cross_entropies(texts)
            best_idx = entropies.argmin(axis=1)
            min_entropy = entropies.min(axis=1)
            known_prob = _sigmoid(
                self.intercept
                + self.slope * min_entropy / np.take(self.typical, best_idx)
            )
            predicted_langs = np.take(self.languages, best_idx)
            score = known_prob * _softmax(
                -self.sharpness * np.sqrt(lengths)[:, None] * entropies
            ).max(axis=1)
        return struct_column(
            lang_pred=pa.array(np.where(has_letter, predicted_langs, UNDETERMINED)),
            score=np.where(has_letter, score, 0),
            cross_entropy=pa.array(
                np.where(has_letter, min_entropy, np.nan), from_pandas=True
            ),
            rejected=~has_letter | (known_prob < min_known_prob),
        )

    def predict(self, text: Column | str, min_known_prob: float = 0.5) -> Column:
        """Return a struct of ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``; see :func:`identify_languages`."""
        return map_texts(
            sanitize_text(text),
            partial(self._predict, min_known_prob),
            _PREDICTION_TYPE,
            _SCORING_BYTES,
        )


def _count_grams(
    order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in (
        group for batch in batches for group in split_by_key(batch, ["lang", "fold"])
    ):
        for chunk in gram_slices(texts["text"], order):
            gram_strings = np.ascontiguousarray(chunk.grams).view(f"<U{order}").ravel()
            group_keys = repeat_row(
                texts.select(["lang", "fold"]), 0, len(gram_strings)
            )
            yield append_columns(group_keys, {"gram": gram_strings, "n": chunk.counts})


def _fit_logistic(values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit the intercept and slope by Newton's method, with a small ridge penalty to handle constant inputs."""
    design = np.column_stack([np.ones(len(values)), values])
    weights = np.zeros(2)
    for _ in range(50):
        fitted = _sigmoid(design @ weights)
        hessian = (design.T * fitted * (1 - fitted)) @ design + 1e-3 * np.eye(2)
        weights -= np.linalg.solve(
            hessian, design.T @ (fitted - targets) + 1e-3 * weights
        )
    return weights


def _score_held_out(
    texts: DataFrame, fold_models: Sequence[CharacterModels]
) -> pa.Table:
    """Return each text's ``lang``, ``length`` and cross-entropies under the models trained without its fold.

    Each text is also scored in reverse to simulate an unknown language with the same alphabet.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            group for batch in batches for group in split_by_key(batch, ["fold"])
        ):
            models = fold_models[rows["fold"][0].as_py()]
            entropies, lengths = models.cross_entropies(rows["text"])
            reversed_entropies, _ = models.cross_entropies(
                pc.utf8_reverse(rows["text"])
            )
            yield append_columns(
                rows.select(["lang"]),
                {
                    "length": lengths,
                    "forwards": entropies,
                    "backwards": reversed_entropies,
                },
            )

    schema = (
        "lang string, length double, forwards array<double>, backwards array<double>"
    )
    return texts.mapInArrow(score_batches, schema).toArrow()


def _calibrate(
    model: LanguageModel, scores: pa.Table, unknown_fraction: float
) -> LanguageModel:
    """Fit the calibration parameters on the output of :func:`_score_held_out`, using Platt's smoothed targets."""
    entropies = to_matrix(scores["forwards"])
    reversed_entropies = to_matrix(scores["backwards"])
    is_true_lang = np.asarray(scores["lang"])[:, None] == np.array(model.languages)
    smoothing = 1 / (scores.num_rows + 2)

    logits = -np.sqrt(np.asarray(scores["length"]))[:, None] * entropies

    def log_posterior(sharpness: float) -> float:
        """Return the log posterior under an exponential prior, allowing for label noise so no single text dominates."""
        return (
            np.log(
                (1 - smoothing) * _softmax(sharpness * logits)[is_true_lang] + smoothing
            ).sum()
            - sharpness
        )

    sharpness = max(np.geomspace(1e-3, 10, 81), key=log_posterior)

    medians = [
        np.median(column[mask]) if mask.any() else np.inf
        for column, mask in zip(entropies.T, is_true_lang.T)
    ]
    all_entropies = np.concatenate([entropies, reversed_entropies])
    ratios = all_entropies.min(axis=1) / np.take(medians, all_entropies.argmin(axis=1))
    intercept, slope = _fit_logistic(
        ratios[ratios > 0],
        np.repeat([1 - smoothing, smoothing], scores.num_rows)[ratios > 0],
    )
    intercept += np.log((1 - unknown_fraction) / unknown_fraction)
    return replace(
        model, typical=medians, sharpness=sharpness, intercept=intercept, slope=slope
    )


def _sample_by_language(
    labelled: DataFrame,
    lang_counts: Sequence[tuple[str, int]],
    texts_per_language: int,
    bytes_per_language: float,
) -> DataFrame:
    """Sample distinct texts per language, adding a row ``number`` and a ``fold`` (-1 for a language's only text)."""
    rates = F.create_map(
        *(
            F.lit(value)
            for lang, count in lang_counts
            for value in (lang, texts_per_language / count)
        )
    )
    sampled = labelled.where(in_sample(rates[F.col("lang")], "text")).withColumn(
        "text", sanitize_text("text")
    )
    window = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    numbered = (
        sampled.where(F.col("text").rlike(r"\p{L}"))
        .distinct()
        .withColumns(
            {
                "number": F.row_number().over(window),
                "bytes": F.sum(F.octet_length("text")).over(window),
            }
        )
        .where((F.col("bytes") <= bytes_per_language) | (F.col("number") <= _FOLDS))
        .withColumn(
            "fold",
            F.when(
                F.count("*").over(Window.partitionBy("lang")) > 1,
                F.col("number") % _FOLDS,
            ),
        )
    )
    return checkpoint(
        spread(numbered.fillna(-1, "fold"), "lang", "number").sortWithinPartitions(
            "fold", "lang"
        )
    )


def train_language_model(
    labelled: DataFrame,
    *,
    order: int = 4,
    texts_per_language: int = 2000,
    sample_bytes: int = 2**25,
    calibration_texts: int = 2000,
    unknown_fraction: float = 0.1,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a model for each language in ``lang_col`` on a sample of its distinct, untruncated texts.

    Each language contributes about ``texts_per_language`` texts, capped at an equal share of ``sample_bytes``. This
    bounds the size of the models, which store every sampled n-gram. Scores are calibrated by cross-validation on about
    ``calibration_texts`` sampled texts, assuming that ``unknown_fraction`` of the target corpus is in other languages.

    Rows with a null language or no letters are ignored, and texts are deduplicated. If no rows remain, the model is
    empty. A language with a single text cannot be validated, so texts predicted as that language are never rejected.
    """
    if order < 2 or not 0 < unknown_fraction < 1:
        raise ValueError(
            "the order must be at least 2, and the unknown share between 0 and 1"
        )
    labelled = labelled.select(
        F.col(quoted(lang_col)).cast("string"), quoted(text_col)
    ).toDF("lang", "text")
    lang_counts = (
        labelled.where("lang IS NOT NULL")
        .groupBy("lang")
        .count()
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} different values")
    if not lang_counts:
        return LanguageModel()
    sample = _sample_by_language(
        labelled, lang_counts, texts_per_language, sample_bytes / len(lang_counts)
    )

    out_of_fold_counts = F.array(
        *(F.sum(F.expr(f"if(fold = {fold}, 0, n)")) for fold in range(_FOLDS))
    ).alias("outside")
    counts = sample.mapInArrow(
        partial(_count_grams, order), "lang string, fold int, gram string, n long"
    )
    counts = (
        counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"), out_of_fold_counts)
        .toArrow()
    )
    if not counts.num_rows:
        return LanguageModel()
    languages = counts["lang"].unique().sort()
    lang_indices = np.asarray(pc.index_in(counts["lang"], languages))
    grams = (
        np.asarray(counts["gram"])
        .astype(f"<U{order}")
        .view(np.uint32)
        .reshape(-1, order)
    )
    models = CharacterModels(lang_indices, grams, np.asarray(counts["n"]))
    model = LanguageModel(
        languages.to_pylist(), models, typical=[np.inf] * len(languages)
    )

    validation_df = sample.where(
        f"fold >= 0 AND number <= {max(calibration_texts // len(languages), _FOLDS)}"
    )
    scores = _score_held_out(
        validation_df,
        [
            CharacterModels(lang_indices, grams, n)
            for n in to_matrix(counts["outside"]).T
        ],
    )
    return _calibrate(model, scores, unknown_fraction) if scores.num_rows else model


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_known_prob: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` for each row, using only its text.

    ``lang_pred`` is the known language with the lowest per-symbol cross-entropy over the whole text, with ties broken
    alphabetically. ``score`` is the probability that the prediction is correct. A text is ``rejected`` if the
    probability that it is in any known language is below ``min_known_prob``.

    A text that is null or has no letters is labelled ``und``, scores 0 and is rejected. An empty model predicts ``und``
    for every text but rejects only those that are null or have no letters. Rows with a null or duplicate id are scored
    normally, other columns are ignored, and empty input returns no rows.
    """
    texts = select_texts(docs, id_col, text_col)
    return texts.select(
        "doc_id", model.predict("text", min_known_prob).alias("found")
    ).select("doc_id", "found.*")
