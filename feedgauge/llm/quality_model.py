"""A quality classifier trained on graded ratings with ordinal (cumulative-link) regression.

A linear model over hashed text features scores each document, and ordered thresholds map the score to
grades: P(grade > k) = sigmoid(score - threshold k). Training uses a bounded sample of the distinct rated
texts and their full vocabulary. Scoring runs within each partition and needs no shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from feedgauge.llm.batches import (
    hash_strings,
    to_list_array,
    split_words,
    make_text_udf,
)
from feedgauge.llm.sparse import SparseMatrix, lasso_pseudo_gradient, minimise
from feedgauge.llm.tables import DOC_KEY, bounded_sample, prepare_lookup, text_key
from feedgauge.session import materialize, spread

_HASH_BITS = 22
# Each pattern defines a ratio feature: the fraction of a text's words that match it.
_WORD_SHAPE_PATTERNS = {
    "capitals": r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$",
    "capitalised": r"^\p{Lu}\p{Ll}",
    "plain": r"^\p{Ll}+$",
    "ends a clause": r"\pL[.,;:]$",
    "exclaims": r"[!?]$",
    "has digits": r"[0-9]",
    "has symbols": r"[#*$%&|<>=_~^]",
    "has no letter": r"^\PL+$",
}
# Scale up ratio features so that regularisation does not suppress them relative to the many word features.
_RATIO_SCALE = 10.0
# Pseudo-count that smooths a word's mean grade towards the global mean, limiting the effect of a single rating.
_PRIOR_TEXTS = 4
# Convergence tolerance on the largest absolute gradient component. One misclassified text contributes about 1.
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training on at most ``max_rows`` distinct texts and their full vocabulary.

    ``ridge`` is the L2 penalty on all weights, and ``lasso`` the L1 penalty on word weights. Without L1, a text's
    grade would be attributed to its many rare words instead of the one informative word, such as an insult.
    """

    max_rows: int = 20_000
    lasso: float = 0.1
    ridge: float = 0.05


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: sorted ``features``, their ``weights``, sorted ``grades`` and the ``thresholds`` between them."""

    features: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as (text index, feature id, value) arrays. Ratio features have negative ids.

    Word features are binary, so an insult has the same weight in a long text as in a short one.
    """
    words = split_words(texts)
    normalised = pc.utf8_lower(pc.utf8_trim(words.vocabulary, string.punctuation))
    buckets = hash_strings(normalised) >> np.uint64(64 - _HASH_BITS)
    packed_keys = np.sort(
        words.owners << _HASH_BITS | buckets.astype(np.int64)[words.codes]
    )
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
    repeats_previous = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    shape_masks = (
        pc.match_substring_regex(words.vocabulary, pattern).to_numpy(False)
        for pattern in _WORD_SHAPE_PATTERNS.values()
    )
    counts = np.column_stack(
        [
            words.totals(repeats_previous),
            *(words.totals(mask[words.codes]) for mask in shape_masks),
        ]
    )
    ratio_rows, ratio_columns = np.nonzero(counts)
    return (
        np.concatenate([packed_keys >> _HASH_BITS, ratio_rows]),
        np.concatenate([packed_keys & (1 << _HASH_BITS) - 1, -1 - ratio_columns]),
        np.concatenate(
            [
                np.ones(len(packed_keys)),
                _RATIO_SCALE * counts[counts > 0] / words.counts[ratio_rows],
            ]
        ),
    )


def _feature_lists(texts: pa.Array) -> dict[str, pa.Array]:
    text_indices, features, values = _extract_features(texts)
    order = text_indices.argsort(kind="stable")
    lengths = np.bincount(text_indices, minlength=len(texts))
    return {
        "features": to_list_array(features[order].astype(np.int32), lengths),
        "values": to_list_array(values[order].astype(np.float32), lengths),
    }


def _build_design_matrix(table: pa.Table) -> tuple[np.ndarray, SparseMatrix]:
    """Return the sorted distinct feature ids and a design matrix with one row per text and one column per feature."""
    flat_features = pc.list_flatten(table["features"])
    features = np.sort(pc.unique(flat_features).to_numpy())
    rows = np.repeat(
        np.arange(len(table), dtype=np.int32),
        pc.list_value_length(table["features"]).to_numpy(),
    )
    columns = pc.index_in(flat_features, pa.array(features)).to_numpy()
    values = pc.list_flatten(table["values"]).to_numpy()
    return features, SparseMatrix(rows, columns, values, (len(table), len(features)))


def _lasso_factors(design: SparseMatrix, levels: np.ndarray) -> np.ndarray:
    """Return per-feature L1 penalty factors, which shrink as a feature's mean grade deviates from the global mean.

    Texts with few rare words are downweighted so that near-duplicates do not bias these means.
    """
    doc_freqs = design.column_sums(np.ones(len(levels)), 0)
    feature_counts = design.row_sums(np.ones(design.shape[1]), 0)
    uniqueness = np.divide(
        design.row_sums(1 / doc_freqs, 0),
        feature_counts,
        out=np.ones(len(levels)),
        where=feature_counts > 0,
    )
    sample_weights = np.minimum(2 * uniqueness / uniqueness.mean(), 1)
    deviations = levels - np.average(levels, weights=sample_weights)
    mean_deviations = design.column_sums(sample_weights * deviations, 0) / (
        design.column_sums(sample_weights, 0) + _PRIOR_TEXTS
    )
    return 1 / (
        mean_deviations**2 / np.average(deviations**2, weights=sample_weights) + 1e-4
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _negative_log_likelihood(
    scores: np.ndarray, thresholds: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the negative log-likelihood, its score and threshold gradients, and the score Hessian diagonal."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    upper = edges[levels + 1] - scores
    lower = edges[levels] - scores
    widths = np.diff(edges)
    # sigmoid(u) - sigmoid(l) = sigmoid(u) sigmoid(-l) (1 - exp(l - u)), which is numerically stable in the tails.
    upper_loss = np.logaddexp(0, -upper)
    lower_loss = np.logaddexp(0, lower)
    width_factors = -np.expm1(-widths)
    upper_grad = -np.expm1(-upper_loss)
    lower_grad = -np.expm1(-lower_loss)
    width_grad = (np.exp(-widths) / width_factors)[levels]
    return (
        (upper_loss + lower_loss - np.log(width_factors)[levels]).sum(),
        upper_grad - lower_grad,
        np.bincount(levels, lower_grad + width_grad)[1:]
        - np.bincount(levels, upper_grad + width_grad)[:-1],
        upper_grad * (1 - upper_grad) + lower_grad * (1 - lower_grad),
    )


def _optimise_parameters(
    design: SparseMatrix,
    levels: np.ndarray,
    initial_params: np.ndarray,
    ridge: float,
    lasso: np.ndarray,
    tolerance: float,
) -> list[np.ndarray]:
    """Optimise the weights and thresholds for ``design``, starting from their concatenation in ``initial_params``."""
    n_weights = design.shape[1]
    n_thresholds = levels.max()
    l2_penalty = np.repeat([ridge, ridge / 1000], [n_weights, n_thresholds])

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = np.split(params, [n_weights])
        if np.any(np.diff(thresholds) <= 0):
            return np.inf, np.zeros_like(params)
        nll, score_grad, threshold_grad, _ = _negative_log_likelihood(
            design.row_sums(weights), thresholds, levels
        )
        gradient = np.concatenate([design.column_sums(score_grad), threshold_grad])
        return nll + l2_penalty @ params**2 / 2, gradient + l2_penalty * params

    *_, score_hessian = _negative_log_likelihood(
        design.row_sums(initial_params[:n_weights]), initial_params[n_weights:], levels
    )
    hessian_diag = (
        np.concatenate(
            [
                design.column_sums(score_hessian, 2),
                np.full(n_thresholds, score_hessian.sum()),
            ]
        )
        + l2_penalty
    )
    return np.split(
        minimise(
            loss,
            initial_params,
            np.pad(lasso, (0, n_thresholds)),
            hessian_diag,
            tolerance,
        ),
        [n_weights],
    )


def fit_cumulative_link(
    design: np.ndarray | SparseMatrix,
    levels: np.ndarray,
    ridge: float,
    lasso: np.ndarray | float = 0.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights for all columns of ``design`` and increasing thresholds by penalised maximum likelihood.

    ``levels`` are zero-based grade indices, and every level must occur. Most weights stay at zero, so each pass
    optimises only an active set: the nonzero weights and those with the largest gradients. Successive passes admit
    more candidates, until no column improves the fit.
    """
    design, lasso = SparseMatrix.of(design), np.broadcast_to(lasso, design.shape[1])
    cumulative_probs = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    weights = np.zeros(design.shape[1])
    thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    max_new_features = 32
    while True:
        _, score_grad, threshold_grad, _ = _negative_log_likelihood(
            design.row_sums(weights), thresholds, levels
        )
        abs_grad = np.abs(
            lasso_pseudo_gradient(
                weights, design.column_sums(score_grad) + ridge * weights, lasso
            )
        )
        max_grad = max(abs_grad.max(initial=0), np.abs(threshold_grad).max())
        active = weights != 0
        candidates = np.flatnonzero((weights == 0) & (abs_grad > 0))
        active[
            candidates[
                np.argsort(-abs_grad[candidates], kind="stable")[:max_new_features]
            ]
        ] = True
        initial_params = np.concatenate([weights[active], thresholds])
        tolerance = max(max_grad / 30, _TOLERANCE)
        weights[active], thresholds = _optimise_parameters(
            design.only(active), levels, initial_params, ridge, lasso[active], tolerance
        )
        if np.array_equal(
            initial_params, np.concatenate([weights[active], thresholds])
        ):
            return weights, thresholds
        max_new_features = min(2 * max_new_features, len(weights))


def _sample_rated_texts(docs: DataFrame, ratings: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` texts with their lowest grades, deduplicating first so duplicates do not fill the sample."""
    min_grades = (
        ratings.groupBy("doc_id")
        .agg(F.min("grade").cast("double").alias("grade"))
        .dropna()
    )
    texts = docs.select("doc_id", "text", text_key()).dropna()
    min_exprs = (F.min(name).alias(name) for name in ("doc_id", "grade"))
    deduplicated = materialize(
        texts.select(*DOC_KEY)
        .join(prepare_lookup(min_grades), "doc_id")
        .groupBy("text_key")
        .agg(*min_exprs)
    )
    sampled = texts.join(
        prepare_lookup(bounded_sample(deduplicated, size)), list(DOC_KEY)
    )
    return spread(
        sampled.groupBy("text_key", "grade").agg(F.min("text").alias("text")),
        "text_key",
    )


def fit_quality_model(
    docs: DataFrame, ratings: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit a model on ``ratings``, which have a ``doc_id`` and a numeric ``grade`` (higher is better).

    A text rated several times, under one id or many, counts once with its lowest grade. Ratings missing a grade,
    id or text are ignored. With no ratings, the model has no grades. Zero-weight features are omitted.
    """
    features_udf = make_text_udf(
        _feature_lists, "features array<int>, values array<float>"
    )
    sample = _sample_rated_texts(docs, ratings, config.max_rows).withColumn(
        "lists", features_udf("text")
    )
    table = sample.select("text_key", "grade", "lists.*").toArrow().sort_by("text_key")
    grades, levels = np.unique(table["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(np.zeros(0, np.int32), np.zeros(0), grades, np.zeros(0))
    features, design = _build_design_matrix(table)
    lasso = np.where(features < 0, 0, config.lasso * _lasso_factors(design, levels))
    weights, thresholds = fit_cumulative_link(design, levels, config.ridge, lasso)
    return QualityModel(
        features[weights != 0], weights[weights != 0], grades, thresholds
    )


def _scores(model: QualityModel, texts: pa.Array) -> np.ndarray:
    text_indices, features, values = _extract_features(texts)
    in_model = np.isin(features, model.features)
    weights = model.weights[np.searchsorted(model.features, features[in_model])]
    return np.bincount(text_indices[in_model], weights * values[in_model], len(texts))


def _predict(
    model: QualityModel, min_grade: float, texts: pa.Array
) -> dict[str, object]:
    if not len(model.grades):
        return dict.fromkeys(
            ("expected_grade", "tail_probability"), [None] * len(texts)
        )
    scores = _scores(model, texts)
    tail_probs = _sigmoid(
        scores[:, None] - np.concatenate([[-np.inf], model.thresholds, [np.inf]])
    )
    is_blank = pc.binary_length(pc.ascii_trim_whitespace(texts)).to_numpy() == 0
    tail_probs[is_blank, 1:] = 0
    return {
        "expected_grade": (-np.diff(tail_probs) @ model.grades).round(9),
        "tail_probability": tail_probs[
            :, np.searchsorted(model.grades, min_grade)
        ].round(9),
    }


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return each document's ``expected_grade``, ``tail_probability`` of ``min_grade`` or better, and ``kept`` flag.

    A document is kept if that probability is at least ``min_probability``. Null or blank texts get the lowest
    grade. A model without grades returns null predictions and keeps no documents.
    """
    predict_udf = make_text_udf(
        partial(_predict, model, min_grade),
        "expected_grade double, tail_probability double",
    )
    graded = docs.select("doc_id", predict_udf("text").alias("graded")).select(
        "doc_id", "graded.*"
    )
    return graded.withColumn(
        "kept", coalesce(col("tail_probability") >= min_probability, lit(False))
    )
