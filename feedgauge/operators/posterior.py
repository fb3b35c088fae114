"""Bayesian inference for the six trend models: credible intervals, WBIC and convergence diagnostics.

Spark builds each series' design matrix and summarises the draws. A small Gibbs sampler runs in between,
once per series, on a table whose size is determined by the number of days.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    datediff,
    element_at,
    expr,
    flatten,
    greatest,
    lit,
    sort_array,
    sqrt,
    try_divide,
    var_samp,
)
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from feedgauge.functions.columns import explode_rows
from feedgauge.functions.hashing import random_bits
from feedgauge.operators.forecasting import ALL_MODEL_SPECS, DAMPING
from feedgauge.operators.series import standardize
from feedgauge.session import spread

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_R_HAT = 1.05

# Priors on standardised data: normal for the coefficients (truncated at 0 for regressors), inverse-gamma
# for the noise variance, and uniform over a grid for the smoothing rates.
COEFFICIENT_SCALE = 3.0
NOISE_SHAPE, NOISE_SCALE = 1.0, 0.01
RATE_GRID = np.linspace(0.05, 0.95, 10)

_TERMS = ("one", "g", "d", "f", "y")
_LOWER_BOUNDS = (-np.inf, -np.inf, 0.0, 0.0)
# Maps each parameter to the minimum number of regressors a model needs to include it.
_PARAMETERS = {
    "intercept": 0,
    "trend_rise": 0,
    "dau_coef": 1,
    "flag_coef": 2,
    "sigma": 0,
    "a": 0,
    "c": 0,
}


def _compute_error_cross_products(design: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """Compute cross products of the terms' one-step errors per model and pair of smoothing rates.

    Smoothing is linear, so these matrices express the sum of squared errors as a quadratic form.
    """
    a, c = rates.T[:, :, None]
    level = slope = np.zeros_like(a)
    cross_products = 0.0
    for observation in design.transpose(1, 0, 2)[:, :, None, :]:
        error = observation - level - DAMPING * slope
        level = observation - (1 - a) * error
        slope = DAMPING * slope + a * c * error
        cross_products = cross_products + error[..., :, None] * error[..., None, :]
    return cross_products


def _run_mcmc_chains(
    design: np.ndarray,
    inverse_temps: np.ndarray,
    num_steps: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Run one MCMC chain per model and inverse temperature (the exponent applied to the likelihood).

    Returns the parameters and the negative log-likelihood, indexed by column, model, chain and step.
    """
    num_models, num_days, _ = design.shape
    rates = np.array([(a, c) for a in RATE_GRID for c in RATE_GRID])
    cross_products = _compute_error_cross_products(design, rates)
    products_by_rate = cross_products.reshape(num_models, len(rates), -1).transpose(
        0, 2, 1
    )
    shape = (num_models, len(inverse_temps))
    weights = np.concatenate(
        [np.abs(rng.normal(size=(*shape, 4))), -np.ones((*shape, 1))], axis=2
    )
    trace = []
    for _ in range(num_steps):
        sse = (weights[..., :, None] * weights[..., None, :]).reshape(
            *shape, -1
        ) @ products_by_rate
        noise_shape = NOISE_SHAPE + inverse_temps * num_days / 2
        noise_scales = NOISE_SCALE + inverse_temps[:, None] * sse / 2
        cumulative_mass = np.cumsum(
            (noise_scales.min(axis=2, keepdims=True) / noise_scales)
            ** noise_shape[:, None],
            axis=2,
        )
        rate_index = (
            cumulative_mass < rng.random((*shape, 1)) * cumulative_mass[..., -1:]
        ).sum(axis=2)
        noise_scale = np.take_along_axis(noise_scales, rate_index[..., None], axis=2)[
            ..., 0
        ]
        variance = noise_scale / rng.gamma(noise_shape, size=shape)
        quad_form = (
            cross_products[np.arange(num_models)[:, None], rate_index]
            * (inverse_temps / variance)[..., None, None]
        )
        for term, lower_bound in enumerate(_LOWER_BOUNDS):
            precision = quad_form[..., term, term] + COEFFICIENT_SCALE**-2
            mean = (
                quad_form[..., term, term] * weights[..., term]
                - (quad_form[..., term, :] * weights).sum(axis=2)
            ) / precision
            # Slice sampling handles the truncation at 0 exactly.
            half_width = np.sqrt(
                (weights[..., term] - mean) ** 2
                + 2 * rng.exponential(size=shape) / precision
            )
            slice_lower = np.maximum(mean - half_width, lower_bound)
            weights[..., term] = slice_lower + rng.random(shape) * (
                mean + half_width - slice_lower
            )
        loss = (
            num_days * np.log(2 * np.pi * variance)
            + np.einsum("mci,mcij,mcj->mc", weights, quad_form, weights) / inverse_temps
        ) / 2
        trace.append(
            np.stack(
                [
                    *weights.transpose(2, 0, 1)[:4],
                    np.sqrt(variance),
                    *rates.T[:, rate_index],
                    loss,
                ]
            )
        )
    return np.stack(trace, axis=3)


def draw(
    history: DataFrame,
    by: Sequence[str],
    seed: int,
    chains: int = 4,
    warmup: int = 200,
    draws: int = 1000,
) -> DataFrame:
    """Sample the posterior, returning one row per series, model, chain and draw.

    ``tempered_loss`` comes from a paired tempered chain and is used to compute WBIC.
    """
    schema = StructType(
        [
            *(history.schema[key] for key in by),
            *(
                StructField(name, LongType())
                for name in ("model_number", "chain", "draw")
            ),
            *(
                StructField(name, DoubleType())
                for name in (*_PARAMETERS, "tempered_loss")
            ),
        ]
    )

    def sample_series(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("model_number", "ascending"), ("event_date", "ascending")]
        )
        model_numbers = np.unique(table["model_number"].to_numpy()).astype(np.int64)
        design = np.stack([table[term].to_numpy() for term in _TERMS], axis=1).reshape(
            len(model_numbers), -1, len(_TERMS)
        )
        inverse_temps = np.repeat([1.0, 1 / max(np.log(design.shape[1]), 1.0)], chains)
        trace = _run_mcmc_chains(
            design,
            inverse_temps,
            warmup + draws,
            np.random.default_rng(table["stream"][0].as_py()),
        )[..., warmup:]
        model, chain, step = np.indices((len(model_numbers), chains, draws)).reshape(
            3, -1
        )
        values = [
            column.ravel()
            for column in (*trace[:-1, :, :chains], trace[-1, :, chains:])
        ]
        keys = [table[key].take(np.zeros_like(step)) for key in by]
        return pa.table(
            [*keys, model_numbers[model], chain, step, *values], names=schema.names
        )

    elapsed_days = datediff(
        "event_date", F.min("event_date").over(Window.partitionBy(*by))
    )
    standardized = (
        standardize(history, by, {"y": "value", "dau_score": "dau"})
        .fillna(0.0, ["y", "dau_score"])
        .withColumn("t", elapsed_days)
        .withColumn("span", greatest(F.max("t").over(Window.partitionBy(*by)), lit(1)))
        .select("*", explode_rows(spec._asdict() for spec in ALL_MODEL_SPECS))
    )
    design_df = standardized.selectExpr(
        *by,
        "event_date",
        "model_number",
        "1D AS one",
        "if(trend_form = 'linear', t / span, log1p(t) / log1p(span)) AS g",
        "if(regressors >= 1, dau_score, 0D) AS d",
        "if(regressors >= 2, double(flag), 0D) AS f",
        "y",
    ).withColumn("stream", random_bits(seed, "posterior", *by))
    return (
        spread(design_df, "stream")
        .groupBy("stream", *by)
        .applyInArrow(sample_series, schema)
    )


def summarize_posterior(
    draws: DataFrame, by: Sequence[str], draws_per_chain: int
) -> DataFrame:
    """Compute the posterior mean, 90% credible interval and split R-hat per series, model and parameter.

    Two model-level diagnostics are included. ``wbic`` (Watanabe, 2013) is on the deviance scale, so lower
    is better. ``converged`` is true when the model's largest split R-hat is below ``MAX_R_HAT``.
    """
    model_keys = [*by, "model_number"]
    num_regressors = element_at(
        lit([spec.regressors for spec in ALL_MODEL_SPECS]), col("model_number")
    )
    summaries = [
        expr(
            f"struct(avg({name}) AS mean, var_samp({name}) AS variance, collect_list({name}) AS sample) AS {name}"
        )
        for name in _PARAMETERS
    ]
    parameter_rows = explode_rows(
        {
            "parameter": name,
            "is_used": num_regressors >= min_regressors,
            "summary": col(name),
        }
        for name, min_regressors in _PARAMETERS.items()
    )
    split_chains = (
        draws.withColumn("model_number", col("model_number").cast("int"))
        .groupBy(
            *model_keys, "chain", (col("draw") < draws_per_chain / 2).alias("half")
        )
        .agg(avg("tempered_loss").alias("loss"), *summaries)
        .select(*model_keys, "loss", parameter_rows)
        .filter("is_used")
        .select(*model_keys, "loss", "parameter", "summary.*")
    )
    pooled = split_chains.groupBy(*model_keys, "parameter").agg(
        avg("mean").alias("mean"),
        sort_array(flatten(collect_list("sample"))).alias("sample"),
        sqrt(
            1 - 2 / draws_per_chain + try_divide(var_samp("mean"), avg("variance"))
        ).alias("r_hat"),
        (2 * avg("loss")).alias("wbic"),
    )
    quantiles = [
        expr(f"sample[int((size(sample) - 1) * {p} / 100)]").alias(f"q{p:02}")
        for p in (5, 50, 95)
    ]
    converged = F.max("r_hat").over(Window.partitionBy(*model_keys)) < MAX_R_HAT
    return pooled.select(
        *model_keys,
        "parameter",
        "mean",
        *quantiles,
        "r_hat",
        "wbic",
        converged.alias("converged"),
    )
