"""Damped-trend forecasting for multiple time series, using only native Spark expressions.

A model combines a global trend, non-negative DAU and campaign effects, and a damped local trend fitted
to the residuals. The first two are estimated from covariance aggregates. The local trend uses
exponential smoothing (Gardner and McKenzie, 1985), with a grid search over the smoothing rates.

``history`` contains the series keys, ``event_date`` and ``value``, plus ``dau`` and ``flag`` if the models use them.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    date_add,
    explode,
    first,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from feedgauge.functions.columns import explode_rows
from feedgauge.session import spread

DAMPING = 0.8
SMOOTHING_RATES = (0.1, 0.3, 0.5, 0.7, 0.9)


class ModelSpec(NamedTuple):
    """A ``linear`` or ``loglinear`` global trend and a regressor count (1 for ``dau``, 2 for ``dau`` and ``flag``)."""

    model_number: int
    trend_form: str
    regressors: int


LINEAR = ModelSpec(1, "linear", 0)
LOGLINEAR = ModelSpec(2, "loglinear", 0)
LINEAR_WITH_DAU = ModelSpec(3, "linear", 1)
ALL_MODEL_SPECS = (
    LINEAR,
    LOGLINEAR,
    LINEAR_WITH_DAU,
    ModelSpec(4, "loglinear", 1),
    ModelSpec(5, "linear", 2),
    ModelSpec(6, "loglinear", 2),
)
COEFFICIENTS = ("intercept", "trend_coef", "dau_coef", "flag_coef")
LOCAL_TREND = ("a", "c", "sse", "level", "slope")
INTERVAL = ("prediction_5", "prediction", "prediction_95")

_AUDIENCE_SPEC = ModelSpec(0, "linear", 0)
_FITTED_COLUMNS = (
    "first_date",
    "last_date",
    "days",
    "history_mean",
    "last_value",
    "total_ss",
    *COEFFICIENTS,
)
# A term is collinear with earlier terms if they leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-10
_SSE_TOLERANCE = 1e-9
_DAYS_AHEAD_EXPR = "datediff(forecast_date, last_date)"
_Z_95 = NormalDist().inv_cdf(0.95)


def _with_expressions(df: DataFrame, **expressions: str) -> DataFrame:
    return df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def _trend_term(trend_form: str, elapsed_days: str) -> str:
    return f"if({trend_form} = 'linear', double({elapsed_days}), log1p({elapsed_days}))"


def _damped_sum(steps: str) -> str:
    """Return SQL for the cumulative damping factor applied to the local slope over ``steps`` steps."""
    return f"({DAMPING}D * (1 - pow({DAMPING}D, {steps})) / (1 - {DAMPING}D))"


def _moments(
    history: DataFrame, by: Sequence[str], specs: Sequence[ModelSpec]
) -> DataFrame:
    """Aggregate data points and the moments of trend term g, DAU d, flag f and target y per series and model spec."""
    history = history.withColumns(
        {name: lit(0) for name in ("dau", "flag") if name not in history.columns}
    )
    keys = [*by, *ModelSpec._fields]
    # Sorting by date also fixes the floating-point summation order, making the fit deterministic.
    first_date = first("event_date").over(
        Window.partitionBy(*keys).orderBy("event_date")
    )
    with_specs = history.select("*", explode_rows(spec._asdict() for spec in specs))
    points = _with_expressions(
        spread(with_specs, *(by or keys)).withColumn("first_date", first_date),
        g=_trend_term("trend_form", "datediff(event_date, first_date)"),
        d="double(dau)",
        f="double(flag)",
        y=f"double(if(model_number = {_AUDIENCE_SPEC.model_number}, dau, value))",
    )
    aggregates = {
        "first_date": "min(event_date)",
        "last_date": "max(event_date)",
        "days": "int(count(*))",
        "points": "sort_array(collect_list(struct(event_date, g, d, f, y)))",
        **{f"mean_{x}": f"avg({x})" for x in "gdfy"},
        **{
            x + z: f"covar_pop({x}, {z})"
            for i, x in enumerate("gdfy")
            for z in "gdfy"[i:]
        },
    }
    return points.groupBy(*keys).agg(
        *[F.expr(expr).alias(name) for name, expr in aggregates.items()]
    )


def fit_regression(
    history: DataFrame, by: Sequence[str], specs: Sequence[ModelSpec] = ALL_MODEL_SPECS
) -> DataFrame:
    """Compute least-squares coefficients and ``residuals`` per series and model spec.

    Regressor coefficients are constrained to be non-negative. If the joint solution violates this, the
    optimum has at most one regressor, so the better single-regressor fit is used. A regressor that is
    collinear with earlier terms gets a coefficient of 0.
    """
    detrended = _with_expressions(
        _moments(history, by, specs),
        **{
            f"r{x}{z}": f"{x}{z} - if(gg > 0, g{x} * g{z} / gg, 0)"
            for x, z in ("dd", "df", "dy", "ff", "fy")
        },
    )
    screened = _with_expressions(
        detrended, has_d=f"regressors >= 1 AND rdd > {_COLLINEARITY_TOLERANCE} * dd"
    )
    screened = _with_expressions(
        screened,
        has_f=f"regressors >= 2 AND rff - if(has_d, rdf * rdf / rdd, 0) > {_COLLINEARITY_TOLERANCE} * ff",
    )
    candidates = _with_expressions(
        screened,
        joint_d="if(has_d AND has_f, try_divide(rdy * rff - rfy * rdf, rdd * rff - rdf * rdf), -1)",
        joint_f="if(has_d AND has_f, try_divide(rfy * rdd - rdy * rdf, rdd * rff - rdf * rdf), -1)",
        lone_d="if(has_d, greatest(rdy / rdd, 0), 0)",
        lone_f="if(has_f, greatest(rfy / rff, 0), 0)",
    )
    fitted = _with_expressions(
        candidates,
        dau_coef="if(least(joint_d, joint_f) >= 0, joint_d, if(lone_d * rdy >= lone_f * rfy, lone_d, 0))",
        flag_coef="if(least(joint_d, joint_f) >= 0, joint_f, if(lone_d * rdy >= lone_f * rfy, 0, lone_f))",
    )
    fitted = _with_expressions(
        fitted, trend_coef="if(gg > 0, (gy - dau_coef * gd - flag_coef * gf) / gg, 0)"
    )
    fitted = _with_expressions(
        fitted,
        intercept="mean_y - trend_coef * mean_g - dau_coef * mean_d - flag_coef * mean_f",
    )
    return _with_expressions(
        fitted,
        history_mean="mean_y",
        last_value="element_at(points, -1).y",
        total_ss="yy * days",
        residuals="transform(points, p -> p.y - intercept - trend_coef * p.g - dau_coef * p.d - flag_coef * p.f)",
    ).select(*by, *ModelSpec._fields, *_FITTED_COLUMNS, "residuals")


def _fit_local_trend(regressions: DataFrame) -> DataFrame:
    """Grid-search level rate ``a`` and slope rate ``c`` to minimise one-step SSE, preferring smaller rates on ties."""
    grid = ", ".join(
        f"struct({a}D AS a, {c}D AS c)"
        for a in SMOOTHING_RATES
        for c in SMOOTHING_RATES
    )
    error = f"(r - s.level - {DAMPING}D * s.slope)"
    grid_results = _with_expressions(
        regressions,
        trials=f"""transform(array({grid}), rate -> aggregate(
            residuals,
            struct(0D AS sse, 0D AS level, 0D AS slope),
            (s, r) -> struct(
                s.sse + {error} * {error} AS sse,
                r - (1 - rate.a) * {error} AS level,
                {DAMPING}D * s.slope + rate.a * rate.c * {error} AS slope),
            s -> struct(rate.a AS a, rate.c AS c, s.sse AS sse, s.level AS level, s.slope AS slope)))""",
    )
    best_trial = F.expr(
        f"inline(slice(filter(trials, trial -> trial.sse <= array_min(trials.sse) + {_SSE_TOLERANCE}), 1, 1))"
    )
    return grid_results.select(*regressions.columns, best_trial).drop("residuals")


def fit(
    history: DataFrame, by: Sequence[str], specs: Sequence[ModelSpec] = ALL_MODEL_SPECS
) -> DataFrame:
    """Fit one model per series and spec. Each row holds all the state :func:`predict` needs, so it can be persisted.

    Future DAU is unknown, so each row also includes ``audience``, a model of that series' ``dau``.
    """
    if any(spec.regressors for spec in specs):
        specs = [_AUDIENCE_SPEC, *specs]
    models = _with_expressions(
        _fit_local_trend(fit_regression(history, by, specs)),
        # Parameter count: intercept, trend, two smoothing rates and one coefficient per regressor.
        k="4 + regressors",
        noise="sse / greatest(days - 2 - regressors, 1)",
    )
    is_audience = col("model_number") == _AUDIENCE_SPEC.model_number
    audience_model = when(
        is_audience,
        struct("trend_form", "intercept", "trend_coef", "noise", *LOCAL_TREND),
    )
    return models.withColumn(
        "audience", first(audience_model, True).over(Window.partitionBy(*by))
    ).filter(~is_audience)


def explode_forecast_dates(
    df: DataFrame, horizon: int | Column, after: str = "last_date"
) -> DataFrame:
    """Explode each row into one ``forecast_date`` for each of the ``horizon`` days following the date in ``after``."""
    if isinstance(horizon, int) and horizon < 1:
        raise ValueError("the horizon must be at least one day")
    return df.withColumn(
        "forecast_date", explode(sequence(date_add(after, 1), date_add(after, horizon)))
    )


def _path(prefix: str) -> str:
    """Return SQL for the global plus local trend on ``forecast_date``, using the model columns under ``prefix``."""
    term = _trend_term(f"{prefix}trend_form", "datediff(forecast_date, first_date)")
    return f"{prefix}intercept + {prefix}trend_coef * {term} + {prefix}level + {prefix}slope * {_damped_sum(_DAYS_AHEAD_EXPR)}"


def _forecast_variance(prefix: str) -> str:
    """Return SQL for the forecast variance, including earlier errors propagated through the level and slope."""
    error_weight = (
        f"if(j = 0, 1, pow({prefix}a * (1 + {prefix}c * {_damped_sum('j')}), 2))"
    )
    return f"{prefix}noise * aggregate(sequence(0, {_DAYS_AHEAD_EXPR} - 1), 0D, (so_far, j) -> so_far + {error_weight})"


def predict(dated_models: DataFrame, non_negative: bool = True) -> DataFrame:
    """Add ``prediction``, its ``trend`` and ``regression`` components and a 90% prediction interval.

    Input rows are fitted models with a ``forecast_date``; no campaign is assumed to run on that date.
    Forecasts are clipped at 0 by default because counts cannot be negative. The interval accounts for
    future noise in the series and its DAU, but not for uncertainty in the fitted coefficients.
    """
    lower_bound = "0D" if non_negative else "double('-Infinity')"
    with_dau_forecast = _with_expressions(
        dated_models,
        dau_forecast=f"if(regressors > 0, greatest({_path('audience.')}, {lower_bound}), NULL)",
        variance=f"{_forecast_variance('')} + if(regressors > 0, pow(dau_coef, 2) * {_forecast_variance('audience.')}, 0)",
    )
    components = _with_expressions(
        with_dau_forecast, regression="dau_coef * coalesce(dau_forecast, 0)"
    )
    components = _with_expressions(
        components, trend=f"greatest({_path('')}, {lower_bound} - regression)"
    )
    return _with_expressions(
        components,
        prediction_5=f"greatest(trend + regression - {_Z_95}D * sqrt(variance), {lower_bound})",
        prediction="trend + regression",
        prediction_95=f"trend + regression + {_Z_95}D * sqrt(variance)",
    ).drop("variance")


def forecast(models: DataFrame, horizon: int, non_negative: bool = True) -> DataFrame:
    """Run :func:`predict` for the ``horizon`` days after each model's training period."""
    return predict(explode_forecast_dates(models, horizon), non_negative)


def rank_by_bic(models: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rank each series' models by the Bayesian information criterion; perfect fits have a null BIC and rank first."""
    scored = _with_expressions(
        models, bic="if(sse > 0, days * ln(sse / days) + k * ln(days), NULL)"
    )
    rank = row_number().over(
        Window.partitionBy(*by).orderBy(asc_nulls_first("bic"), "model_number")
    )
    return scored.select(
        *by, "model_number", "total_ss", "sse", "k", "bic", rank.alias("place")
    )
