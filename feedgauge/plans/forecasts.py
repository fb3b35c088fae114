"""Jobs for forecasting activity and engagement and for comparing forecast models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    asc_nulls_last,
    col,
    date_add,
    datediff,
    get,
    greatest,
    lit,
    row_number,
    when,
)

from feedgauge.functions.columns import explode_rows
from feedgauge.functions.dates import between_days
from feedgauge.operators import backtesting, engagement, forecasting, posterior, series
from feedgauge.operators.backtesting import WEEK_DAYS
from feedgauge.operators.events import app_events
from feedgauge.operators.forecasting import (
    COEFFICIENTS,
    INTERVAL,
    LINEAR,
    LINEAR_WITH_DAU,
    LOCAL_TREND,
    LOGLINEAR,
)
from feedgauge.plans.defaults import (
    CAMPAIGN_END,
    CAMPAIGN_START,
    HISTORY_END,
    HISTORY_START,
    HORIZON_DAYS,
    SEED,
)
from feedgauge.session import (
    distinct_values,
    materialize,
    resolve_output_dir,
    run_concurrently,
)
from feedgauge.sources.sinks import materialize_table
from feedgauge.sources.tables import FEED, read_logs

_COUNTRY = ("country",)
_MIN_HISTORY_DAYS = 7


def _read_history(
    spark: SparkSession,
    data_dir: str,
    first_day: date,
    last_day: date,
    campaign: tuple[date, date] | None = None,
    by: Sequence[str] = _COUNTRY,
) -> DataFrame:
    events = app_events(*read_logs(spark, data_dir, between_days(first_day, last_day)))
    history = series.build_segment_history(events, by, first_day, last_day)
    return (
        history.withColumn("flag", series.campaign_flag(*campaign))
        if campaign
        else history
    )


def _to_history_schema(daily_activity: DataFrame) -> DataFrame:
    return daily_activity.selectExpr(
        "event_date", "total_activity AS value", "dau", "anomaly AS flag"
    )


def activity_series(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
    campaign_start: date = CAMPAIGN_START,
    campaign_end: date = CAMPAIGN_END,
) -> DataFrame:
    """Return app-wide DAU and total daily activity, raw and standardized, with the campaign flag."""
    events = app_events(*read_logs(spark, data_dir, between_days(first_day, last_day)))
    return series.build_app_history(events, campaign_start, campaign_end)


def activity_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
    campaign_start: date = CAMPAIGN_START,
    campaign_end: date = CAMPAIGN_END,
    horizon: int = HORIZON_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Forecast total daily app activity with six models and flag the best by expanding-window backtest WMAPE.

    Writes ``series``, ``models``, ``backtest_scores``, ``model_ranking`` and ``forecasts``, and returns ``forecasts``.
    """
    output = resolve_output_dir(spark, output, "forecast")
    daily_activity = materialize_table(
        activity_series(
            spark, data_dir, first_day, last_day, campaign_start, campaign_end
        ),
        output,
        "series",
    )
    history = _to_history_schema(daily_activity)

    def fit_and_rank_models() -> DataFrame:
        fitted_models = materialize_table(
            forecasting.fit(history, ()), output, "models"
        )
        materialize_table(
            forecasting.rank_by_bic(fitted_models, ()), output, "model_ranking"
        )
        return fitted_models

    models, scores = run_concurrently(
        spark,
        fit_and_rank_models,
        lambda: materialize_table(
            backtesting.scores(backtesting.backtest(history, ()), ()),
            output,
            "backtest_scores",
        ),
    )
    wmape_scores = scores.filter(
        "window_type = 'expanding' AND metric_name = 'wmape'"
    ).select("model_number", col("metric_value").alias("backtest_wmape"))
    rank_window = Window.orderBy(asc_nulls_last("backtest_wmape"), "model_number")
    scored_models = models.join(wmape_scores, "model_number", "left").withColumn(
        "chosen", row_number().over(rank_window) == 1
    )
    forecasts = forecasting.forecast(scored_models, horizon).select(
        "model_number", "forecast_date", *INTERVAL, "backtest_wmape", "chosen"
    )
    return materialize_table(forecasts, output, "forecasts")


def forecast_horizon_study(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
    campaign_start: date = CAMPAIGN_START,
    campaign_end: date = CAMPAIGN_END,
    training_lengths: Sequence[int] = (7, 28, 56),
    step: int = WEEK_DAYS,
    horizons: Sequence[int] = (7, 14, 30),
    output: str | None = None,
) -> DataFrame:
    """Evaluate activity forecast reliability by backtesting each combination of training length and horizon.

    Lengths count only days present in both logs. Writes per-fold ``predictions`` and ``scores``, and returns
    ``scores``, which also includes parameter combinations with insufficient history.
    """
    if min(*training_lengths, *horizons) < 1:
        raise ValueError("training lengths and horizons must be at least one day")
    output = resolve_output_dir(spark, output, "horizon-study")
    daily_activity = materialize(
        activity_series(
            spark, data_dir, first_day, last_day, campaign_start, campaign_end
        )
    )
    observed_dates = lit(distinct_values(daily_activity, "event_date")).cast(
        "array<date>"
    )
    param_grid = [
        {"min_train": length, "horizon": horizon}
        for length in set(training_lengths)
        for horizon in set(horizons)
    ]
    contiguous_date = date_add(
        lit(first_day),
        array_position(observed_dates, col("event_date")).cast("int") - 1,
    )
    history = (
        _to_history_schema(daily_activity)
        .withColumn("event_date", contiguous_date)
        .select("*", explode_rows(param_grid))
    )
    predictions = backtesting.backtest(
        history,
        ["min_train", "horizon"],
        min_train=col("min_train"),
        step=step,
        horizon=col("horizon"),
    )
    date_cols = ("train_start", "train_end", "forecast_date")
    original_dates = {
        name: get(observed_dates, datediff(name, lit(first_day))) for name in date_cols
    }
    saved_predictions = materialize_table(
        predictions.withColumns(original_dates).drop("daily_change"),
        output,
        "predictions",
    )
    param_grid_df = spark.range(1, numPartitions=1).select(explode_rows(param_grid))
    return materialize_table(
        backtesting.evaluate_reliability(saved_predictions, param_grid_df),
        output,
        "scores",
    )


def regression_coefs(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
    campaign_start: date = CAMPAIGN_START,
    campaign_end: date = CAMPAIGN_END,
) -> DataFrame:
    """Estimate trend, DAU and campaign regression coefficients for standardized activity, per country and model."""
    history = _read_history(
        spark, data_dir, first_day, last_day, (campaign_start, campaign_end)
    )
    z_scores = series.standardize(
        history, _COUNTRY, {"value": "value", "dau": "dau"}
    ).fillna(0.0, ["value", "dau"])
    sse = aggregate(
        "residuals", lit(0.0), lambda acc, residual: acc + residual * residual
    )
    output_cols = [
        when(F.abs(name) < 1e-9, 0.0).otherwise(col(name)).alias(name)
        for name in (*COEFFICIENTS, "sse")
    ]
    return (
        forecasting.fit_regression(z_scores, _COUNTRY)
        .withColumn("sse", sse)
        .select("country", "model_number", *output_cols)
    )


def damped_trend_fit(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
) -> DataFrame:
    """Fit a damped local trend around each country's global trend and return it with the 30-day-ahead forecast."""
    models = forecasting.fit(
        _read_history(spark, data_dir, first_day, last_day),
        _COUNTRY,
        [LINEAR, LOGLINEAR],
    )
    forecasts = forecasting.predict(
        models.withColumn("forecast_date", date_add("last_date", 30)),
        non_negative=False,
    )
    return forecasts.selectExpr(
        "country", "trend_form AS trend", *LOCAL_TREND, "prediction AS day_30"
    )


def country_models(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
    campaign_start: date = CAMPAIGN_START,
    campaign_end: date = CAMPAIGN_END,
) -> DataFrame:
    """Fit six models per country and return unstandardized coefficients, smoothing parameters and final local trend."""
    models = forecasting.fit(
        _read_history(
            spark, data_dir, first_day, last_day, (campaign_start, campaign_end)
        ),
        _COUNTRY,
    )
    return models.select("country", "model_number", *COEFFICIENTS, *LOCAL_TREND)


def country_forecasts(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
    campaign_start: date = CAMPAIGN_START,
    campaign_end: date = CAMPAIGN_END,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast activity per country with all six models, including intervals and trend and regression components."""
    models = forecasting.fit(
        _read_history(
            spark, data_dir, first_day, last_day, (campaign_start, campaign_end)
        ),
        _COUNTRY,
    )
    return forecasting.forecast(models, horizon).select(
        "country", "model_number", "forecast_date", "trend", "regression", *INTERVAL
    )


def standardized_activity(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
) -> DataFrame:
    """Return daily activity and DAU per country, with z-scores for plotting on a common scale."""
    history = _read_history(spark, data_dir, first_day, last_day).withColumnRenamed(
        "value", "activity"
    )
    return series.standardize(
        history, _COUNTRY, {"act_stand": "activity", "dau_stand": "dau"}
    )


def standardized_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Return each country's log-linear forecast in original units and as a z-score for cross-country comparison."""
    mean, stddev = series.mean_and_stddev("value", _COUNTRY)
    history = _read_history(spark, data_dir, first_day, last_day).withColumns(
        {"mean": mean, "deviation": stddev}
    )
    z_scores = series.standardize(history, _COUNTRY, {"value": "value"}).fillna(
        0.0, ["value"]
    )
    models = forecasting.fit(z_scores, [*_COUNTRY, "mean", "deviation"], [LOGLINEAR])
    forecasts = forecasting.forecast(models, horizon, non_negative=False).withColumn(
        "z_score", col("prediction")
    )
    rescaled = series.destandardize(forecasts, INTERVAL, "mean", "deviation")
    non_negative_cols = (greatest(name, lit(0.0)).alias(name) for name in INTERVAL)
    return rescaled.select("country", "forecast_date", "z_score", *non_negative_cols)


def naive_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Build a naive baseline forecast by carrying each country's last activity value forward."""
    latest = _read_history(spark, data_dir, first_day, last_day).filter(
        col("event_date") == last_day
    )
    forecasts = forecasting.explode_forecast_dates(latest, horizon, after="event_date")
    return forecasts.select(
        "country", "forecast_date", col("value").alias("prediction")
    )


def segment_forecasts(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
    by: Sequence[str] = ("country", "os"),
    horizon: int = HORIZON_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Fit and save a log-linear activity model per segment, then forecast from the saved models."""
    models = forecasting.fit(
        _read_history(spark, data_dir, first_day, last_day, by=by), by, [LOGLINEAR]
    )
    saved_models = materialize_table(
        models, resolve_output_dir(spark, output, "segment-forecasts"), "models"
    )
    return forecasting.forecast(saved_models, horizon).select(
        *by, "forecast_date", "history_mean", *INTERVAL
    )


def chained_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast activity per country using forecast DAU as a regressor, with trend and regression components."""
    models = forecasting.fit(
        _read_history(spark, data_dir, first_day, last_day), _COUNTRY, [LINEAR_WITH_DAU]
    )
    return forecasting.forecast(models, horizon).select(
        "country",
        "forecast_date",
        "dau_forecast",
        "dau_coef",
        "trend",
        "regression",
        "prediction",
    )


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
    campaign_start: date = CAMPAIGN_START,
    campaign_end: date = CAMPAIGN_END,
    min_train: int = WEEK_DAYS,
    step: int = WEEK_DAYS,
    horizon: int = WEEK_DAYS,
) -> DataFrame:
    """Run rolling- and expanding-window backtests of the six models on each country's daily activity."""
    history = _read_history(
        spark, data_dir, first_day, last_day, (campaign_start, campaign_end)
    )
    predictions = backtesting.backtest(
        history, _COUNTRY, min_train=min_train, step=step, horizon=horizon
    )
    return predictions.drop("prediction_5", "prediction_95", "naive", "daily_change")


def forecast_scores(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
    campaign_start: date = CAMPAIGN_START,
    campaign_end: date = CAMPAIGN_END,
    min_train: int = WEEK_DAYS,
    step: int = WEEK_DAYS,
    horizon: int = WEEK_DAYS,
) -> DataFrame:
    """Compare backtest errors with the naive baseline and flag the best model per country, window type and metric."""
    history = _read_history(
        spark, data_dir, first_day, last_day, (campaign_start, campaign_end)
    )
    predictions = backtesting.backtest(
        history, _COUNTRY, min_train=min_train, step=step, horizon=horizon
    )
    return backtesting.scores(predictions, _COUNTRY)


def best_models(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
    campaign_start: date = CAMPAIGN_START,
    campaign_end: date = CAMPAIGN_END,
    min_train: int = WEEK_DAYS,
    step: int = WEEK_DAYS,
    horizon: int = WEEK_DAYS,
) -> DataFrame:
    """Return the best model per country, window type and error metric, and whether it beats the naive baseline."""
    dates = first_day, last_day, campaign_start, campaign_end
    best_scores = forecast_scores(
        spark, data_dir, *dates, min_train, step, horizon
    ).filter("is_best")
    return best_scores.drop("is_best").withColumn(
        "beats_naive", col("metric_value") < col("naive_value")
    )


def information_criterion(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
    campaign_start: date = CAMPAIGN_START,
    campaign_end: date = CAMPAIGN_END,
) -> DataFrame:
    """Rank each country's six models by the Bayesian information criterion (BIC)."""
    history = _read_history(
        spark, data_dir, first_day, last_day, (campaign_start, campaign_end)
    )
    return forecasting.rank_by_bic(forecasting.fit(history, _COUNTRY), _COUNTRY)


def posterior_diagnostics(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
    campaign_start: date = CAMPAIGN_START,
    campaign_end: date = CAMPAIGN_END,
    draws: int = 500,
    seed: int = SEED,
) -> DataFrame:
    """Summarize the posteriors of each country's six models: credible intervals, WBIC and chain convergence."""
    history = _read_history(
        spark, data_dir, first_day, last_day, (campaign_start, campaign_end)
    )
    return posterior.summarize_posterior(
        posterior.draw(history, _COUNTRY, seed, draws=draws), _COUNTRY, draws
    )


def likes_per_post_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast likes per post after ``last_day``. The result is empty if there is less than a week of history."""
    feed = FEED.read(spark, data_dir, between_days(first_day, last_day))
    daily_likes = engagement.likes_per_post(engagement.post_days(feed))
    history = daily_likes.select(
        "event_date", col("likes_per_post").alias("value")
    ).dropna()
    models = forecasting.fit(history, (), [LOGLINEAR]).filter(
        col("days") >= _MIN_HISTORY_DAYS
    )
    forecast_inputs = forecasting.explode_forecast_dates(
        models.withColumn("history_end", lit(last_day)), horizon, after="history_end"
    )
    return forecasting.predict(forecast_inputs).selectExpr(
        "forecast_date", "days AS history_days", "history_mean", *INTERVAL
    )
