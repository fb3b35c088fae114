"""Backtesting of forecast models. Folds are treated as additional series keys, so all are fitted at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    lag,
    lit,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from feedgauge.functions.columns import explode_rows
from feedgauge.operators import forecasting
from feedgauge.session import materialize

WEEK_DAYS = 7
FOLD_KEYS = ("window_type", "fold", "train_start", "train_end")


def backtest(
    history: DataFrame,
    by: Sequence[str],
    model_specs: Sequence[forecasting.ModelSpec] = forecasting.ALL_MODEL_SPECS,
    min_train: int | Column = WEEK_DAYS,
    step: int = WEEK_DAYS,
    horizon: int | Column = WEEK_DAYS,
) -> DataFrame:
    """Return ``actual``, ``prediction`` and the prediction interval per series, model, fold and ``forecast_date``.

    Fold 1 trains on ``min_train`` days and each subsequent fold ends ``step`` days later. An ``expanding``
    window has a fixed start and a ``rolling`` window a fixed length. Each fold forecasts its own audience to
    avoid data leakage. ``naive`` repeats the last training value, and ``daily_change`` is the root mean
    square of the series' day-to-day changes up to the last fold's ``train_end``. ``min_train`` and ``horizon``
    may be columns listed in ``by``, to evaluate several settings at once.
    """
    if any(isinstance(days, int) and days < 1 for days in (min_train, step, horizon)):
        raise ValueError("training length, step and horizon must be at least one day")
    series_window = Window.partitionBy(*by)
    first_date = F.min("event_date").over(series_window)
    history_days = datediff(F.max("event_date").over(series_window), first_date) + 1
    change = col("value") - lag("value").over(series_window.orderBy("event_date"))

    def get_train_end(fold_col: str) -> Column:
        return date_add(
            "first", (min_train - 1 + (col(fold_col) - 1) * step).cast("int")
        )

    in_training = col("event_date") <= get_train_end("folds")
    daily_series = materialize(
        history.withColumns(
            {
                "first": first_date,
                "folds": floor((history_days - min_train - horizon) / step) + 1,
            }
        )
        .withColumn("change", change)
        .withColumn(
            "daily_change",
            sqrt(avg(when(in_training, col("change") ** 2)).over(series_window)),
        )
        .filter(col("folds") > 0)
    )
    training_windows = explode_rows(
        [
            {"window_type": "expanding", "train_start": col("first")},
            {
                "window_type": "rolling",
                "train_start": date_sub("train_end", min_train - 1),
            },
        ]
    )
    training = (
        daily_series.withColumn(
            "fold", explode(sequence(lit(1), col("folds").cast("int")))
        )
        .withColumn("train_end", get_train_end("fold"))
        .select("*", training_windows)
        .filter(col("event_date").between(col("train_start"), col("train_end")))
    )
    models = forecasting.fit(training, [*by, *FOLD_KEYS], model_specs)
    predictions = forecasting.predict(
        forecasting.explode_forecast_dates(models, horizon, after="train_end")
    )
    join_key = struct(*by, "forecast_date").alias("day_key")
    actuals = daily_series.withColumnRenamed("event_date", "forecast_date").select(
        join_key, col("value").alias("actual"), "daily_change"
    )
    return (
        predictions.select("*", join_key, col("last_value").alias("naive"))
        .join(actuals, "day_key")
        .select(
            *by,
            "model_number",
            *FOLD_KEYS,
            "forecast_date",
            "actual",
            *forecasting.INTERVAL,
            "naive",
            "daily_change",
        )
    )


def _error_metrics(prediction_col: str) -> dict[str, Column]:
    actual = F.abs("actual")
    error = F.abs(col("actual") - col(prediction_col))
    mse = avg(error * error)
    return {
        "mae": avg(error),
        "mse": mse,
        "rmse": sqrt(mse),
        "mape": avg(try_divide(error, actual)),
        "smape": avg(try_divide(2 * error, actual + F.abs(prediction_col))),
        "wmape": try_divide(F.sum(error), F.sum(actual)),
        "rmsse": try_divide(sqrt(mse), F.max("daily_change")),
    }


def _group_by_model(predictions: DataFrame, group_keys: Sequence[str]) -> GroupedData:
    # A deterministic summation order ensures that models with identical predictions get identical scores.
    # The checkpoint prevents the optimizer from eliminating the sort.
    sorted_predictions = materialize(
        predictions.repartition(*group_keys).sortWithinPartitions(
            "fold", "forecast_date"
        )
    )
    return sorted_predictions.groupBy(*group_keys, "model_number")


def _is_best(group_keys: Sequence[str], error_col: str) -> Column:
    rank_window = Window.partitionBy(*group_keys).orderBy(
        asc_nulls_last(error_col), "model_number"
    )
    return (row_number().over(rank_window) == 1) & col(error_col).isNotNull()


def scores(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute seven error metrics per series, window type and model, alongside those of the naive baseline.

    ``is_best`` flags the model with the lowest error on each metric, breaking ties by lowest model number.
    """
    group_keys = [*by, "window_type"]
    metrics = _error_metrics("prediction")
    naive_metrics = _error_metrics("naive")
    scored = _group_by_model(predictions, group_keys).agg(
        *[array(metrics[m], naive_metrics[m]).alias(m) for m in metrics]
    )
    metric_rows = explode_rows(
        {"metric_name": m, "metric_value": col(m)[0], "naive_value": col(m)[1]}
        for m in metrics
    )
    is_best = _is_best([*group_keys, "metric_name"], "metric_value")
    return scored.select(*group_keys, "model_number", metric_rows).withColumn(
        "is_best", is_best
    )


def evaluate_reliability(predictions: DataFrame, settings: DataFrame) -> DataFrame:
    """Compute pooled WMAPE, naive WMAPE and interval coverage per ``settings`` row, window type and model.

    Settings with no folds are included with null scores.
    """
    group_keys = [*settings.columns, "window_type"]
    is_covered = col("actual").between(col("prediction_5"), col("prediction_95"))
    scored = _group_by_model(predictions, group_keys).agg(
        F.max("fold").alias("folds"),
        _error_metrics("prediction")["wmape"].alias("wmape"),
        _error_metrics("naive")["wmape"].alias("naive_wmape"),
        avg(is_covered.cast("int")).alias("coverage"),
    )
    model_grid = explode_rows(
        {"window_type": window_type, "model_number": spec.model_number}
        for window_type in ("expanding", "rolling")
        for spec in forecasting.ALL_MODEL_SPECS
    )
    results = (
        settings.select("*", model_grid)
        .join(scored, [*group_keys, "model_number"], "left")
        .fillna({"folds": 0})
    )
    beats_naive = (col("wmape") < col("naive_wmape")).eqNullSafe(True)
    return results.withColumns(
        {"beats_naive": beats_naive, "is_best": _is_best(group_keys, "wmape")}
    )
