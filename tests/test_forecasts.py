"""Validate forecasts against a NumPy reference implementation and holdout data."""

import math
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from feedgauge.operators import backtesting, forecasting, posterior
from feedgauge.plans import campaigns, forecasts, reports_sql
from feedgauge.plans.common_sql import VIEWS_LIKES, WITH_LOGS
from tests.support import (
    action,
    add_files,
    assert_same_rows,
    query_duckdb_rows,
    make_df,
    collect_by_key,
    message,
    collect_dicts,
)

FIRST_DAY = date(2024, 9, 28)
HISTORY = 76
KNOWN = 105
FLAG = np.array([41 <= t <= 52 for t in range(KNOWN)], dtype=float)
TREND_TERMS = {1: lambda t: np.asarray(t, float), 0: np.log1p}


def day_number(day):
    return (day - FIRST_DAY).days


def load_actuals(data_dir, *segment_cols):
    """Return activity and DAU on all complete days for each segment with training history."""
    sql = f"""{WITH_LOGS}
        SELECT {"".join(f"{name}, " for name in segment_cols)} event_date, count(action) + count(receiver_id) AS activity,
               count(DISTINCT user_id) FILTER (service = 'feed') AS dau
        FROM logs WHERE event_date BETWEEN '2024-09-28' AND '2025-01-10' GROUP BY ALL ORDER BY event_date"""
    segments = {}
    for row in query_duckdb_rows(sql, data_dir):
        key = tuple(row[name] for name in segment_cols)
        t = day_number(row["event_date"])
        if t < HISTORY or key in segments:
            segments.setdefault(key, np.zeros((2, KNOWN)))[:, t] = (
                row["activity"],
                row["dau"],
            )
    return segments


def collect_series_by_key(df, *key_cols):
    """Collect rows grouped by key and sorted by forecast date."""
    grouped = defaultdict(list)
    for row in sorted(collect_dicts(df), key=lambda row: row["forecast_date"]):
        grouped[tuple(row[name] for name in key_cols)].append(row)
    return grouped


def fit_nonnegative_least_squares(y, trend, regressors):
    """Fit every subset of the linearly independent regressors; return the best fit with no negative regressor weight."""
    design = np.column_stack([np.ones(len(y)), trend, *regressors])
    ranks = [np.linalg.matrix_rank(design[:, : n + 1]) for n in range(design.shape[1])]
    independent_cols = [n for n in range(2, design.shape[1]) if ranks[n] > ranks[n - 1]]
    fits = []
    for subset in (
        cols for size in range(3) for cols in combinations(independent_cols, size)
    ):
        weights = np.zeros(4)
        weights[[0, 1, *subset]] = np.linalg.lstsq(design[:, [0, 1, *subset]], y)[0]
        if (weights[2:] >= 0).all():
            fits.append((weights, y - design @ weights[: design.shape[1]]))
    return min(fits, key=lambda fit: fit[1] @ fit[1])


def fit_reference_model(model_number, t, y, dau=None, flag=None):
    """Return the one-step-ahead sum of squared errors and a function that forecasts future days."""
    trend_term = TREND_TERMS[model_number % 2]
    weights, residuals = fit_nonnegative_least_squares(
        y, trend_term(t), [dau, flag][: (model_number - 1) // 2]
    )
    trials = []
    for alpha, beta in product(forecasting.SMOOTHING_RATES, repeat=2):
        sse = level = slope = 0.0
        for residual in residuals.tolist():
            error = residual - level - 0.8 * slope
            sse, level, slope = (
                sse + error**2,
                residual - (1 - alpha) * error,
                0.8 * slope + alpha * beta * error,
            )
        trials.append((sse, level, slope))
    sse, level, slope = next(
        trial for trial in trials if trial[0] <= min(trials)[0] + 1e-9
    )

    def forecast(future_t, floor=0):
        dau_forecast = (
            fit_reference_model(1, t, dau)[1](future_t) if model_number > 2 else 0
        )
        local_trend = level + slope * 4 * (1 - 0.8 ** (future_t - t[-1]))
        return np.maximum(
            weights[0]
            + weights[1] * trend_term(future_t)
            + weights[2] * dau_forecast
            + local_trend,
            floor,
        )

    return sse, forecast


def column(rows, name):
    return np.array([row[name] for row in rows])


def assert_close(actual, expected):
    assert actual == pytest.approx(expected, rel=1e-6, abs=1e-6)


def assert_accurate(
    rows, actual, tolerance, prediction_col="prediction", interval=True
):
    """Assert holdout MAE is at most the naive MAE plus a tolerance and, optionally, interval coverage exceeds 60%."""
    holdout = actual[HISTORY:]
    rows = rows[: KNOWN - HISTORY]
    assert (
        abs(column(rows, prediction_col) - holdout).mean()
        <= abs(actual[HISTORY - 1] - holdout).mean() + tolerance * holdout.mean()
    )
    if interval:
        assert (
            (column(rows, "prediction_5") <= holdout)
            & (holdout <= column(rows, "prediction_95"))
        ).mean() > 0.6


PAST = np.arange(HISTORY)
FUTURE = np.arange(HISTORY, HISTORY + 30)


def test_coefficients_match_exhaustive_subset_search(spark, each_data_dir):
    coefs = collect_by_key(
        forecasts.regression_coefs(spark, each_data_dir), "country", "model_number"
    )
    actuals = load_actuals(each_data_dir, "country")
    assert len(coefs) == 6 * len(actuals)
    for ((country,), values), model_number in product(actuals.items(), range(1, 7)):
        y, dau = ((x - x.mean()) / (x.std(ddof=1) or 1) for x in values[:, PAST])
        weights, residuals = fit_nonnegative_least_squares(
            y,
            TREND_TERMS[model_number % 2](PAST),
            [dau, FLAG[PAST]][: (model_number - 1) // 2],
        )
        assert_close(
            list(coefs[country, model_number].values())[2:],
            [*weights, residuals @ residuals],
        )


def test_models_forecasts_and_ranking_match_reference(spark, each_data_dir):
    models = collect_by_key(
        forecasts.country_models(spark, each_data_dir), "country", "model_number"
    )
    ranking = collect_by_key(
        forecasts.information_criterion(spark, each_data_dir), "country", "model_number"
    )
    predictions = collect_series_by_key(
        forecasts.country_forecasts(spark, each_data_dir), "country", "model_number"
    )
    rescaled = collect_series_by_key(
        forecasts.standardized_forecast(spark, each_data_dir), "country"
    )
    for (country,), values in load_actuals(each_data_dir, "country").items():
        for model_number in range(1, 7):
            sse, forecast = fit_reference_model(
                model_number, PAST, *values[:, PAST], FLAG[PAST]
            )
            assert_close(
                column(predictions[country, model_number], "prediction"),
                forecast(FUTURE),
            )
            if model_number == 2:
                assert_close(column(rescaled[country,], "prediction"), forecast(FUTURE))
                assert min(column(rescaled[country,], "prediction_5")) >= 0
            row = ranking[country, model_number]
            assert_close([models[country, model_number]["sse"], row["sse"]], [sse, sse])
            assert_close(row["total_ss"], values[0, PAST].var() * HISTORY)
            assert (
                row["sse"] <= 2 * row["total_ss"] + 1e-6
                and row["k"] == 4 + (model_number - 1) // 2
            )
            if row["sse"]:
                assert_close(
                    row["bic"], 76 * math.log(row["sse"] / 76) + row["k"] * math.log(76)
                )
        models_by_bic = sorted(
            range(1, 7),
            key=lambda model_number: ranking[country, model_number]["bic"] or -math.inf,
        )
        assert [
            ranking[country, model_number]["place"] for model_number in models_by_bic
        ] == [1, 2, 3, 4, 5, 6]


def test_each_fold_matches_reference_fit_on_training_days_only(spark, awkward_dir):
    backtests = collect_series_by_key(
        forecasts.forecast_backtest(spark, awkward_dir),
        "country",
        "model_number",
        "window_type",
        "fold",
    )
    actuals = load_actuals(awkward_dir, "country")
    assert len(backtests) == len(actuals) * 6 * 2 * 9
    for (country, model_number, window, fold), rows in backtests.items():
        train = np.arange(7 * fold - 7 if window == "rolling" else 0, 7 * fold)
        test = np.arange(7 * fold, 7 * fold + 7)
        assert [
            day_number(rows[0][bound]) for bound in ("train_start", "train_end")
        ] == [train[0], train[-1]]
        assert list(column(rows, "actual")) == list(actuals[country,][0, test])
        _, forecast = fit_reference_model(
            model_number, train - train[0], *actuals[country,][:, train], FLAG[train]
        )
        assert_close(column(rows, "prediction"), forecast(test - train[0]))


def test_backtest_respects_custom_min_train_step_and_horizon(spark, awkward_dir):
    folds = collect_series_by_key(
        forecasts.forecast_backtest(
            spark, awkward_dir, min_train=28, step=10, horizon=30
        ),
        "fold",
    )
    spans = {
        fold: [day_number(rows[i]["forecast_date"]) for i in (0, -1)]
        for (fold,), rows in folds.items()
    }
    assert spans == {1: [28, 57], 2: [38, 67]}


def test_horizon_study_matches_reference_refit_per_fold(spark, sample_dir):
    (values,) = load_actuals(sample_dir).values()
    key_cols = "min_train", "horizon", "window_type", "model_number"
    study = collect_by_key(
        forecasts.forecast_horizon_study(spark, sample_dir), *key_cols
    )
    assert len(study) == 3 * 3 * 2 * 6
    for (min_train, horizon, window, model_number), row in study.items():
        cutoffs = range(min_train, HISTORY - horizon + 1, 7)
        sums = np.zeros(3)
        for cutoff in cutoffs:
            train, test = np.arange(
                cutoff - min_train if window == "rolling" else 0, cutoff
            ), np.arange(cutoff, cutoff + horizon)
            _, forecast = fit_reference_model(
                model_number, train - train[0], *values[:, train], FLAG[train]
            )
            sums += [
                abs(values[0, test] - y_pred).sum()
                for y_pred in (forecast(test - train[0]), values[0, cutoff - 1], 0)
            ]
        assert row["folds"] == len(cutoffs)
        if cutoffs:
            assert_close([row["wmape"], row["naive_wmape"]], sums[:2] / sums[2])
            best = min(
                (study[min_train, horizon, window, n]["wmape"], n) for n in range(1, 7)
            )
            assert (
                row["is_best"] == (model_number == best[1])
                and 0 <= row["coverage"] <= 1
            )
            assert window == "rolling" or best[0] <= row["naive_wmape"] + 0.15
        else:
            assert [
                row[name] for name in ("wmape", "coverage", "beats_naive", "is_best")
            ] == [None, None, False, False]


def test_horizon_study_skips_days_missing_from_a_log(spark, tmp_path):
    feed = [action(1, f"2024-10-0{day}") for day in range(1, 7)]
    data_dir = add_files(
        tmp_path,
        feed=feed,
        messages=[message(1, f"2024-10-0{day}", 2) for day in (1, 2, 3, 5, 6)],
    )
    study_df = forecasts.forecast_horizon_study(
        spark, data_dir, training_lengths=[3], horizons=[2], output=str(tmp_path)
    )
    assert {row.folds for row in study_df.collect()} == {1}
    written_rows = spark.read.parquet(str(tmp_path / "predictions")).collect()
    assert {(row.train_end.day, row.forecast_date.day) for row in written_rows} == {
        (3, 5),
        (3, 6),
    }


def compute_reference_errors(y, y_pred, naive_rmse):
    def mean_or_none(values):
        return values.mean() if len(values) else None

    abs_error = abs(y - y_pred)
    denom = y + abs(y_pred)
    rmse = math.sqrt((abs_error * abs_error).mean())
    relative = {
        "mape": mean_or_none(abs_error[y > 0] / y[y > 0]),
        "smape": mean_or_none(2 * abs_error[denom > 0] / denom[denom > 0]),
    }
    scaled = {
        "wmape": abs_error.sum() / y.sum() if y.any() else None,
        "rmsse": rmse / naive_rmse if naive_rmse else None,
    }
    return {"mae": abs_error.mean(), "mse": rmse**2, "rmse": rmse, **relative, **scaled}


def test_backtest_scores_match_reference_metrics(spark, each_data_dir):
    backtests = collect_series_by_key(
        forecasts.forecast_backtest(spark, each_data_dir),
        "country",
        "window_type",
        "model_number",
    )
    key_cols = ("country", "window_type", "metric_name", "model_number")
    scores = collect_by_key(forecasts.forecast_scores(spark, each_data_dir), *key_cols)
    actuals = load_actuals(each_data_dir, "country")
    assert len(scores) == 7 * len(backtests)
    for (country, window, model_number), rows in backtests.items():
        y = actuals[country,][0]
        naive_rmse = math.sqrt((np.diff(y[:63]) ** 2).mean())
        for name, y_pred in (
            ("metric_value", column(rows, "prediction")),
            ("naive_value", np.repeat(y[6:63:7], 7)),
        ):
            for metric, value in compute_reference_errors(
                y[7:70], y_pred, naive_rmse
            ).items():
                assert_close(scores[country, window, metric, model_number][name], value)
    for group_key in {key[:3] for key in scores}:
        candidates = [
            (scores[(*group_key, model_number)]["metric_value"], model_number)
            for model_number in range(1, 7)
        ]
        selected = [
            model_number
            for _, model_number in candidates
            if scores[(*group_key, model_number)]["is_best"]
        ]
        assert selected == [
            model_number
            for _, model_number in sorted(
                pair for pair in candidates if pair[0] is not None
            )[:1]
        ]
    best_models = collect_by_key(forecasts.best_models(spark, each_data_dir), *key_cols)
    assert set(best_models) == {key for key, row in scores.items() if row["is_best"]}


def history(spark, values, **columns):
    days = [FIRST_DAY + timedelta(days=t) for t in range(len(values))]
    return make_df(
        spark, key=["a"] * len(values), event_date=days, value=values, **columns
    )


def test_fit_recovers_true_coefficients_and_constrains_negative_effect_to_zero(spark):
    dau = (PAST * 7 % 11).astype(float)
    flag = FLAG[PAST]
    for flag_effect in (30.0, -30.0):
        synthetic_df = history(
            spark, 100 + 2 * PAST + 5 * dau + flag_effect * flag, dau=dau, flag=flag
        )
        model = collect_by_key(forecasting.fit(synthetic_df, ["key"]), "model_number")[
            5
        ]
        if flag_effect > 0:
            assert_close(
                [model[name] for name in (*forecasting.COEFFICIENTS, "sse")],
                [100, 2, 5, 30, 0],
            )
        else:
            assert model["flag_coef"] == 0 and model["dau_coef"] > 0


@pytest.mark.parametrize("values", [[5.0], [5.0, 5.0], [5.0] * 20, [0.0] * 20])
def test_short_or_constant_series_yields_constant_forecast(spark, values):
    models_df = forecasting.fit(
        history(spark, values, dau=values, flag=values), ["key"]
    )
    rows = forecasting.forecast(models_df, 3).select(*forecasting.INTERVAL).collect()
    assert rows == [(values[0],) * 3] * 18


@pytest.mark.parametrize("days, folds", [(13, 0), (14, 1), (30, 3)])
def test_backtest_evaluates_only_complete_folds(spark, days, folds):
    predictions_df = backtesting.backtest(
        history(spark, range(days)), ["key"], [forecasting.LINEAR]
    )
    assert predictions_df.count() == folds * 2 * 7


def test_selected_activity_forecast_is_accurate_on_holdout(
    spark, each_sample_dir, tmp_path
):
    predictions = collect_series_by_key(
        forecasts.activity_forecast(spark, each_sample_dir, output=str(tmp_path)),
        "model_number",
    )
    (selected_rows,) = (rows for rows in predictions.values() if rows[0]["chosen"])
    assert len(predictions) == 6 and [
        day_number(row["forecast_date"]) for row in selected_rows
    ] == list(FUTURE)
    assert selected_rows[0]["backtest_wmape"] == min(
        rows[0]["backtest_wmape"] for rows in predictions.values()
    )
    assert_accurate(selected_rows, load_actuals(each_sample_dir)[()][0], 0.15)
    expected_counts = {
        "series": 76,
        "models": 6,
        "model_ranking": 6,
        "backtest_scores": 84,
        "forecasts": 180,
    }
    assert {
        table: spark.read.parquet(str(tmp_path / table)).count()
        for table in expected_counts
    } == expected_counts


def test_selection_defaults_to_first_model_without_backtest(spark, tmp_path):
    days = ["2024-10-01", "2024-10-02", "2024-10-05"]
    data_dir = add_files(
        tmp_path,
        feed=[action(1, day) for day in days],
        messages=[message(1, day, 2) for day in days],
    )
    selected_rows = (
        forecasts.activity_forecast(spark, data_dir, horizon=2)
        .filter("chosen")
        .orderBy("forecast_date")
        .collect()
    )
    assert [
        (row.model_number, row.forecast_date.day, row.prediction)
        for row in selected_rows
    ] == [(1, 6, 2.0), (1, 7, 2.0)]
    assert forecasts.likes_per_post_forecast(spark, data_dir).isEmpty()


def test_segment_forecasts_are_accurate_on_holdout(spark, each_sample_dir):
    predictions = collect_series_by_key(
        forecasts.segment_forecasts(spark, each_sample_dir), "country", "os"
    )
    actuals = load_actuals(each_sample_dir, "country", "os")
    assert predictions.keys() == actuals.keys()
    for segment, rows in predictions.items():
        assert_close(rows[0]["history_mean"], actuals[segment][0, PAST].mean())
        assert all(
            0 <= row["prediction_5"] <= row["prediction"] <= row["prediction_95"]
            for row in rows
        )
        if rows[0]["history_mean"] >= 200:
            assert_accurate(rows, actuals[segment][0], 0.3)


def test_chained_forecasts_and_backtests_are_accurate_on_holdout(
    spark, each_sample_dir
):
    actuals = load_actuals(each_sample_dir, "country")
    high_volume_countries = {
        country
        for (country,), values in actuals.items()
        if values[0, PAST].mean() >= 200
    }
    assert high_volume_countries
    for (country,), rows in collect_series_by_key(
        forecasts.chained_forecast(spark, each_sample_dir), "country"
    ).items():
        assert_close(
            column(rows, "regression"),
            rows[0]["dau_coef"] * column(rows, "dau_forecast"),
        )
        assert_close(
            column(rows, "prediction"),
            column(rows, "trend") + column(rows, "regression"),
        )
        if country in high_volume_countries:
            assert_accurate(rows, actuals[country,][0], 0.3, interval=False)
            assert_accurate(
                rows, actuals[country,][1], 0.3, "dau_forecast", interval=False
            )
    backtests = collect_series_by_key(
        forecasts.forecast_backtest(spark, each_sample_dir),
        "country",
        "model_number",
        "window_type",
    )
    for (country, *_), rows in backtests.items():
        y = actuals[country,][0]
        mae, naive_mae = (
            abs(y_pred - y[7:70]).mean()
            for y_pred in (column(rows, "prediction"), np.repeat(y[6:63:7], 7))
        )
        assert (
            country not in high_volume_countries
            or mae <= naive_mae + 0.4 * y[7:70].mean()
        )


def test_likes_per_post_forecast_is_accurate_on_holdout(spark, each_sample_dir):
    actual = column(
        query_duckdb_rows(f"{reports_sql.LIKES_PER_POST} ORDER BY 1", each_sample_dir),
        "likes_per_post",
    )[:KNOWN]
    rows = collect_series_by_key(
        forecasts.likes_per_post_forecast(spark, each_sample_dir)
    )[()]
    assert_close(
        [rows[0]["history_days"], rows[0]["history_mean"]], [76, actual[PAST].mean()]
    )
    assert_accurate(rows, actual, 0.35)


def test_uplift_matches_reference_fit_on_pre_campaign_days(spark, each_data_dir):
    sql = f"""{WITH_LOGS}
        SELECT event_date, count(DISTINCT user_id) AS dau, {VIEWS_LIKES} FROM feed GROUP BY 1 ORDER BY 1"""
    daily_rows = query_duckdb_rows(sql, each_data_dir)
    expected = []
    for campaign, metric in product(
        query_duckdb_rows("SELECT * FROM campaigns", each_data_dir),
        ("dau", "views", "likes"),
    ):
        train_rows = [
            row for row in daily_rows if row["event_date"] < campaign["start_date"]
        ]
        campaign_rows = [
            row
            for row in daily_rows
            if campaign["start_date"] <= row["event_date"] <= campaign["end_date"]
        ]
        if len(train_rows) < 14:
            continue
        t, future_t = (
            np.array(
                [(row["event_date"] - daily_rows[0]["event_date"]).days for row in rows]
            )
            for rows in (train_rows, campaign_rows)
        )
        series_fields = {"campaign_id": campaign["campaign_id"], "metric": metric}
        series_fields["prior_mean"] = float(column(train_rows[-14:], metric).mean())
        for row, baseline in zip(
            campaign_rows,
            fit_reference_model(2, t, column(train_rows, metric))[1](future_t).tolist(),
        ):
            uplift_fields = {
                "actual": row[metric],
                "expected": baseline,
                "uplift": row[metric] - baseline,
            }
            expected.append(
                {**series_fields, "event_date": row["event_date"], **uplift_fields}
            )
    assert_same_rows(campaigns.campaign_uplift(spark, each_data_dir), expected)


def test_uplift_baseline_is_close_to_pre_campaign_mean(spark, each_sample_dir):
    high_volume_df = campaigns.campaign_uplift(spark, each_sample_dir).filter(
        "prior_mean >= 500"
    )
    ratios = (
        high_volume_df.groupBy("campaign_id", "metric")
        .agg(avg(col("expected") / col("prior_mean")))
        .collect()
    )
    assert ratios and all(0.65 < row[2] < 1.35 for row in ratios)


def test_posterior_recovers_true_parameters_and_wbic_selects_true_model(spark):
    rng = np.random.default_rng(2)
    dau = rng.normal(500, 40, HISTORY)
    flag = FLAG[PAST]
    y = 1000 + 4 * PAST + 3 * dau + 250 * flag + rng.normal(0, 40, HISTORY)
    synthetic_df = history(spark, y, dau=dau, flag=flag)
    rows = collect_dicts(
        posterior.summarize_posterior(
            posterior.draw(synthetic_df, ["key"], seed=1), ["key"], 1000
        )
    )
    assert all(
        row["converged"] and row["q05"] <= row["q50"] <= row["q95"] for row in rows
    )
    assert min(rows, key=lambda row: row["wbic"])["model_number"] == 5
    summary = collect_by_key(rows, "model_number", "parameter")
    scale = y.std(ddof=1)
    for name, true_value in {
        "dau_coef": 3 * dau.std(ddof=1),
        "flag_coef": 250,
        "trend_rise": 4 * 75,
        "sigma": 40,
    }.items():
        assert (
            abs(summary[5, name]["q50"] - true_value / scale)
            < summary[5, name]["q95"] - summary[5, name]["q05"]
        )
    assert (1, "dau_coef") not in summary and (3, "flag_coef") not in summary
    assert_same_rows(
        posterior.summarize_posterior(
            posterior.draw(synthetic_df.repartition(5), ["key"], seed=1), ["key"], 1000
        ),
        rows,
    )


def test_chains_with_different_means_fail_convergence_check(spark):
    draws_df = posterior.draw(
        history(spark, PAST % 7, dau=PAST % 5, flag=FLAG[PAST]),
        ["key"],
        seed=1,
        draws=100,
    )
    shifted_df = draws_df.withColumn("sigma", col("sigma") + col("chain"))
    assert not any(
        row.converged
        for row in posterior.summarize_posterior(shifted_df, ["key"], 100).collect()
    )
