"""Campaign uplift, measured as the difference between actuals and a forecast fitted on pre-campaign data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, row_number, when

from feedgauge.functions.columns import unpivot_metrics
from feedgauge.operators import forecasting
from feedgauge.operators.engagement import feed_days
from feedgauge.operators.joins import DateRanges
from feedgauge.session import materialize


def estimate_campaign_uplift(
    feed: DataFrame, campaigns: DataFrame, prior_days: int = 14
) -> DataFrame:
    """Compute daily actual minus expected DAU, views and likes for campaigns with enough prior history.

    The baseline forecast uses a log-linear global trend, which does not diverge when history is short.
    """
    keys = ["campaign_id", "metric"]
    daily = materialize(feed_days(feed))
    first_day = lit(daily.agg(F.min("event_date")).first()[0]).cast("date")
    launches = campaigns.select(
        "campaign_id", col("start_date").alias("launch"), "end_date"
    )
    date_ranges = DateRanges(launches.withColumn("start_date", first_day))
    observations = date_ranges.match(
        daily.select("event_date", unpivot_metrics(("dau", "views", "likes")))
    )
    is_prior = col("event_date") < col("launch")
    recency = row_number().over(Window.partitionBy(*keys).orderBy(desc("event_date")))
    recent_mean = avg(when(col("recency") <= prior_days, col("value"))).over(
        Window.partitionBy(*keys)
    )
    history = (
        observations.filter(is_prior)
        .withColumn("recency", recency)
        .withColumn("prior_mean", recent_mean)
    )
    models = forecasting.fit(history, [*keys, "prior_mean"], [forecasting.LOGLINEAR])
    actuals = observations.filter(~is_prior).select(
        *keys,
        col("event_date").alias("forecast_date"),
        col("value").cast("long").alias("actual"),
    )
    return forecasting.predict(
        models.filter(col("days") >= prior_days).join(actuals, keys)
    ).select(
        *keys,
        col("forecast_date").alias("event_date"),
        "actual",
        "prior_mean",
        col("prediction").alias("expected"),
        (col("actual") - col("prediction")).alias("uplift"),
    )
