"""Streaming metrics for all experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide
from pyspark.sql.types import DecimalType

from feedgauge.functions.events import ctr, views_and_likes
from feedgauge.operators.experiments import GROUP, Experiments
from feedgauge.sources.sinks import WriteDistribution, OutputTable
from feedgauge.sources.tables import DOUBLE, INT, LONG, TIMESTAMP, columns
from feedgauge.streaming.ledger import AggregateStateTable
from feedgauge.streaming.runner import StreamView

_UNIT_KEY = (*GROUP, "user_id")
# Each update retracts a user's previous CTR from the group sum. Decimals cancel exactly, avoiding floating-point drift.
_DECIMAL_TYPE = DecimalType(38, 18)
_SUM_COLUMNS = {
    "users": LONG,
    "viewers": LONG,
    "views": LONG,
    "likes": LONG,
    "ctr": _DECIMAL_TYPE,
}
_SUM_SCHEMA = columns(
    experiment_id=LONG, exp_group=INT, **_SUM_COLUMNS, last_time=TIMESTAMP
)
_UNIT_SCHEMA = columns(
    experiment_id=LONG,
    exp_group=INT,
    user_id=LONG,
    views=LONG,
    likes=LONG,
    last_time=TIMESTAMP,
)
_GROUP_SCHEMA = columns(
    experiment_id=LONG,
    exp_group=INT,
    users=LONG,
    views=LONG,
    likes=LONG,
    global_ctr=DOUBLE,
    mean_ctr=DOUBLE,
    last_time=TIMESTAMP,
)


def _compute_unit_contributions(units: DataFrame) -> DataFrame:
    """Compute each experiment unit's contribution to its group's sums."""
    has_viewed = (col("views") > 0).cast("int")
    return units.withColumns(
        {"users": lit(1), "viewers": has_viewed, "ctr": ctr().cast(_DECIMAL_TYPE)}
    )


class ExperimentMetrics(StreamView):
    """Maintains per-user and per-group feed totals, applying each micro-batch's user deltas to their groups."""

    input_columns = ("user_id", "exp_group", "action", "time", "event_date")

    def __init__(self, spark: SparkSession, output_dir: str, experiments: Experiments):
        super().__init__(output_dir)
        self._experiments = experiments
        self._units = AggregateStateTable(
            spark, f"{output_dir}/units", _UNIT_SCHEMA, _UNIT_KEY, {"last_time": F.max}
        )
        self._sums = AggregateStateTable(
            spark, f"{output_dir}/sums", _SUM_SCHEMA, GROUP, {"last_time": F.max}
        )
        self._groups = OutputTable(
            spark,
            f"{output_dir}/groups",
            _GROUP_SCHEMA,
            ["experiment_id"],
            WriteDistribution.FILE_PER_PARTITION,
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        assigned_df = self._experiments.assign(batch_df)
        unit_totals_df = assigned_df.groupBy(*_UNIT_KEY).agg(
            *views_and_likes(), F.max("time").alias("last_time")
        )
        ctr_columns = {
            "global_ctr": ctr(),
            "mean_ctr": try_divide(col("ctr").cast("double"), "viewers"),
        }
        with (
            self._units.adding(unit_totals_df, batch_id) as units_delta,
            self._sums.adding(
                units_delta.difference(
                    _compute_unit_contributions, list(_SUM_COLUMNS), _UNIT_KEY
                ),
                batch_id,
            ) as sums_delta,
        ):
            self._groups.replace_partitions(
                sums_delta.whole_scopes().withColumns(ctr_columns)
            )

    def units(self) -> DataFrame:
        """Return one row per experiment, group and user."""
        return self._units.read().withColumn("ctr", ctr())

    def result(self) -> DataFrame:
        """Return one row per experiment and group."""
        return self._groups.read()
