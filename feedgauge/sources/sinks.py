"""Parquet output tables with idempotent writes.

Each table supports one writer at a time. Spark stages new files and commits them only after all tasks finish,
so a failed write leaves no partial data and can be retried.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.types import StructType

from feedgauge.session import distinct_values, materialize, spread
from feedgauge.sources import storage
from feedgauge.sources.tables import (
    TEXT,
    USER_METRICS,
    SchemaMismatch,
    check_schema,
    columns,
)


class WriteDistribution(Enum):
    """How the rows of a partitioned table are distributed across write tasks."""

    # Evenly sized files: a very large partition is split across many tasks.
    BALANCED = auto()
    # For aggregate tables, whose partitions stay small regardless of input size.
    FILE_PER_PARTITION = auto()
    # No shuffle, for writes that target a single partition.
    AS_COMPUTED = auto()


@dataclass(frozen=True)
class OutputTable:
    """A Parquet table with a declared schema and optional partition columns."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    layout: WriteDistribution = WriteDistribution.BALANCED
    sort_by: Sequence[str] = ()

    def has_data(self) -> bool:
        """Return whether any data has been written."""
        return storage.has_data(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return self._read([self.path] if self.has_data() else [])

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the rows whose first partition column is in ``values``, without listing other partitions."""
        return self.read_folders(
            [f"{self.partition_by[0]}={value}" for value in sorted(set(values))]
        )

    def read_folders(self, partition_dirs: list[str]) -> DataFrame:
        """Read the given partition directories, skipping any that do not exist."""
        return self._read(
            storage.find_existing_paths(self.spark, self.path, partition_dirs)
        )

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(1).select(*null_columns).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._writer(df).mode("append").parquet(self.path)

    def append_new(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append rows whose ``key`` is not already in their partition. Only the affected partitions are read."""
        if self.has_data():
            existing_df = self.read_partitions(
                distinct_values(df, self.partition_by[0])
            )
            df = df.join(existing_df, list(key), "left_anti")
        self.append(df)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions")
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def replace_where(self, df: DataFrame, predicate: Column) -> None:
        """Overwrite the partitions matching ``predicate`` with ``df``, truncating any that receive no rows."""
        if (
            existing_partitions := self.read()
            .filter(predicate)
            .select(*self.partition_by)
            .distinct()
            .collect()
        ):
            self._empty(
                set(existing_partitions)
                - set(df.select(*self.partition_by).distinct().collect())
            )
        self.replace_partitions(df)

    def _empty(self, partitions: Iterable[Sequence[object]]) -> None:
        empty_df = self._read([]).drop(*self.partition_by)
        for values in partitions:
            partition_dir = "/".join(
                f"{name}={value}" for name, value in zip(self.partition_by, values)
            )
            empty_df.write.mode("overwrite").parquet(f"{self.path}/{partition_dir}")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        check_schema(df.schema, self.schema, self.path)
        df = df.select(*self.schema.names)
        if self.partition_by and self.layout is WriteDistribution.BALANCED:
            df = df.hint("rebalance", *self.partition_by)
        elif self.layout is WriteDistribution.FILE_PER_PARTITION:
            df = spread(df, *self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        return df.write.partitionBy(*self.partition_by)


def materialize_table(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as table ``name`` in ``output_dir``, overwriting any previous output, and read it back."""
    table = OutputTable(
        df.sparkSession, f"{output_dir}/{name}", df.schema, partition_by
    )
    table.overwrite(df)
    return table.read()


@dataclass(frozen=True)
class DailyTable(OutputTable):
    """An output table partitioned by ``event_date`` and updated in whole daily partitions."""

    partition_by: Sequence[str] = ("event_date",)

    def create(self) -> None:
        """Create the table if it does not exist; otherwise validate its partitioning and schema."""
        entries = storage.list_data_entries(self.spark, self.path)
        if not entries:
            storage.make_folder(self.spark, self.path)
            return
        if not all(entry.startswith("event_date=") for entry in entries):
            raise SchemaMismatch(f"{self.path}: not organised by event_date")
        existing_schema = self.spark.read.parquet(self.path).schema
        check_schema(existing_schema, self.schema, self.path)
        if extra_columns := sorted(set(existing_schema.names) - set(self.schema.names)):
            raise SchemaMismatch(
                f"{self.path}: unexpected columns {', '.join(extra_columns)}"
            )

    def days(self) -> set[date]:
        """Return the dates of the existing partitions."""
        entries = storage.list_data_entries(self.spark, self.path)
        return {date.fromisoformat(entry.partition("=")[2]) for entry in entries}

    def replace_days(self, df: DataFrame, dates: Collection[date]) -> None:
        """Overwrite the partitions for ``dates`` with ``df``, truncating any that receive no rows."""
        if not dates:
            return
        df = df.filter(col("event_date").isin(list(dates)))
        if existing_dates := self.days().intersection(dates):
            df = materialize(df)
            self._empty(
                [day]
                for day in existing_dates.difference(distinct_values(df, "event_date"))
            )
        self.replace_partitions(df)

    def register(self, name: str) -> None:
        """Register the table in the session catalog if needed, then recover its partitions."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.schema.toDDL()}) "
            "USING parquet PARTITIONED BY (event_date) OPTIONS (path :path)",
            args={"name": name, "path": storage.qualify_path(self.spark, self.path)},
        )
        self.spark.catalog.recoverPartitions(name)


def open_metrics_table(spark: SparkSession, path: str) -> DailyTable:
    """Open the nine-column table of daily metrics by os, gender and age, creating it if it does not exist."""
    table = DailyTable(
        spark, path, USER_METRICS.schema, layout=WriteDistribution.FILE_PER_PARTITION
    )
    table.create()
    return table


class JobCheckpoint:
    """Tracks the completed steps of a resumable job in a directory that readers of its output ignore."""

    def __init__(self, spark: SparkSession, output: str, job: str):
        self._table = OutputTable(
            spark, f"{output}/_progress/{job}", columns(step=TEXT)
        )

    def finished(self) -> set[str]:
        """Return the names of the completed steps."""
        return {row.step for row in self._table.read().collect()}

    def record(self, steps: Iterable[object]) -> None:
        """Mark steps as completed. Call this only after their output is committed."""
        self._table.append(self._rows(steps))

    def retain(self, steps: Iterable[object]) -> set[str]:
        """Invalidate completed steps not in ``steps`` and return the rest. Call before overwriting their output."""
        completed_steps = self.finished()
        valid_steps = completed_steps.intersection(map(str, steps))
        if valid_steps != completed_steps:
            self._table.overwrite(self._rows(valid_steps))
        return valid_steps

    def _rows(self, steps: Iterable[object]) -> DataFrame:
        step_names = lit([str(step) for step in steps]).cast("array<string>")
        return self._table.spark.range(1, numPartitions=1).select(
            explode(step_names).alias("step")
        )
