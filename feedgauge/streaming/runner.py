"""Start streaming queries and configure their triggers.

``every`` sets a processing-time trigger. Without it, a query processes all available data and stops.
Either way it resumes from the checkpoint in its own folder.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedgauge.session import is_local


class StreamView(ABC):
    """A set of tables in one folder, updated incrementally per micro-batch."""

    # Spark cannot push column pruning through foreachBatch, so each view declares the columns it needs.
    input_columns: ClassVar[Sequence[str]]

    def __init__(self, folder: str):
        self.folder = folder

    @abstractmethod
    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, as Spark replays a failed batch with the same id."""

    def settle(self) -> None:
        """Post-process the tables once the stream has caught up, or after each batch if it keeps running."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the stored result."""


@contextmanager
def _use_partition_per_core(spark: SparkSession) -> Iterator[None]:
    """Default to one shuffle partition per core in local mode, as streaming cannot coalesce Spark's default 200."""
    conf_key = "spark.sql.shuffle.partitions"
    if not is_local(spark) or spark.conf.get(conf_key, None):
        yield
        return
    spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(conf_key)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _use_partition_per_core(spark):
        return triggered_writer.option(
            "checkpointLocation", f"{folder}/_checkpoint"
        ).start()


def start_view(
    view: StreamView, stream: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that updates ``view``."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        view.update(batch, batch_id)
        if every:
            view.settle()

    writer = stream.select(*view.input_columns).writeStream.foreachBatch(process_batch)
    return _start_query(stream.sparkSession, writer, view.folder, every)


def run_view(
    view: StreamView, stream: DataFrame, every: str | None = None
) -> DataFrame:
    """Update ``view`` until the query terminates, then return its result."""
    start_view(view, stream, every).awaitTermination()
    view.settle()
    return view.result()


def append_to_files(
    stream: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start writing an append-only stream to Parquet with exactly-once semantics."""
    return _start_query(
        stream.sparkSession,
        stream.writeStream.format("parquet").option("path", folder),
        folder,
        every,
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(0.2) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
