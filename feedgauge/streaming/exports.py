"""Exactly-once ingestion of exported feed lines, regardless of how late a file is redelivered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from feedgauge.operators.joins import broadcast_if_within_limit
from feedgauge.session import distinct_values, materialize, run_concurrently
from feedgauge.sources.exports import LINE_KEY, has_expected_field_count
from feedgauge.sources.sinks import WriteDistribution, OutputTable
from feedgauge.sources.tables import INT, LONG, TEXT, columns
from feedgauge.streaming.ledger import AggregateStateTable, add_batch_id
from feedgauge.streaming.runner import StreamView

_NUM_SHARDS = 16
_COUNT_COLUMNS = dict.fromkeys(
    ("delivered_rows", "landed_lines", "malformed_lines"), LONG
)
_LINE_SCHEMA = columns(file_id=LONG, line_no=INT, raw_line=TEXT, batch_id=LONG)
_FILE_AUDIT_SCHEMA = columns(
    shard=INT,
    file_id=LONG,
    **_COUNT_COLUMNS,
    last_line_no=INT,
    landed_in=ArrayType(LONG),
)


def _shard_id() -> Column:
    return pmod(xxhash64("file_id"), _NUM_SHARDS).cast("int").alias("shard")


def _collect_flattened(lists: str) -> Column:
    return flatten(collect_list(lists))


class ExportLanding(StreamView):
    """Maintains the ``landing`` and ``quarantine`` tables, partitioned by batch, and an audit record per file.

    The audit record lists the batches that ingested lines from its file. Deduplication reads only those
    partitions, so a batch of new files never scans the landing table.
    """

    input_columns = (*LINE_KEY, "raw_line")

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(output_dir)
        self.landing, self.quarantine = (
            OutputTable(
                spark,
                f"{output_dir}/{name}",
                _LINE_SCHEMA,
                ["batch_id"],
                WriteDistribution.AS_COMPUTED,
            )
            for name in ("landing", "quarantine")
        )
        merge_funcs = {"last_line_no": F.max, "landed_in": _collect_flattened}
        self._receipts = AggregateStateTable(
            spark,
            f"{output_dir}/receipts",
            _FILE_AUDIT_SCHEMA,
            ("shard", "file_id"),
            merge_funcs,
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = materialize(
            add_batch_id(batch_df.groupBy(*LINE_KEY, "raw_line").count(), batch_id)
            .join(
                self._landed_before(batch_df, batch_id).withColumn("known", lit(True)),
                LINE_KEY,
                "left",
            )
            .withColumns(
                {
                    "is_new": col("known").isNull(),
                    "well_formed": has_expected_field_count(),
                }
            )
        )
        is_accepted = col("is_new") & col("well_formed")
        is_malformed = col("is_new") & ~col("well_formed")
        audit_df = lines_df.groupBy(_shard_id(), "file_id").agg(
            F.sum("count").alias("delivered_rows"),
            count_if("is_new").alias("landed_lines"),
            count_if(is_malformed).alias("malformed_lines"),
            F.max("line_no").alias("last_line_no"),
            collect_set(when(col("is_new"), col("batch_id"))).alias("landed_in"),
        )
        run_concurrently(
            lines_df.sparkSession,
            lambda: self.landing.replace_partitions(lines_df.filter(is_accepted)),
            lambda: self.quarantine.replace_partitions(lines_df.filter(is_malformed)),
            lambda: self._receipts.add(audit_df, batch_id),
        )

    def _landed_before(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the keys of lines that earlier batches already ingested from this batch's files."""
        if batch_id == 0:
            return batch_df.select(*LINE_KEY).limit(0)
        files_df = materialize(batch_df.select(_shard_id(), "file_id").distinct())
        previous_audit_df = self._receipts.entries_before(
            batch_id, distinct_values(files_df, "shard")
        )
        matched_df = previous_audit_df.join(
            broadcast_if_within_limit(files_df, files_df.count()),
            "file_id",
            "left_semi",
        )
        file_batches_df = materialize(
            matched_df.select("file_id", explode("landed_in").alias("batch_id"))
        )
        files_per_batch = dict(file_batches_df.groupBy("batch_id").count().collect())
        ingested_df = self.landing.read_partitions(files_per_batch).union(
            self.quarantine.read_partitions(files_per_batch)
        )
        redelivered_df = broadcast_if_within_limit(
            file_batches_df.select("file_id"), sum(files_per_batch.values())
        )
        return ingested_df.join(redelivered_df, "file_id", "left_semi").select(
            *LINE_KEY
        )

    def result(self) -> DataFrame:
        """Return one audit record per file."""
        return self._receipts.read().drop("shard", "landed_in")
