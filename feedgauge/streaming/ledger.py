"""Exact streaming aggregates that support arbitrarily late data.

A watermark would drop late rows, and without one Spark's state store would retain every user-day forever.
State is therefore stored in Parquet, partitioned by a *scope* column such as the date. Each micro-batch reads only
the partitions it affects, writes its partial aggregates to a separate directory and looks up only its own keys.

Each partition is compacted in levels, like a binary counter: its n-th batch is merged with all levels below the
lowest set bit of n and written to that bit's level. A day of one-minute batches therefore has at most eleven levels,
and a row is rewritten at most eleven times. The target level is never in use, so replaying a batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, trunc, when
from pyspark.sql.types import StructType

from feedgauge.operators.joins import broadcast_if_within_limit
from feedgauge.session import materialize, meanwhile
from feedgauge.sources import storage
from feedgauge.sources.sinks import DailyTable, OutputTable
from feedgauge.sources.tables import DATE, INT, columns


def add_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add a ``batch_id`` column."""
    return df.withColumn("batch_id", lit(batch_id).cast("long"))


@dataclass(frozen=True)
class BatchDelta:
    """The changes that one micro-batch makes to a state table.

    ``added`` holds the batch's ``size`` aggregated rows, ``scopes`` the affected partition values, and
    ``earlier`` the unmerged previous state of those partitions.
    """

    scopes: Collection[object]
    size: int
    added: DataFrame
    earlier: DataFrame | None
    merge: Callable[[DataFrame], DataFrame]

    def whole_scopes(self) -> DataFrame:
        """Return the updated state of every key in the affected partitions."""
        return self._plus_added(self.earlier)

    def before(
        self, join_keys: Sequence[str], scan_filter: Column | None = None
    ) -> DataFrame:
        """Return the previous state rows that match an added row on ``join_keys``. No other rows are shuffled.

        ``scan_filter`` is an optional predicate for data skipping. It must hold for every matching row.
        """
        if self.earlier is None:
            return self.added.limit(0)
        key_struct = struct(*join_keys).alias("match")
        batch_keys_df = broadcast_if_within_limit(
            self.added.select(key_struct), self.size
        )
        candidates_df = (
            self.earlier if scan_filter is None else self.earlier.filter(scan_filter)
        )
        return materialize(
            self.merge(
                candidates_df.withColumn("match", key_struct).join(
                    batch_keys_df, "match", "left_semi"
                )
            )
        )

    def after(self, join_keys: Sequence[str]) -> DataFrame:
        """Return the added rows merged with the previous state from :meth:`before`."""
        return self._plus_added(self.before(join_keys))

    def difference(
        self,
        summarize: Callable[[DataFrame], DataFrame],
        measures: Sequence[str],
        join_keys: Sequence[str],
        scan_filter: Column | None = None,
    ) -> DataFrame:
        """Return update and retraction rows whose ``measures`` sum to the change in a summary of the full state.

        Each ``join_keys`` group must contribute to that summary independently of the other groups.
        """
        previous_df = self.before(join_keys, scan_filter)
        retractions_df = summarize(previous_df).withColumns(
            {name: -col(name) for name in measures}
        )
        return summarize(self._plus_added(previous_df)).unionByName(retractions_df)

    def _plus_added(self, previous_df: DataFrame | None) -> DataFrame:
        return (
            self.added
            if self.earlier is None
            else self.merge(previous_df.unionByName(self.added))
        )


class AggregateStateTable:
    """Aggregate state with one row of ``schema`` per ``key``, partitioned by the first key column and sorted by key.

    Non-key columns are summed, unless ``merge_funcs`` specifies another associative aggregate for them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        merge_funcs: Mapping[str, Callable[[str], Column]] | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._key = key
        self._scope = key[0]
        merge_funcs = merge_funcs or {}
        value_fields = (field for field in schema if field.name not in key)
        self._aggregates = [
            merge_funcs.get(f.name, F.sum)(f.name).cast(f.dataType).alias(f.name)
            for f in value_fields
        ]
        storage_schema = StructType([*schema, *columns(level=INT)])
        self._table = OutputTable(
            spark, path, storage_schema, (self._scope, "level"), sort_by=key[1:]
        )

    def read(self) -> DataFrame:
        """Return the current merged state."""
        batch_counts = max(
            self._notes(), key=lambda manifest: manifest["batch_id"], default={}
        ).get("batches", {})
        return self._merge(self._stored(batch_counts, batch_counts))

    def entries_before(self, batch_id: int, partitions: Iterable[object]) -> DataFrame:
        """Return the unmerged state of ``partitions`` before ``batch_id``. A key may have one row per level."""
        return self._stored(self._batches_before(batch_id), partitions)

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the state. Every batch of the stream must be added, even if it is empty."""
        with self.adding(df, batch_id):
            pass

    @contextmanager
    def adding(self, df: DataFrame, batch_id: int) -> Iterator[BatchDelta]:
        """Like :meth:`add`, but yield the :class:`BatchDelta` while the state is written concurrently."""
        batch_counts = self._batches_before(batch_id)
        added_df = materialize(self._merge(df))
        row_counts = dict(added_df.groupBy(self._scope).count().collect())
        previous_df = (
            self._stored(batch_counts, row_counts)
            if any(str(p) in batch_counts for p in row_counts)
            else None
        )
        with meanwhile(
            self._spark,
            lambda: self._write(added_df, row_counts, batch_counts, batch_id),
        ):
            yield BatchDelta(
                list(row_counts),
                sum(row_counts.values()),
                added_df,
                previous_df,
                self._merge,
            )

    def _write(
        self,
        df: DataFrame,
        partitions: Iterable[object],
        batch_counts: Mapping[str, int],
        batch_id: int,
    ) -> None:
        new_counts = {p: batch_counts.get(str(p), 0) + 1 for p in partitions}
        target_levels = {
            p: (count & -count).bit_length() - 1 for p, count in new_counts.items()
        }
        level_expr = lit(0)
        for target in set(target_levels.values()) - {0}:
            partitions_at_level = [
                p for p in target_levels if target_levels[p] == target
            ]
            level_expr = when(
                col(self._scope).isin(partitions_at_level), target
            ).otherwise(level_expr)
        if levels_to_compact := [
            (p, level) for p, target in target_levels.items() for level in range(target)
        ]:
            df = self._merge(df.unionByName(self._levels(levels_to_compact)))
        if target_levels:
            self._table.replace_partitions(df.withColumn("level", level_expr))
        merged_counts = {
            **batch_counts,
            **{str(p): count for p, count in new_counts.items()},
        }
        storage.write_json(
            self._spark,
            self._note(batch_id),
            {"batch_id": batch_id, "batches": merged_counts},
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._key).agg(*self._aggregates).select(*self._schema.names)

    def _stored(
        self, batch_counts: Mapping[str, int], partitions: Iterable[object]
    ) -> DataFrame:
        counts = ((p, batch_counts.get(str(p), 0)) for p in partitions)
        return self._levels(
            (p, level)
            for p, n in counts
            for level in range(n.bit_length())
            if n >> level & 1
        )

    def _levels(self, partition_levels: Iterable[tuple[object, int]]) -> DataFrame:
        return self._table.read_folders(
            [f"{self._scope}={p}/level={n}" for p, n in partition_levels]
        ).drop("level")

    def _note(self, batch_id: int) -> str:
        """Return the path of a batch's manifest of per-partition batch counts. Batches alternate between two files."""
        return f"{self._path}/_batches/{batch_id % 2}.json"

    def _notes(self) -> list[dict]:
        return [
            manifest
            for slot in (0, 1)
            if (manifest := storage.read_json(self._spark, self._note(slot)))
        ]

    def _batches_before(self, batch_id: int) -> dict[str, int]:
        if batch_id == 0:
            return {}
        manifest = storage.read_json(self._spark, self._note(batch_id - 1))
        if not manifest or manifest["batch_id"] != batch_id - 1:
            raise RuntimeError(
                f"{self._path} does not hold the batches before number {batch_id} of this stream"
            )
        return manifest["batches"]


class DailyTotals:
    """Running totals with a few rows per day. Each micro-batch overwrites only the date partitions it affects."""

    def __init__(self, table: DailyTable, path: str, key: Sequence[str]):
        self.table = table
        schema = StructType([*columns(week=DATE), *table.schema])
        self._ledger = AggregateStateTable(
            table.spark, path, schema, ("week", "event_date", *key)
        )

    def add(self, df: DataFrame, batch_id: int, dates: Collection[date]) -> None:
        """Add a micro-batch covering ``dates`` to the totals and overwrite those date partitions."""
        with self._ledger.adding(
            df.withColumn("week", trunc("event_date", "week")), batch_id
        ) as delta:
            self.table.replace_partitions(
                delta.whole_scopes().filter(col("event_date").isin(list(dates)))
            )
