"""Input table definitions, with batch and streaming readers that enforce their schemas."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    input_file_name,
    raise_error,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from feedgauge.functions.dates import day_start, utc_date

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()

# Spark fills a column missing from a file with nulls or its declared default. These sentinel defaults are outside
# the range of real values, so they identify such files, while Parquet footer statistics let valid files be skipped.
_MISSING_COLUMN_SENTINELS = {
    LONG: f"{1 - 2**63}L",
    INT: str(1 - 2**31),
    TEXT: f"'{chr(0x10FFFF) * 8}'",
    DATE: "DATE '9999-12-27'",
    TIMESTAMP: "TIMESTAMP '9999-12-27 01:02:03.456Z'",
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def check_schema(actual: StructType, expected: StructType, table: str) -> None:
    """Raise :class:`SchemaMismatch` unless ``actual`` has every column in ``expected`` with a matching type.

    Extra columns are allowed, and timestamps without a time zone are treated as UTC.
    """
    actual_types = {
        f.name: TIMESTAMP if f.dataType == TimestampNTZType() else f.dataType
        for f in actual
    }
    errors = [
        (
            f"{f.name} is {actual_types[f.name].simpleString()}, not {f.dataType.simpleString()}"
            if f.name in actual_types
            else f"{f.name} is missing"
        )
        for f in expected
        if actual_types.get(f.name) != f.dataType
    ]
    if errors:
        raise SchemaMismatch(f"{table}: {'; '.join(errors)}")


def _read(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    # Spark puts partition columns last, so restore the declared column order.
    return spark.read.schema(schema).parquet(location).selectExpr(*schema.names)


def _with_sentinel_defaults(schema: StructType) -> StructType:
    return StructType(
        [
            StructField(
                f.name,
                f.dataType,
                True,
                {"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[f.dataType]},
            )
            for f in schema
        ]
    )


def _is_column_missing(field: StructField) -> Column:
    return col(field.name) == expr(_MISSING_COLUMN_SENTINELS[field.dataType])


def _find_schema_errors(df: DataFrame, fields: list[StructField]) -> DataFrame:
    message = concat_ws(
        "; ",
        *(
            when(_is_column_missing(field), f"{field.name} is missing")
            for field in fields
        ),
    )
    invalid_df = df.filter(reduce(or_, map(_is_column_missing, fields)))
    return invalid_df.select(concat_ws(": ", input_file_name(), message).alias("fault"))


def _is_partitioned_by_date(df: DataFrame) -> bool:
    return ("event_date", "date") in df.dtypes


@dataclass(frozen=True)
class Table:
    """A Parquet table stored as a file or directory at ``<data_dir>/<name>.parquet``.

    Readers fail fast if any file is missing a declared column, before the job writes any output.
    """

    name: str
    schema: StructType

    def location(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir``."""
        return self.read_at(spark, self.location(data_dir))

    def read_at(self, spark: SparkSession, location: str) -> DataFrame:
        """Read the table from an explicit path."""
        self._check(spark.read.parquet(location), location)
        return _read(spark, location, self.schema)

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the table's existing and new files. A micro-batch fails if a column it uses is missing."""
        location = self.location(data_dir)
        self._check(spark.read.parquet(location), location)
        reader = spark.readStream.schema(_with_sentinel_defaults(self.schema)).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)

        def require_column(field: StructField) -> Column:
            error = raise_error(f"{location}: {field.name} is missing from a new file")
            return (
                when(_is_column_missing(field), error)
                .otherwise(col(field.name))
                .alias(field.name)
            )

        # The file source requires a directory or a glob. A single-name glob also supports single-file tables.
        return reader.parquet(re.sub(r"[^/]+$", r"{\g<0>}", location)).select(
            *map(require_column, self.schema)
        )

    def _check(
        self, source_df: DataFrame, location: str, date_filter: Column | None = None
    ) -> None:
        """Validate the schema inferred from one file, then check the other files on the executors."""
        check_schema(source_df.schema, self.schema, location)
        # Keep the file list in the JVM, since it may have a million entries.
        if len(source_df._jdf.inputFiles()) < 2:
            return
        if date_filter is not None and _is_partitioned_by_date(source_df):
            schema = StructType(
                [*_with_sentinel_defaults(self.schema), source_df.schema["event_date"]]
            )
            df = (
                source_df.sparkSession.read.schema(schema)
                .parquet(location)
                .withColumnRenamed("time", "own_time")
            )
            # Substitute the start of the day for time, so the filter uses only event_date and prunes partitions.
            df = (
                df.withColumn("time", day_start("event_date"))
                .filter(date_filter)
                .withColumn("time", col("own_time"))
            )
        else:
            df = source_df.sparkSession.read.schema(
                _with_sentinel_defaults(self.schema)
            ).parquet(location)
        # One column without statistics, such as an INT96 timestamp, forces a scan of every column in the filter.
        time_fields = [field for field in self.schema if field.dataType == TIMESTAMP]
        other_fields = [field for field in self.schema if field not in time_fields]
        errors_df = reduce(
            DataFrame.union,
            (
                _find_schema_errors(df, fields)
                for fields in (time_fields, other_fields)
                if fields
            ),
        )
        if error := errors_df.agg(F.min("fault")).first()[0]:
            raise SchemaMismatch(error)


class EventLog(Table):
    """An event table whose readers add ``event_date``, the UTC date of ``time``."""

    @property
    def dated_schema(self) -> StructType:
        """The declared columns followed by ``event_date``."""
        return StructType([*self.schema, StructField("event_date", DATE)])

    def read(
        self, spark: SparkSession, data_dir: str, date_filter: Column | None = None
    ) -> DataFrame:
        """Read the log from ``data_dir``. See :meth:`read_at`."""
        return self.read_at(spark, self.location(data_dir), date_filter)

    def read_at(
        self, spark: SparkSession, location: str, date_filter: Column | None = None
    ) -> DataFrame:
        """Read the log, optionally applying ``date_filter``, a predicate on ``time`` and ``event_date``.

        The filter's ranges must start at midnight. A log partitioned by ``event_date`` keeps that column,
        so other dates are pruned from both the read and schema validation.
        """
        source_df = spark.read.parquet(location)
        self._check(source_df, location, date_filter)
        if _is_partitioned_by_date(source_df):
            df = _read(spark, location, self.dated_schema)
        else:
            df = _read(spark, location, self.schema).withColumn(
                "event_date", utc_date("time")
            )
        return df if date_filter is None else df.filter(date_filter)

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the log's existing and new files."""
        return (
            super()
            .stream(spark, data_dir, files_per_batch)
            .withColumn("event_date", utc_date("time"))
        )


FEED = EventLog(
    "feed_actions",
    columns(
        user_id=LONG,
        post_id=LONG,
        action=TEXT,
        time=TIMESTAMP,
        gender=INT,
        age=INT,
        os=TEXT,
        source=TEXT,
        country=TEXT,
        exp_group=INT,
        received_at=TIMESTAMP,
    ),
)
MESSAGES = EventLog(
    "message_actions",
    columns(
        user_id=LONG,
        receiver_id=LONG,
        time=TIMESTAMP,
        gender=INT,
        age=INT,
        os=TEXT,
        source=TEXT,
        country=TEXT,
        received_at=TIMESTAMP,
    ),
)
POSTS = Table(
    "posts", columns(post_id=LONG, author_id=LONG, published_at=TIMESTAMP, body=TEXT)
)
FEED_EXPORTS = Table("feed_exports", columns(file_id=LONG, line_no=INT, raw_line=TEXT))
EXPERIMENTS = Table(
    "experiments",
    columns(
        experiment_id=LONG,
        title=TEXT,
        start_date=DATE,
        end_date=DATE,
        control_group=INT,
        test_group=INT,
    ),
)
CAMPAIGNS = Table(
    "campaigns",
    columns(campaign_id=LONG, title=TEXT, hashtag=TEXT, start_date=DATE, end_date=DATE),
)
USER_METRICS = Table(
    "user_metrics_daily",
    columns(
        event_date=DATE,
        dimension=TEXT,
        dimension_value=TEXT,
        views=LONG,
        likes=LONG,
        messages_received=LONG,
        messages_sent=LONG,
        users_received=LONG,
        users_sent=LONG,
    ),
)


def read_logs(
    spark: SparkSession, data_dir: str, date_filter: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the feed and message logs with the same ``date_filter``."""
    return FEED.read(spark, data_dir, date_filter), MESSAGES.read(
        spark, data_dir, date_filter
    )
