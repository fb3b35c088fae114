"""Parsing for exported feed files: ten tab-separated fields, with no quoting or escaping."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    get,
    lit,
    nullif,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructField

from feedgauge.functions.events import LIKE, VIEW
from feedgauge.sources.tables import FEED, INT, LONG, TIMESTAMP

LINE_KEY = ["file_id", "line_no"]
FIELDS = [field for field in FEED.schema if field.name != "received_at"]

# Text formats for nulls, integers and UTC timestamps in export files.
NULL_TEXT = r"\N"
INTEGER_PATTERN = r"\A-?[0-9]+\z"
TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def _fields() -> Column:
    return split("raw_line", "\t")


def has_expected_field_count() -> Column:
    """Check that ``raw_line`` has the expected number of fields, regardless of content. Never returns null."""
    return array_size(_fields()).eqNullSafe(len(FIELDS))


def _parse_field(field: StructField) -> Column:
    """Parse a field, returning null if its text is not strictly valid. Casts alone are too permissive."""
    raw_value = col(f"text.{field.name}")
    if field.dataType in (INT, LONG):
        return when(
            raw_value.rlike(INTEGER_PATTERN), raw_value.try_cast(field.dataType)
        )
    if field.dataType == TIMESTAMP:
        return when(
            raw_value.rlike(TIME_PATTERN),
            concat(raw_value, lit("Z")).try_cast(TIMESTAMP),
        )
    return raw_value


def _parse_status() -> Column:
    def is_missing(name: str) -> Column:
        return col(f"text.{name}").isNull()

    def is_malformed(name: str) -> Column:
        return ~is_missing(name) & col(name).isNull()

    has_bad_integer = reduce(
        operator.or_,
        [is_malformed(f.name) for f in FIELDS if f.dataType in (INT, LONG)],
    )
    return (
        when(~col("well_formed"), "field_count")
        .when(is_missing("user_id") | is_missing("time"), "missing_required")
        .when(has_bad_integer, "bad_integer")
        .when(is_malformed("time"), "bad_time")
        .when(col("action").isin(VIEW, LIKE), "ok")
        .otherwise("bad_action")
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add a ``status`` column and the ten typed columns, which are null unless the status is ``ok``.

    Malformed lines never fail the job. Their status identifies the first failed check: ``field_count``,
    ``missing_required``, ``bad_integer``, ``bad_time`` or ``bad_action``.
    """
    raw_columns = [
        nullif(get("fields", i), lit(NULL_TEXT)).alias(f.name)
        for i, f in enumerate(FIELDS)
    ]
    parsed_df = (
        lines_df.withColumns(
            {"fields": _fields(), "well_formed": has_expected_field_count()}
        )
        .withColumn("text", struct(*raw_columns))
        .withColumns({field.name: _parse_field(field) for field in FIELDS})
        .withColumn("status", _parse_status())
    )
    typed_columns = [
        when(col("status") == "ok", col(field.name)).alias(field.name)
        for field in FIELDS
    ]
    return parsed_df.select(*lines_df.columns, "status", *typed_columns)
