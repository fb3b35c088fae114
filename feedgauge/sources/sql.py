"""Run ad hoc SQL against the declared tables."""

from __future__ import annotations

import re
import threading
from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

DATABASE_PLACEHOLDER = "{db}"

# Match raw and regular strings, quoted identifiers and comments whole, so placeholders inside them are not replaced.
_PLACEHOLDER_OR_QUOTE = re.compile(
    r"""\b[rR]'[^']*'|\b[rR]"[^"]*"|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|--[^\n]*|/\*.*?\*/|\{db\}""",
    re.DOTALL,
)
_temp_view_lock = threading.Lock()


def run_sql(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a Spark SQL query that references ``tables`` as ``{db}.name`` and ``parameters`` as ``:name``.

    Spark binds the parameters as literals, which prevents SQL injection. The tables are registered as
    temporary views only while the statement is resolved, so nothing is left in the catalog.
    """
    database = spark.conf.get("spark.sql.globalTempDatabase")
    with _temp_view_lock, ExitStack() as cleanup:
        for name, df in tables.items():
            df.createGlobalTempView(name)
            cleanup.callback(spark.catalog.dropGlobalTempView, name)
        statement = _PLACEHOLDER_OR_QUOTE.sub(
            lambda m: database if m[0] == DATABASE_PLACEHOLDER else m[0], query
        )
        return spark.sql(statement, args=dict(parameters or {}))
