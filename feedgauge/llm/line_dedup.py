"""Removing boilerplate lines by the number of distinct sites that carry them, with built-in functions only.

A line that one site repeats on every page is that site's own affair, while one that many sites share is a
cookie notice or a share button. Each task sketches the sites of its lines and the sketches are merged, so a
line on a third of all pages costs one sketch per task. Only lines whose estimate is too close to the
threshold to trust have their sites counted exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from feedgauge.llm.tables import DOC_KEY, join_documents, prepare_lookup, text_key
from feedgauge.session import materialize

_WHITESPACE = " \t\v\f\r"
_STANDARD_ERRORS = 6


@dataclass(frozen=True)
class BoilerplateConfig:
    """A line is boilerplate if it occurs under ``min_sites`` or more values of the column ``site``.

    With ``keep_first``, the document with the smallest id keeps the line, so that an article which many
    sites mirror survives once. A sketch has ``2 ** sketch_bits`` registers.
    """

    min_sites: int = 10
    site: str = "source"
    keep_first: bool = True
    sketch_bits: int = 10

    @property
    def margin(self) -> int:
        """How far from the threshold an estimate must lie to be taken on trust."""
        return math.ceil(
            self.min_sites * _STANDARD_ERRORS * 1.04 / 2 ** (self.sketch_bits / 2)
        )


def _explode_line_hashes(docs: DataFrame, rule: BoilerplateConfig) -> DataFrame:
    # Sketches skip nulls and empty strings, so they are given each site's hash.
    site = xxhash64(col(rule.site).cast("string")).alias("site")
    split = docs.select("doc_id", text_key(), site, "text").select(
        *DOC_KEY, "site", posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    content = btrim("line", lit(_WHITESPACE))
    return split.filter(content != "").select(
        *DOC_KEY, "site", "line_no", unhex(md5(content)).alias("line_hash")
    )


def _find_frequent_lines(lines: DataFrame, rule: BoilerplateConfig) -> DataFrame:
    """The ``line_hash`` and the ``first_doc`` of every boilerplate line."""
    estimate = hll_sketch_estimate(hll_sketch_agg("site", rule.sketch_bits))
    suspects = materialize(
        lines.groupBy("line_hash")
        .agg(estimate.alias("sites"), F.min("doc_id").alias("first_doc"))
        .filter(col("sites") >= rule.min_sites - rule.margin)
    )
    certain = col("sites") > rule.min_sites + rule.margin
    counted = (
        lines.join(
            prepare_lookup(suspects.filter(~certain).select("line_hash")), "line_hash"
        )
        # Grouping by the join key itself would keep adaptive execution from splitting a hot line's partition.
        .groupBy(struct("line_hash", "site").alias("sighting"))
        .agg(F.min("doc_id").alias("first_doc"))
        .groupBy("sighting.line_hash")
        .agg(count("*").alias("sites"), F.min("first_doc").alias("first_doc"))
        .filter(col("sites") >= rule.min_sites)
    )
    return suspects.filter(certain).unionByName(counted).drop("sites")


def _with_removed_lines(docs: DataFrame, rule: BoilerplateConfig) -> DataFrame:
    lines = materialize(_explode_line_hashes(docs, rule))
    doomed = lines.join(prepare_lookup(_find_frequent_lines(lines, rule)), "line_hash")
    if rule.keep_first:
        doomed = doomed.filter(~col("doc_id").eqNullSafe(col("first_doc")))
    removals = doomed.groupBy(*DOC_KEY).agg(
        sort_array(collect_set("line_no")).alias("removed_lines")
    )
    return join_documents(
        docs, prepare_lookup(removals, weight=1 + size("removed_lines") / 8), "left"
    )


def _remaining_text() -> Column:
    lines = F.split("doc.text", "\n")
    removed = col("found.removed_lines")

    def without_removed(every: Column) -> Column:
        kept = array_except(sequence(lit(0), size(every) - 1), removed)
        return array_join(transform(kept, lambda line_no: get(every, line_no)), "\n")

    # Passing the lines as a lambda's argument splits the text once instead of once per line.
    return when(removed.isNull(), col("doc.text")).otherwise(
        transform(array(lines), without_removed)[0]
    )


def find_boilerplate(
    docs: DataFrame, rule: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Per document: the zero-based numbers of its ``removed_lines`` and the ``text`` that remains.

    Lines end at line feeds and are compared without surrounding white space. Blank lines always stay. A null
    site is one site, and repeated rows add no site. A null text stays null, and a text that loses every line
    becomes empty. A line on exactly ``min_sites`` sites goes.
    """
    removed = coalesce("found.removed_lines", array()).alias("removed_lines")
    return _with_removed_lines(docs, rule).select(
        "doc.doc_id", _remaining_text().alias("text"), removed
    )


def strip_boilerplate(
    docs: DataFrame, rule: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """All rows and columns of ``docs``, with the ``text`` that :func:`find_boilerplate` leaves."""
    rows = _with_removed_lines(docs, rule).select(
        struct("doc.*").withField("text", _remaining_text()).alias("row")
    )
    return rows.select("row.*")
