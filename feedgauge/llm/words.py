"""Splitting documents into words with built-in functions only."""

from __future__ import annotations

import string
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    explode,
    get,
    length,
    lit,
    lower,
    octet_length,
    sequence,
    translate,
    when,
)

from feedgauge.llm.tables import text_key

HEAD_POSITION = -1
# Every ASCII character but the digits and the lower-case letters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def tokenize(text: str) -> Column:
    """The runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case. Null has no words."""
    whole = coalesce(text, lit(""))
    # lower() is much the faster, but would fold accented capitals too.
    folded = when(octet_length(whole) == length(whole), lower(whole)).otherwise(
        translate(whole, string.ascii_uppercase, string.ascii_lowercase)
    )
    return array_remove(F.split(folded, _SEPARATORS), "")


def explode_word_positions(docs: DataFrame) -> DataFrame:
    """A row per document and word ``position``, with the document key, ``n_words`` and all its ``words``.

    Each input row also gets the position ``HEAD``, which has no word and stands for the row itself, so
    one scan yields both the findings and the list of documents. Drop ``words`` before any shuffle.
    """
    # The one-element explode keeps the optimizer from repeating the split in every expression that uses it.
    split = docs.select(
        "doc_id", text_key(), explode(array(tokenize("text"))).alias("words")
    )
    positions = explode(sequence(lit(HEAD_POSITION), F.size("words") - 1))
    return split.select(
        "*", F.size("words").cast("long").alias("n_words"), positions.alias("position")
    )


def slice_words(start: str, count: int) -> list[Column]:
    """``count`` consecutive entries of ``words`` from the zero-based ``start``, null outside the text."""
    return [get("words", col(start) + ahead) for ahead in range(count)]


def required_overlap(size: Column, containment: float) -> Column:
    """How many of a set's ``size`` members make up the share ``containment``, free of rounding errors."""
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    share = Fraction(containment).limit_denominator(10_000)
    return ceil(size.cast("long") * share.numerator / share.denominator).cast("int")
