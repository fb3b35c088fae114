"""View, like and message event definitions. Strings are matched exactly and duplicate rows are counted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_divide

VIEW = "view"
LIKE = "like"

IS_VIEW = f"action <=> '{VIEW}'"
IS_LIKE = f"action <=> '{LIKE}'"
IS_DELIVERED = "receiver_id IS NOT NULL"


def is_view() -> Column:
    """Return whether a feed event is a view; never null."""
    return expr(IS_VIEW)


def is_like() -> Column:
    """Return whether a feed event is a like; never null."""
    return expr(IS_LIKE)


def is_delivered() -> Column:
    """Return whether a message was delivered. Failed sends have a null ``receiver_id``."""
    return expr(IS_DELIVERED)


def views_and_likes() -> list[Column]:
    """Return the ``views`` and ``likes`` count aggregates for feed events."""
    return [
        expr(f"count_if({IS_VIEW}) AS views"),
        expr(f"count_if({IS_LIKE}) AS likes"),
    ]


def ctr() -> Column:
    """Compute CTR as ``likes / views``, or null when there are no views."""
    return try_divide("likes", "views")
