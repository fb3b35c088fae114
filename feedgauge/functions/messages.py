"""Message templates for digests and alerts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, format_string, lit, when


def _format_percent(text: Column) -> Column:
    return coalesce(concat(text, lit("%")), lit("n/a"))


def feed_digest() -> Column:
    """Format a row of daily feed metrics as a digest message."""
    return format_string(
        "Feed on %s\nDAU: %d\nViews: %d\nLikes: %d\nCTR: %s",
        col("event_date").cast("string"),
        "dau",
        "views",
        "likes",
        _format_percent(col("ctr").cast("string")),
    )


def audience_digest() -> Column:
    """Format the audience overlap counts as a digest message."""
    return format_string(
        "App audience\nAll users: %d\nFeed users: %d\nFeed only: %d\nMessenger only: %d\nBoth services: %d",
        "all_users",
        "feed_users",
        "feed_only",
        "message_only",
        "both_services",
    )


def alert_text() -> Column:
    """Format the alert message for a metric value outside its expected range."""
    deviation_pct = when(
        col("deviation").isNotNull(), format_string("%.2f", col("deviation") * 100)
    )
    return format_string(
        "Metric %s left its usual range\nValue: %.2f\nDeviation from the previous value: %s",
        "metric",
        "value",
        _format_percent(deviation_pct),
    )
