"""Format verdicts for display. The expressions expect the columns of a verdict row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders for missing values.
NO_TITLE = "Unknown"
NO_VALUE = "N/A"
NO_DIMENSION = "unknown"

# Template and labels for the judging log.
LOG_ENTRY = "%s: %s (confidence: %s)\nRationale: %s%s\n\n"
LOG_REMEDY = "\nPenance: "
LOG_FLAGGED = "Canceled"
LOG_UNFLAGGED = "Not Canceled"


def verdict_status() -> Column:
    """Return the display status: ``flagged``, else ``warning`` with a remedy, else ``clear``."""
    has_remedy = F.col("penance").isNotNull()
    return (
        F.when(F.col("canceled"), "flagged")
        .when(has_remedy, "warning")
        .otherwise("clear")
    )


def dimension_label() -> Column:
    """Return the verdict's dimension for reports, defaulting to ``NO_DIMENSION``."""
    return F.coalesce("dimension", F.lit(NO_DIMENSION))


def render_verdict() -> Column:
    """Format a verdict as a judging log entry. Only flagged verdicts include the remedy."""
    confidence = F.col("confidence")
    remedy = F.when(F.col("canceled"), F.concat(F.lit(LOG_REMEDY), "penance"))
    return F.format_string(
        LOG_ENTRY,
        "title",
        F.when(F.col("canceled"), LOG_FLAGGED).otherwise(LOG_UNFLAGGED),
        F.when(confidence.isNull(), NO_VALUE).otherwise(
            F.format_string("%.2f", confidence)
        ),
        F.coalesce("rationale", F.lit(NO_VALUE)),
        F.coalesce(remedy, F.lit("")),
    )
