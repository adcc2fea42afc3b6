"""Predicates that classify stops. Matching is exact, so spelling variants match no category."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted reason categories, as the production system spells them.
PLANNED = "Planejada"
UNPLANNED = "Não planejada"

SERVICE_REASON_ID = "D100"
BREAKDOWN_THRESHOLD_MINUTES = 30


def is_planned() -> Column:
    """Check whether the stop's reason category is planned."""
    return F.col("reason_category") == PLANNED


def is_unplanned() -> Column:
    """Check whether the stop's reason category is unplanned."""
    return F.col("reason_category") == UNPLANNED


def is_breakdown() -> Column:
    """Check whether the stop is unplanned and lasted at least 30 minutes."""
    return is_unplanned() & (F.col("duration_min") >= BREAKDOWN_THRESHOLD_MINUTES)


def is_service() -> Column:
    """Check whether the stop is the machine's periodic service."""
    return F.col("reason_id") == SERVICE_REASON_ID


def has_invalid_duration() -> Column:
    """Check whether the stop's duration is null or less than one minute."""
    return F.col("duration_min").isNull() | (F.col("duration_min") < 1)
