"""Date and timestamp helpers, independent of the session's time zone and locale."""

from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from millgauge.functions.arithmetic import ColumnOrName, as_column

MICROS_PER_HOUR = 3_600_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Month display names for the plant's dashboards, in calendar order.
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)


def month_start(date_col: ColumnOrName) -> Column:
    """Return the first day of the month, a cheaper grouping key than :func:`year_month`."""
    return F.trunc(date_col, "month")


def week_start(date_col: ColumnOrName) -> Column:
    """Return the Monday on or before ``date_col``."""
    return F.trunc(date_col, "week")


def year_month(date_col: ColumnOrName) -> Column:
    """Format the date as ``yyyy-MM``."""
    return F.substring_index(as_column(date_col).cast("string"), "-", 2)


def month_number(date_col: ColumnOrName) -> Column:
    """Return a month index in which consecutive calendar months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col)


def month_sequence(start_date: Column, end_date: Column) -> Column:
    """Return the first day of each month from ``start_date``'s month through ``end_date``'s."""
    offsets = F.sequence(F.lit(0), month_number(end_date) - month_number(start_date))
    return F.transform(
        offsets, lambda offset: F.add_months(month_start(start_date), offset)
    )


def month_name(date_col: ColumnOrName) -> Column:
    """Return the month's display name."""
    return F.element_at(F.lit(list(MONTH_NAMES)), F.month(date_col))


def day_of_week(date_col: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(date_col) - 1


def is_weekend(date_col: ColumnOrName) -> Column:
    """Check whether the date is a Saturday or Sunday; null if the date is null."""
    return day_of_week(date_col).isin(0, 6)


def day_attributes(date_col: ColumnOrName) -> dict[str, Column]:
    """Return the calendar dimension attributes for ``date_col``, keyed by column name."""
    return {
        "date_day": as_column(date_col),
        "year": F.year(date_col).cast("bigint"),
        "month": F.month(date_col).cast("bigint"),
        "day": F.day(date_col).cast("bigint"),
        "year_month": year_month(date_col),
        "month_name": month_name(date_col),
        "day_of_week": day_of_week(date_col).cast("bigint"),
        "is_weekend": is_weekend(date_col),
    }


def time_slot(instant: ColumnOrName, hours: int) -> Column:
    """Return the epoch-based index of the ``hours``-wide time bucket containing ``instant``."""
    micros = F.unix_micros(instant)
    bucket_width = F.lit(hours * MICROS_PER_HOUR)
    return F.call_function("div", micros - F.pmod(micros, bucket_width), bucket_width)


def utc_date(instant: ColumnOrName) -> Column:
    """Return the date of ``instant`` in UTC."""
    return F.date_from_unix_date(time_slot(instant, 24).cast("int"))


def epoch_micros(instant: datetime) -> int:
    """Convert a timezone-aware datetime to microseconds since the epoch."""
    return (instant - EPOCH) // datetime.resolution


def exported_between(start: int | None, end: int | None) -> Column:
    """Check whether ``exported_at`` is in ``[start, end)`` (epoch micros); None is unbounded."""
    in_range = F.lit(True)
    if start is not None:
        in_range &= F.col("exported_at") >= F.timestamp_micros(F.lit(start))
    if end is not None:
        in_range &= F.col("exported_at") < F.timestamp_micros(F.lit(end))
    return in_range


def export_period_filters(cutoffs: Sequence[datetime]) -> list[Column]:
    """Return filters that split exports into ``[start, end)`` periods at ascending ``cutoffs``."""
    bounds = (None, *map(epoch_micros, cutoffs), None)
    return [exported_between(start, end) for start, end in pairwise(bounds)]
