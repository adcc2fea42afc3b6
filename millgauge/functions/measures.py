"""Overall equipment effectiveness (OEE) and its three components.

Each measure is rounded to four decimals, so it is an integer number of basis points. Means sum
basis points rather than doubles, which makes the sum exact and independent of partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millgauge.functions.arithmetic import ColumnOrName, as_column, safe_divide

BASIS_POINTS_PER_UNIT = 10_000
TARGET_OEE = 0.85
COMPONENTS = ("availability", "performance", "quality")
MEASURES = (*COMPONENTS, "oee")

# SQL expressions for the unrounded components. Availability exceeds 1 when there is overtime.
_AVAILABILITY = "try_divide(run_time_min, planned_time_min)"
_PERFORMANCE = (
    "try_divide(total_count, try_divide(run_time_min * 60D, ideal_cycle_time_sec))"
)
_QUALITY = "try_divide(good_count, total_count)"


def round_measure(sql_expr: str) -> Column:
    """Round to four decimals by rounding ``sql_expr * 10000`` half away from zero.

    Spark's ``round`` uses the value's shortest decimal representation instead, which gives a
    different last digit for ratios such as 57/800, and is far slower.
    """
    scaled = f"(({sql_expr}) * {BASIS_POINTS_PER_UNIT}D)"
    is_tie = f"abs({scaled} - rint({scaled})) = 0.5D"
    # Adding zero normalizes -0.0 to 0.0.
    return F.expr(
        f"if({is_tie}, {scaled} + sign({scaled}) / 2, rint({scaled})) / {BASIS_POINTS_PER_UNIT}D + 0D"
    )


def availability() -> Column:
    """Return the ratio of run time to planned time."""
    return round_measure(_AVAILABILITY)


def performance() -> Column:
    """Return the ratio of actual to ideal output, capped at 1 and defaulting to 1 if undefined."""
    return F.least(round_measure(_PERFORMANCE), F.lit(1.0))


def quality() -> Column:
    """Return the ratio of good count to total count."""
    return round_measure(_QUALITY)


def oee() -> Column:
    """Return the product of the three already rounded component columns."""
    return round_measure("availability * performance * quality")


def speed_ratio() -> Column:
    """Return raw performance, with no rounding, cap or default."""
    return F.expr(
        "try_divide(double(total_count) * ideal_cycle_time_sec, run_time_min * 60D)"
    )


def _is_ratio_defined(dividend: str, divisor: str) -> Column:
    return F.expr(
        f"{dividend} IS NOT NULL AND {divisor} IS NOT NULL AND {divisor} != 0"
    )


def has_availability() -> Column:
    """Check whether a run's availability is defined."""
    return _is_ratio_defined("run_time_min", "planned_time_min")


def has_quality() -> Column:
    """Check whether a run's quality is defined."""
    return _is_ratio_defined("good_count", "total_count")


def is_scored() -> Column:
    """Check whether a run's OEE is defined, using source columns to allow predicate pushdown."""
    return has_availability() & has_quality()


def has_scrap_rate() -> Column:
    """Check whether a run's counts give a scrap rate between 0 and 1."""
    return F.expr("total_count > 0 AND scrap_count >= 0 AND scrap_count <= total_count")


def points(measure: str) -> Column:
    """Convert a rounded measure (column name or SQL expression) to integer basis points."""
    return F.expr(f"bigint(rint(({measure}) * {BASIS_POINTS_PER_UNIT}D))")


def mean_from_basis_points(
    total_points: ColumnOrName = "oee_points", count: ColumnOrName = "n_scored"
) -> Column:
    """Compute a measure's mean from its sum in basis points and its value count."""
    return safe_divide(total_points, as_column(count) * float(BASIS_POINTS_PER_UNIT))


def mean_measure(measure: str) -> Column:
    """Aggregate: compute the unrounded mean of a measure's non-null values."""
    return mean_from_basis_points(F.sum(points(measure)), F.expr(f"count({measure})"))


def mean_measures(measures: tuple[str, ...] = MEASURES) -> list[Column]:
    """Return a ``mean_<measure>`` aggregate for each of ``measures``."""
    return [mean_measure(name).alias(f"mean_{name}") for name in measures]


def oee_partial_aggregates() -> list[Column]:
    """Return the additive partial aggregates for mean OEE: ``oee_points`` and ``n_scored``."""
    return [F.sum(points("oee")).alias("oee_points"), F.count("oee").alias("n_scored")]


def meets_target(target: float = TARGET_OEE) -> Column:
    """Check whether the exact mean from :func:`oee_partial_aggregates` is at least ``target``.

    The result is null if there are no scored runs.
    """
    is_on_target = F.col("oee_points") >= F.col("n_scored") * round(
        target * BASIS_POINTS_PER_UNIT
    )
    return F.when(F.col("n_scored") > 0, is_on_target)
