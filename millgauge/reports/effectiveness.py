"""OEE reports for the whole plant and by machine, shift and product.

The measures depend only on a run and its machine's cycle time, so these reports do not read the
stops and shuffle only partial aggregates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions.arithmetic import (
    ratio_sort_key,
    is_smaller_ratio,
    safe_divide,
    total,
)
from millgauge.functions.calendar import is_weekend
from millgauge.functions.measures import (
    COMPONENTS,
    MEASURES,
    TARGET_OEE,
    mean_measures,
    mean_from_basis_points,
    meets_target,
    oee_partial_aggregates,
    points,
)
from millgauge.jobs import job
from millgauge.operators.joins import lookup, with_global_aggregates
from millgauge.operators.ordering import Ordering
from millgauge.operators.runs import measured_runs
from millgauge.sources.folders import materialize
from millgauge.sources.plant import Plant, Source

MEAN_COLUMNS = tuple(f"mean_{name}" for name in MEASURES)


def _ratio_of_sums(numerator: Column, denominator: Column) -> Column:
    """Return ``sum(numerator) / sum(denominator)`` over the rows where both are non-null."""
    both_non_null = numerator.isNotNull() & denominator.isNotNull()
    return safe_divide(
        *(
            F.sum(F.when(both_non_null, value.cast("double")))
            for value in (numerator, denominator)
        )
    )


def compute_plant_kpis(runs: DataFrame) -> DataFrame:
    """Aggregate runs that include the OEE measures into a single row of plant KPIs.

    The ``mean_`` columns weight every run equally. The ``weighted_`` columns are ratios of summed
    minutes and piece counts, so longer runs carry more weight. Runs whose performance defaults to 1
    are excluded from ``weighted_performance``.
    """
    run_time = F.col("run_time_min")
    total_count = F.col("total_count")
    ideal_cycle_time = F.col("ideal_cycle_time_sec")
    ideal_seconds = F.when(
        ideal_cycle_time > 0, total_count.cast("double") * ideal_cycle_time
    )
    raw_performance = _ratio_of_sums(
        ideal_seconds, F.when(run_time > 0, run_time * 60.0)
    )
    kpis = runs.agg(
        F.count("*").alias("n_runs"),
        F.count("oee").alias("n_scored"),
        *mean_measures(),
        _ratio_of_sums(run_time, F.col("planned_time_min")).alias(
            "weighted_availability"
        ),
        F.when(raw_performance > 1, 1.0)
        .otherwise(raw_performance)
        .alias("weighted_performance"),
        _ratio_of_sums(F.col("good_count"), total_count).alias("weighted_quality"),
    )
    availability, performance, quality = (
        F.col(f"weighted_{name}") for name in COMPONENTS
    )
    return kpis.withColumn("weighted_oee", availability * performance * quality)


def compare_machines_to_target(
    runs: DataFrame, machines: DataFrame, target: float = TARGET_OEE
) -> DataFrame:
    """Compare measured runs with the OEE target per machine, including idle and unknown machines."""
    machine_stats = runs.groupBy("machine_id").agg(
        F.count("*").alias("n_runs"),
        *mean_measures(),
        *oee_partial_aggregates(),
        F.count_if(F.col("oee") >= target).alias("n_at_target"),
    )
    return machines.join(machine_stats, "machine_id", "full").select(
        "machine_id",
        "machine_name",
        "production_line",
        F.coalesce("n_runs", F.lit(0)).alias("n_runs"),
        *MEAN_COLUMNS,
        meets_target(target).alias("meets_target"),
        safe_divide("n_at_target", "n_scored").alias("share_at_target"),
    )


def find_machines_below_plant_mean(runs: DataFrame, machines: DataFrame) -> DataFrame:
    """Return known machines whose mean OEE is below that of all measured runs, ranked worst first."""
    agg_exprs = {f"{name}_points": F.sum(points(name)) for name in MEASURES}
    agg_exprs |= {f"n_{name}": F.count(name) for name in MEASURES}
    aliased_exprs = [expr.alias(name) for name, expr in agg_exprs.items()]
    machine_totals = materialize(runs.groupBy("machine_id").agg(*aliased_exprs))

    def compute_mean(measure: str, prefix: str = "") -> Column:
        return mean_from_basis_points(
            f"{prefix}{measure}_points", f"{prefix}n_{measure}"
        )

    def is_below_plant_mean(measure: str) -> Column:
        machine_ratio = (f"{measure}_points", f"n_{measure}")
        plant_ratio = (f"plant_{measure}_points", f"plant_n_{measure}")
        return is_smaller_ratio(machine_ratio, plant_ratio)

    with_sort_key = machine_totals.withColumn(
        "exact_oee", ratio_sort_key("oee_points", "n_oee")
    )
    oee_ordering = Ordering.of(with_sort_key, [], ["exact_oee", "machine_id"])
    plant_agg_exprs = {f"plant_{name}": F.sum(name) for name in agg_exprs}
    with_plant_totals = with_global_aggregates(
        with_sort_key.join(machines, "machine_id"), machine_totals, **plant_agg_exprs
    )
    n_weak_components = sum(
        F.when(is_below_plant_mean(name), 1).otherwise(0) for name in COMPONENTS
    )
    below_mean_machines = with_plant_totals.filter(is_below_plant_mean("oee")).select(
        "machine_id",
        "machine_name",
        *(compute_mean(name).alias(f"mean_{name}") for name in MEASURES),
        compute_mean("oee", prefix="plant_").alias("plant_oee"),
        n_weak_components.cast("bigint").alias("n_weak_components"),
        "exact_oee",
    )
    return oee_ordering.with_rank(below_mean_machines, "worst_rank").drop("exact_oee")


@job
def kpi_overall(spark: SparkSession, source: Source) -> DataFrame:
    """Compute plant-wide OEE and its components, as per-run means and as weighted metrics."""
    plant = Plant(spark, source)
    return compute_plant_kpis(measured_runs(plant.runs, plant.machines))


@job
def oee_by_machine(
    spark: SparkSession, source: Source, target: float = TARGET_OEE
) -> DataFrame:
    """Compare each machine's OEE with the target."""
    plant = Plant(spark, source)
    machines = plant.machines
    return compare_machines_to_target(
        measured_runs(plant.runs, machines), machines, target
    )


@job
def bottleneck_machines(spark: SparkSession, source: Source) -> DataFrame:
    """Rank machines with OEE below the plant mean and count their below-average components."""
    plant = Plant(spark, source)
    machines = plant.machines
    return find_machines_below_plant_mean(measured_runs(plant.runs, machines), machines)


@job
def oee_by_shift(spark: SparkSession, source: Source) -> DataFrame:
    """Compare OEE across shifts, split by weekday and weekend.

    A night shift is attributed entirely to its start date.
    """
    plant = Plant(spark, source)
    shift_stats = (
        measured_runs(plant.runs, plant.machines)
        .groupBy("shift_id", is_weekend("production_date").alias("is_weekend"))
        .agg(F.count("*").alias("n_runs"), *mean_measures())
    )
    enriched = lookup(shift_stats, plant.shifts, "shift_id")
    return enriched.select(
        "shift_id", "is_weekend", "shift_name", "n_runs", *MEAN_COLUMNS
    )


@job
def oee_by_product(spark: SparkSession, source: Source) -> DataFrame:
    """Compare output, scrap and OEE across products, including unknown product ids."""
    plant = Plant(spark, source)
    product_stats = (
        measured_runs(plant.runs, plant.machines)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("n_runs"),
            total("total_count").alias("total_count"),
            total("scrap_count").alias("scrap_count"),
            *mean_measures(),
        )
    )
    products = plant.products
    enriched = product_stats.join(products, "product_id", "left")
    return enriched.select(
        *products.columns, "n_runs", "total_count", "scrap_count", *MEAN_COLUMNS
    )
