"""Dashboard cross-filtering: a filter on any dimension applies to both fact tables.

Stop reason filters apply to stops, and all other filters apply to runs. Each fact table then
filters the other by run id, regardless of the machine and date recorded on the stop. A row is
counted once even if it has multiple matches.
"""

import operator
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.functions.arithmetic import total
from millgauge.functions.calendar import day_attributes
from millgauge.functions.measures import mean_measure
from millgauge.jobs import job
from millgauge.operators.joins import with_match_flag, lookup, materialize_distinct_keys
from millgauge.operators.rows import drop_null_rows, label_rows, union_by_name
from millgauge.operators.runs import measured_runs
from millgauge.plans.marts import MART_COLUMNS
from millgauge.sources.literals import create_literal_df
from millgauge.sources.plant import Plant, Source
from millgauge.sources.schemas import RUN_COLUMNS, SOURCE_COLUMNS, STOP_COLUMNS

MasterReader = Callable[[str], DataFrame]

# Columns of each master table, join key first. Shift filters always use the run's shift.
_RUN_MASTERS = {
    name: list(SOURCE_COLUMNS[name]) for name in ("machines", "products", "shifts")
}
_RUN_MASTERS["operators"] = ["operator_id", "operator_name"]
_STOP_MASTERS = {"downtime_reasons": list(SOURCE_COLUMNS["downtime_reasons"])}

# Filterable columns and their data types.
FILTER_COLUMNS = {
    name: dtype
    for mart, columns in MART_COLUMNS.items()
    for name, dtype in columns.items()
    if mart.startswith("dim_")
}


class Selection:
    """Filters on dimension columns, each with one or more values, combined with AND.

    Example: ``Selection(is_weekend=True, shift_id=["SB", "SC"])``. An empty list keeps all rows,
    strings match exactly, and null never matches. ``first_date`` and ``last_date`` are inclusive
    bounds on the production date.
    """

    def __init__(
        self, first_date: date | None = None, last_date: date | None = None, **values
    ):
        if unknown := values.keys() - FILTER_COLUMNS.keys():
            raise ValueError(f"No dimension has a column {', '.join(sorted(unknown))}.")
        self.first_date = first_date
        self.last_date = last_date
        self.values: dict[str, list] = {}
        for name, value in values.items():
            is_collection = isinstance(value, Collection) and not isinstance(value, str)
            if allowed_values := list(value) if is_collection else [value]:
                self.values[name] = allowed_values

    def filters(self, columns: Iterable[str]) -> list[Column]:
        """Return a predicate for each of ``columns`` that this selection filters on."""
        return [
            F.col(name).isin(self.values[name])
            for name in columns
            if name in self.values
        ]

    def date_filters(self) -> list[Column]:
        """Return predicates on ``production_date`` that need no join with the date dimension."""
        day = F.col("production_date")
        names = self.values.keys() & MART_COLUMNS["dim_dates"].keys()
        bounds = ((operator.ge, self.first_date), (operator.le, self.last_date))
        attr_filters = [
            day_attributes(day)[name].isin(self.values[name]) for name in sorted(names)
        ]
        return attr_filters + [
            compare(day, bound) for compare, bound in bounds if bound
        ]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND. The result is true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


# Selections bookmarked on the dashboard's front page.
SAVED_SELECTIONS = {
    "all": Selection(),
    "machine": Selection(machine_id=["MC000000"]),
    "shift_period": Selection(
        shift_id=["SB", "SC"], first_date=date(2024, 1, 1), last_date=date(2024, 3, 31)
    ),
    "category": Selection(product_category=["Tubos"]),
    "combined": Selection(
        production_line=["Setor Comum"],
        shift_name=["Vigília"],
        product_id=["PR0000000"],
        first_date=date(2023, 1, 1),
        last_date=date(2023, 12, 31),
    ),
}


def _add_linked_filters(
    df: DataFrame,
    filters: Sequence[list[Column]],
    linked_df: DataFrame,
    linked_filters: Sequence[list[Column]],
    key: str,
) -> tuple[DataFrame, list[list[Column]]]:
    """Extend each selection's ``filters`` to require a match on ``key`` in ``linked_df``.

    The matching row must satisfy the selection's ``linked_filters``. All selections share one
    join, with one flag column each. The join is skipped if there are no linked filters.
    """
    flags = {
        i: f"_{key}_picked_{i}"
        for i, conditions in enumerate(linked_filters)
        if conditions
    }
    if flags:
        exprs = {flag: all_of(linked_filters[i]) for i, flag in flags.items()}
        matches = linked_df.filter(reduce(operator.or_, exprs.values())).groupBy(key)
        df = lookup(
            df,
            matches.agg(*(F.bool_or(exprs[flag]).alias(flag) for flag in exprs)),
            key,
        )
    return df, [
        [*conds, F.col(flags[i])] if i in flags else conds
        for i, conds in enumerate(filters)
    ]


def _add_master_filters(
    df: DataFrame,
    filters: Sequence[list[Column]],
    masters: Mapping[str, Sequence[str]],
    read_master: MasterReader,
    selections: Collection[Selection],
) -> tuple[DataFrame, Sequence[list[Column]]]:
    """Add each selection's filters on the ``masters`` tables.

    Key filters apply directly to ``df``, so ids missing from a master table can still match.
    """
    for master, (key, *attributes) in masters.items():
        filters = [
            [*conds, *selection.filters([key])]
            for conds, selection in zip(filters, selections)
        ]
        if any(
            attr_filters := [selection.filters(attributes) for selection in selections]
        ):
            df, filters = _add_linked_filters(
                df, filters, read_master(master), attr_filters, key
            )
    return df, filters


def cross_filter(
    runs: DataFrame,
    stops: DataFrame,
    read_master: MasterReader,
    selections: Mapping[str, Selection],
) -> tuple[DataFrame, DataFrame]:
    """Return the filtered runs and stops, with one copy of each row per matching ``selection``.

    ``read_master`` loads a master table by name. Additional selections add no scans or joins.
    """
    specs = selections.values()
    date_filters = [selection.date_filters() for selection in specs]
    runs, run_filters = _add_master_filters(
        runs, date_filters, _RUN_MASTERS, read_master, specs
    )
    stops, stop_filters = _add_master_filters(
        stops, [[]] * len(specs), _STOP_MASTERS, read_master, specs
    )
    facts = (
        _add_linked_filters(runs, run_filters, stops, stop_filters, "run_id"),
        _add_linked_filters(stops, stop_filters, runs, run_filters, "run_id"),
    )
    return tuple(
        label_rows(df, "selection", dict(zip(selections, map(all_of, conditions))))
        for df, conditions in facts
    )


def select(spark: SparkSession, source: Source, selection: Selection) -> Source:
    """Return the source tables with runs and stops filtered by ``selection``, for use in any job.

    An empty selection returns the source unchanged, including stops with no matching run.
    """
    if not (selection.values or selection.date_filters()):
        return source
    plant = Plant(spark, source)
    facts = {
        "production_runs": plant.checked("production_runs", RUN_COLUMNS),
        "downtime_events": plant.checked("downtime_events", STOP_COLUMNS),
    }
    filtered = cross_filter(*facts.values(), plant.table, {"chosen": selection})
    return plant.tables() | {
        name: df.select(*facts[name].columns) for name, df in zip(facts, filtered)
    }


def summarize_selections(
    plant: Plant, selections: Mapping[str, Selection]
) -> DataFrame:
    """Return one row of run and stop metrics per selection, aggregating stops before any join."""
    by_reason = any(
        sel.filters(_STOP_MASTERS["downtime_reasons"]) for sel in selections.values()
    )
    stop_totals = plant.stops.groupBy(
        ["run_id", "reason_id"] if by_reason else ["run_id"]
    ).agg(F.count("*").alias("n_stops"), F.sum("duration_min").alias("downtime_min"))
    runs = measured_runs(plant.runs, plant.machines)
    filtered_runs, filtered_stops = cross_filter(
        runs, stop_totals, plant.table, selections
    )
    names = create_literal_df(
        plant.spark, {"selection": "string"}, [(name,) for name in selections]
    )
    return (
        union_by_name(
            [names, filtered_runs.withColumn("is_run", F.lit(True)), filtered_stops]
        )
        .groupBy("selection")
        .agg(
            F.count("is_run").alias("n_runs"),
            total("total_count").alias("total_count"),
            mean_measure("oee").alias("mean_oee"),
            total("n_stops").alias("n_stops"),
            total("downtime_min").alias("downtime_min"),
        )
    )


@job
def filtered_slice(
    spark: SparkSession,
    source: Source,
    selections: Mapping[str, Selection] | None = None,
) -> DataFrame:
    """Summarize the cross-filtered runs and stops for each dashboard selection."""
    return summarize_selections(Plant(spark, source), selections or SAVED_SELECTIONS)


@job
def reason_selection_states(
    spark: SparkSession, source: Source, reason_id: str = "D207"
) -> DataFrame:
    """Report which machines, products, operators and shifts are associated with a stop reason.

    A value is ``possible`` if it occurs in a run that stopped for that reason, else ``excluded``.
    """
    plant = Plant(spark, source)
    masters = {
        "machine_id": plant.machines,
        "product_id": plant.products,
        "operator_id": plant.operators,
        "shift_id": plant.shifts,
    }
    run_ids = materialize_distinct_keys(
        plant.stops.filter(F.col("reason_id") == reason_id), "run_id"
    )
    runs = with_match_flag(plant.runs, run_ids, "run_id", "is_associated")
    # Null out unmatched run ids so those rows aggregate to one row per value before the shuffle.
    masked_runs = runs.withColumn(
        "run_id", F.when(F.col("is_associated"), F.col("run_id"))
    )
    values = union_by_name(
        [masked_runs.unpivot("run_id", list(masters), "field_name", "field_value")]
        + [
            df.unpivot([], field, "field_name", "field_value")
            for field, df in masters.items()
        ]
    )
    counts = (
        drop_null_rows(values, "field_value")
        .groupBy("field_name", "field_value")
        .agg(F.count_distinct("run_id").alias("n_runs"))
    )
    state = F.when(F.col("n_runs") > 0, "possible").otherwise("excluded")
    return counts.withColumn("selection_state", state)
