"""Tests for the OEE measures and star schema against hand-calculated results."""

from datetime import date

import duckdb
from pyspark.sql import functions as F

from millgauge.functions.categories import PLANNED, UNPLANNED
from millgauge.functions.measures import MEASURES, round_measure
from millgauge.operators.stops import DOWNTIME_COLUMNS
from millgauge.plans.marts import dim_dates, dim_operators, fct_downtime, fct_production
from tests.comparison import assert_rows
from tests.plants import run, stop

# (planned minutes, run minutes, cycle seconds, total count, good count), then expected MEASURES.
WORKED_EXAMPLES = {
    "performance on a half": (
        (480, 400, 27, 746, 537),
        (0.8333, 0.8393, 0.7198, 0.5034),
    ),
    "oee just under a half": ((480, 420, 0, 794, 659), (0.875, 1.0, 0.83, 0.7262)),
    "faster than ideal": ((480, 444, 5, 5541, 3934), (0.925, 1.0, 0.71, 0.6567)),
    "no cycle time": ((480, 240, None, 100, 50), (0.5, 1.0, 0.5, 0.25)),
    "nothing planned": ((0, 240, 12, 600, 600), (None, 0.5, 1.0, None)),
    "never started": ((480, 0, 12, 0, 0), (0.0, 1.0, None, None)),
    "overtime": ((480, 500, 12, 2500, 2500), (1.0417, 1.0, 1.0, 1.0417)),
    "negative half": ((480, 480, None, 32, -1), (1.0, 1.0, -0.0313, -0.0313)),
    "all missing": ((None, None, 12, None, None), (None, 1.0, None, None)),
}


def test_measures_match_worked_examples(spark, plant_dir):
    machines, runs = [], []
    for name, (
        (planned_min, run_min, cycle_sec, total, good),
        _,
    ) in WORKED_EXAMPLES.items():
        durations = {"planned_time_min": planned_min, "run_time_min": run_min}
        machines.append((name, None, None, cycle_sec))
        runs.append(
            run(name, machine_id=name, total_count=total, good_count=good, **durations)
        )
    fact_df = fct_production(spark, plant_dir(machines=machines, production_runs=runs))
    actual = {
        row.run_id: row[1:] for row in fact_df.select("run_id", *MEASURES).collect()
    }
    assert actual == {name: measures for name, (_, measures) in WORKED_EXAMPLES.items()}


def test_round_measure_matches_duckdb(spark):
    rounded_ratio = round_measure("(id % 1000 - 200) / (id div 1000 + 1)")
    actual = spark.range(1_000_000).select(rounded_ratio).toArrow()[0].to_pylist()
    expected = duckdb.sql(
        "SELECT round((i % 1000 - 200) / (i // 1000 + 1), 4) FROM range(1000000) t (i) ORDER BY i"
    )
    assert actual == [value for (value,) in expected.fetchall()]


def test_downtime_is_split_by_exact_category_without_join_fanout(spark, plant_dir):
    source = plant_dir(
        downtime_reasons=[
            ("P", "", PLANNED),
            ("U", "", UNPLANNED),
            ("X", "", PLANNED.lower()),
        ],
        production_runs=[
            run("quiet"),
            run("mixed"),
            run("mixed"),
            run("unclear"),
            run(None),
        ],
        downtime_events=[
            stop(run_id="mixed", reason_id="P", duration_min=10),
            stop(run_id="mixed", reason_id="U", duration_min=20),
            stop(run_id="mixed", reason_id="U", duration_min=None),
            stop(run_id="unclear", reason_id="X", duration_min=5),
            stop(run_id="unclear", reason_id="unlisted", duration_min=7),
            stop(run_id="never exported"),
            stop(run_id=None),
        ],
    )
    assert_rows(
        fct_production(spark, source).select("run_id", *DOWNTIME_COLUMNS),
        [
            ("quiet", 0, 0, 0),
            ("unclear", 12, 0, 0),
            (None, 0, 0, 0),
            *[("mixed", 30, 10, 20)] * 2,
        ],
    )
    assert_rows(
        fct_downtime(spark, source).agg(F.count("*"), F.sum("duration_min")), [(7, 62)]
    )


def test_dim_dates_fills_gaps_and_ignores_stop_dates(spark, plant_dir):
    days = (date(2024, 2, 29), date(2024, 3, 3), None)
    source = plant_dir(
        production_runs=[run(production_date=day) for day in days],
        downtime_events=[stop(production_date=date(2020, 1, 1))],
    )
    assert_rows(
        dim_dates(spark, source),
        [
            (date(2024, 2, 29), 2024, 2, 29, "2024-02", "Fevereiro", 4, False),
            (date(2024, 3, 1), 2024, 3, 1, "2024-03", "Março", 5, False),
            (date(2024, 3, 2), 2024, 3, 2, "2024-03", "Março", 6, True),
            (date(2024, 3, 3), 2024, 3, 3, "2024-03", "Março", 0, True),
        ],
    )


def test_dim_operators_preserves_duplicate_and_unmatched_rows(spark, plant_dir):
    operators = [
        ("W1", "Alex", "SA"),
        ("W1", "Alex", "SA"),
        ("W1", "Alex", "sa"),
        (None,) * 3,
    ]
    result = dim_operators(spark, plant_dir(operators=operators))
    shift_names = ["Early", "Early", None, None]
    assert_rows(result, [(*row, name) for row, name in zip(operators, shift_names)])
