"""Tests for reports and models on small inputs with hand-calculated expected results."""

from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from millgauge.models.drift import oee_drift_alarms
from millgauge.models.groups import frequent_reason_sets
from millgauge.plans.marts import dim_dates, fct_production
from millgauge.reports.comparisons import operator_scorecard
from millgauge.reports.cube import oee_cube
from millgauge.reports.effectiveness import bottleneck_machines, kpi_overall
from millgauge.reports.estimates import approx_kpi_preview
from millgauge.reports.losses import loss_waterfall
from millgauge.reports.sequences import changeover_matrix
from millgauge.reports.trends import monthly_trend
from millgauge.sources.plant import MissingSourceError
from tests.comparison import assert_rows
from tests.plants import DAY, VALID_MASTERS, run, make_run_with_oee, stop, write_rows


def test_bottleneck_oee_is_strictly_below_plant_average(spark, plant_dir):
    runs = [
        make_run_with_oee(0.6),
        make_run_with_oee(0.7, machine_id="M2"),
        make_run_with_oee(0.8, machine_id=None),
    ]
    actual = bottleneck_machines(spark, plant_dir(production_runs=runs))
    assert_rows(actual, [("M1", "Press", 1.0, 1.0, 0.6, 0.6, 0.7, 1, 1)])


def test_monthly_trend_includes_idle_months_and_excludes_null_dates(spark, plant_dir):
    runs = [
        run(production_date=date(2024, 1, 31), good_count=None),
        run(production_date=None),
    ]
    actual = monthly_trend(spark, plant_dir(production_runs=[*runs, run()]))
    idle_row = ("2024-02", 0, 0, 0, None)
    assert_rows(
        actual,
        [("2024-01", 1, 2400, 0, None), idle_row, ("2024-03", 1, 2400, 2160, 0.9)],
    )


def test_cube_distinguishes_grand_total_from_null_production_line(spark, plant_dir):
    runs = [
        make_run_with_oee(0.5),
        make_run_with_oee(0.5),
        make_run_with_oee(0.8, machine_id="unknown"),
    ]
    cube = oee_cube(spark, plant_dir(production_runs=runs))
    by_line = cube.filter("rollup_mask % 8 = 7").select(
        "rollup_mask", "production_line", "mean_oee"
    )
    assert_rows(by_line, [(7, "North", 0.5), (7, None, 0.8), (15, None, 0.6)])
    assert cube.count() == 8 * 2 + 8


def test_loss_waterfall_sums_to_planned_time(spark, plant_dir):
    source = plant_dir(
        production_runs=[run(run_time_min=400, total_count=1800, good_count=1700)],
        downtime_events=[
            stop(),
            stop(reason_id="D100", duration_min=30),
            stop(reason_id="?"),
        ],
    )
    expected = ("North", "2024-03", 28_800, 1_800, 600, 2_400, 2_400, 1_200, 20_400)
    assert_rows(loss_waterfall(spark, source), [expected])


def test_operator_scorecard_excludes_runs_without_comparable_peers(spark, plant_dir):
    runs = [
        make_run_with_oee(0.9),
        make_run_with_oee(0.7),
        make_run_with_oee(0.1, product_id="P2"),
    ]
    source = plant_dir(
        production_runs=[*runs, make_run_with_oee(0.4, operator_id="W9")]
    )
    expected = [("W1", "Alex", 2, 0.8, 0.4, 2.0), ("W9", None, 1, 0.4, 0.8, 0.5)]
    assert_rows(operator_scorecard(spark, source), expected)


def test_changeover_time_is_planned_downtime_of_next_run(spark, plant_dir):
    runs = [run("R9"), run("R1", shift_id="SB", product_id="P2")]
    runs.append(run("R5", production_date=DAY + timedelta(90)))
    stops = [stop(), stop(reason_id="D100", duration_min=25)]
    actual = changeover_matrix(
        spark, plant_dir(production_runs=runs * 2, downtime_events=stops)
    )
    assert_rows(actual, [("P1", "P2", 1, 1, 25.0), ("P2", "P1", 1, 1, 0.0)])


def test_cumulative_shortfall_triggers_drift_alarm_and_resets(spark, plant_dir):
    oees = [0.8] * 20 + [0.67] * 12
    runs = [
        make_run_with_oee(oee, production_date=DAY + timedelta(n))
        for n, oee in enumerate(oees)
    ]
    expected = [("M1", DAY + timedelta(n), 8_000, 6_700, 6_000) for n in (25, 31)]
    assert_rows(oee_drift_alarms(spark, plant_dir(production_runs=runs)), expected)


def test_lift_is_computed_for_reasons_co_occurring_in_five_runs(spark, plant_dir):
    stops = [stop(run_id=f"R{n}") for n in range(8)] * 2
    stops += [
        stop(run_id=f"R{n}", reason_id=x) for n in range(3, 10) for x in ("D100", "?")
    ]
    actual = frequent_reason_sets(spark, plant_dir(downtime_events=stops))
    assert_rows(actual, [("D100,D207", 2, 5, 0.5 / (0.8 * 0.7))])


def test_preview_samples_ten_percent_of_table_partitioned_by_day(spark, tmp_path):
    write_rows(tmp_path / "machines.parquet", "machines", VALID_MASTERS["machines"])
    for day in range(30):
        part_path = (
            tmp_path / "production_runs.parquet" / f"day={day}" / "part-0.parquet"
        )
        write_rows(part_path, "production_runs", [run()] * 30)
    for seed in range(10):
        assert (
            abs(
                approx_kpi_preview(spark, str(tmp_path), seed=seed).first().n_sampled
                - 90
            )
            <= 45
        )


def test_jobs_validate_and_cast_source_columns(spark, plant_dir):
    source = plant_dir(production_runs=[run()])
    assert kpi_overall(spark, source).count() == 1
    string_date_runs = pa.Table.from_pylist([run(production_date="2024-03-04")])
    pq.write_table(string_date_runs, f"{source}/production_runs.parquet")
    assert dim_dates(spark, source).first().date_day == DAY
    assert fct_production(spark, source).first().production_date == DAY
    pq.write_table(pa.table({"machine_id": ["M1"]}), f"{source}/machines.parquet")
    with pytest.raises(MissingSourceError, match="ideal_cycle_time_sec"):
        kpi_overall(spark, source)
