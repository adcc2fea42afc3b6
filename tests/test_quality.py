"""Tests for the data quality jobs on small inputs with hand-calculated results."""

from datetime import date, timedelta

import pytest

from millgauge.quality import consistency, violations
from millgauge.quality.freshness import dq_silent_machines
from tests.comparison import assert_rows
from tests.plants import DAY, NOON, VALID_MASTERS, run, stop


def test_duplicate_keys_report_row_and_distinct_version_counts(spark, plant_dir):
    source = plant_dir(
        production_runs=[
            run(),
            run(exported_at=NOON + timedelta(1)),
            run(None),
            run(None),
        ],
        downtime_events=[
            stop(),
            stop(duration_min=None),
            stop(duration_min=None),
            stop("e1"),
        ],
    )
    result = violations.dq_duplicate_keys(spark, source)
    assert_rows(result, [("fct_production", "R1", 2, 1), ("fct_downtime", "E1", 3, 2)])


def test_null_measure_is_reported_with_cause(spark, plant_dir):
    runs = [
        run(""),
        run(None, planned_time_min=0),
        run("R3", run_time_min=None, total_count=0),
    ]
    result = violations.dq_null_rows(spark, plant_dir(production_runs=runs))
    expected = [
        ("run_id", None, None),
        ("oee", None, "availability"),
        ("oee", "R3", "both"),
    ]
    assert_rows(result.select("column_name", "row_id", "cause"), expected)


def test_unaccepted_categories_are_reported_with_downtime_minutes(spark, plant_dir):
    invalid = [
        ("A", "", "planejada"),
        ("B", "", "planejada"),
        ("C", "", "Externa"),
        ("D", "", None),
    ]
    source = plant_dir(
        downtime_reasons=VALID_MASTERS["downtime_reasons"] + invalid,
        downtime_events=[
            stop(),
            stop(reason_id="A"),
            stop(reason_id="B", duration_min=None),
        ],
    )
    result = violations.dq_unaccepted_categories(spark, source)
    assert_rows(result, [("planejada", 2, 2, 10), ("Externa", 1, 0, 0)])


def test_orphan_keys_include_unmatched_references_but_not_nulls(spark, plant_dir):
    source = plant_dir(
        production_runs=[run(machine_id="m1", product_id=None)] * 2,
        downtime_events=[stop(run_id="R1 "), stop(run_id=None)],
    )
    assert_rows(
        violations.dq_orphan_keys(spark, source),
        [
            ("fct_production", "machine_id", "m1", 2),
            ("fct_downtime", "run_id", "R1 ", 1),
        ],
    )


def test_reconciliation_reports_expected_and_actual_per_violation(spark, plant_dir):
    runs = [run(), run("R2", good_count=2500, scrap_count=-1), run("R3", shift_id="SB")]
    source = plant_dir(production_runs=runs, downtime_events=[stop(), stop()])
    assert_rows(
        consistency.dq_run_reconciliation(spark, source),
        [
            ("R1", "time_balance", 460, 480),
            ("R2", "count_balance", -100, -1),
            ("R2", "good_over_total", 2400, 2500),
            ("R2", "negative_value", 0, -1),
            ("R3", "operator_shift", None, None),
        ],
    )


def test_stop_matching_any_run_version_is_not_a_mismatch(spark, plant_dir):
    stops = [
        stop("fine", machine_id="M2", production_date=None),
        stop("moved", machine_id="M3", production_date=DAY + timedelta(1)),
        stop("lost", run_id=None, duration_min=0),
    ]
    source = plant_dir(
        production_runs=[run(), run(machine_id="M2")], downtime_events=stops
    )
    result = consistency.dq_stop_run_mismatches(spark, source).drop("run_id")
    mismatches = [("moved", "machine_differs"), ("moved", "date_differs")]
    assert_rows(result, [*mismatches, ("lost", "no_run"), ("lost", "bad_duration")])


def test_masked_performance_reports_first_matching_cause(spark, plant_dir):
    runs = [run(), run(total_count=3000), run(total_count=3600)]
    runs.append(run(run_time_min=0, total_count=None))
    source = plant_dir(production_runs=[*runs, run(machine_id=None, run_time_min=0)])
    assert_rows(
        consistency.dq_masked_performance(spark, source),
        [
            ("M1", "capped", 2, 0.5, 1.5),
            ("M1", "no_run_time", 1, 0.25, None),
            (None, "unknown_machine", 1, 1.0, None),
        ],
    )


def test_duplicate_run_is_not_a_double_booking(spark, plant_dir):
    runs = [run(), run(), run("R10"), run(None), *[run("R2", shift_id="SB")] * 2]
    result = consistency.dq_double_booked_shifts(spark, plant_dir(production_runs=runs))
    assert_rows(result, [("M1", DAY, "SA", 2, "R1", "R10")])


@pytest.mark.parametrize("stray", [None, date(2022, 10, 17), date(2031, 1, 1)])
def test_silent_machines_check_ignores_null_and_outlier_dates(spark, plant_dir, stray):
    days = [DAY + timedelta(n) for n in range(40) if not 10 <= n < 25]
    runs = [run(production_date=day) for day in days]
    runs += [run(machine_id="M2", production_date=day) for day in [*days[:20:2], stray]]
    result = dq_silent_machines(spark, plant_dir(production_runs=runs))
    assert_rows(result, [("M2", "South", days[18], 6, 1)])
