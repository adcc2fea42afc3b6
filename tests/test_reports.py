"""Tests for reports: hand-calculated results, approximation error bounds and scan pushdown."""

import math
import re
from datetime import date, timedelta

import pytest

from millgauge.plans.marts import fct_production
from millgauge.reports.downtime import downtime_pareto, stop_duration_percentiles
from millgauge.reports.effectiveness import (
    compute_plant_kpis,
    kpi_overall,
    oee_by_machine,
)
from millgauge.reports.estimates import (
    approx_kpi_preview,
    approx_oee_quantiles,
    approx_reason_reach,
)
from millgauge.reports.losses import worst_runs_drilldown
from millgauge.reports.reliability import failure_survival, mtbf_mttr
from millgauge.reports.selections import (
    SAVED_SELECTIONS,
    Selection,
    filtered_slice,
    select,
)
from millgauge.reports.trends import below_target_streaks, rolling_machine_oee
from millgauge.sources.plant import Plant
from millgauge.statements import load_statement
from tests.comparison import assert_rows, collect_sorted_rows, run_sql
from tests.plants import DAY, run, make_run_with_oee, stop

SCORED_RUNS_SQL = f"({load_statement('measured_runs')}) WHERE oee IS NOT NULL AND year_month IS NOT NULL"


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def explain_plan(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.fixture(params=["sample", "odd"])
def source(request, medium_dir, odd_dir) -> str:
    return medium_dir if request.param == "sample" else odd_dir


def test_mean_oee_equal_to_target_meets_target(spark, plant_dir):
    runs = [make_run_with_oee(oee) for oee in (0.9999, 0.7001, 0.85)] + [
        run(machine_id=None)
    ]
    report = oee_by_machine(spark, plant_dir(production_runs=runs))
    assert_rows(
        report.select(
            "machine_id", "n_runs", "mean_oee", "meets_target", "share_at_target"
        ),
        [
            ("M1", 3, 0.85, True, 2 / 3),
            ("M2", 0, None, None, None),
            (None, 1, 0.9, True, 1.0),
        ],
    )


def test_pareto_vital_reasons_end_at_first_to_reach_80_percent(spark, plant_dir):
    minutes_by_reason = {"big": 50, "second": 30, None: 10, "tied": 10}
    stops = [
        stop(reason_id=reason, duration_min=mins)
        for reason, mins in minutes_by_reason.items()
    ]
    ranked = downtime_pareto(spark, plant_dir(downtime_events=stops))
    assert_rows(
        ranked.select("pareto_rank", "reason_id", "cumulative_share", "is_vital"),
        [
            (1, "big", 0.5, True),
            (2, "second", 0.8, True),
            (3, "tied", 0.9, False),
            (4, None, 1.0, False),
        ],
    )


def test_mtbf_mttr_run_time_is_not_inflated_by_join_fan_out(spark, plant_dir):
    stops = [stop(duration_min=30), stop(duration_min=None), stop(reason_id="D100")]
    metrics = mtbf_mttr(
        spark, plant_dir(production_runs=[run(), run()], downtime_events=stops)
    )
    assert_rows(metrics, [("M1", 960, 2, 30, 480.0, 15.0), ("M2", 0, 0, 0, None, None)])


def test_percentiles_interpolate_between_adjacent_values(spark, plant_dir):
    stops = [stop(duration_min=minutes) for minutes in (0, -5, 1, 1, 3, 103)]
    percentiles = stop_duration_percentiles(spark, plant_dir(downtime_events=stops))
    assert_rows(percentiles, [("D207", 4, 2.0, 73.0, 100.0, 103)])


def test_idle_days_do_not_break_streaks_or_extend_rolling_windows(spark, plant_dir):
    oees = {0: 0.1, 1: 0.5, 7: 0.7, 8: 0.8499, 28: 0.2, 29: 0.85, 30: 0.3}
    runs = [
        make_run_with_oee(oee, production_date=day(offset))
        for offset, oee in oees.items()
    ]
    source = plant_dir(production_runs=runs)
    assert_rows(
        below_target_streaks(spark, source), [("M1", day(0), day(28), 5, False)]
    )
    rolling = {
        row.production_date: row for row in rolling_machine_oee(spark, source).collect()
    }
    assert rolling[day(7)].oee_7d == 0.6
    assert rolling[day(28)].n_runs_28d == 4


def test_censored_interval_counts_as_at_risk_but_not_as_failure(spark, plant_dir):
    source = plant_dir(
        downtime_events=[
            stop(duration_min=30, production_date=day(n)) for n in (0, 0, 2, 7)
        ],
        production_runs=[run(production_date=day(10))],
    )
    expected_curve = [("North", 2, 1, 3, 2 / 3), ("North", 5, 1, 1, 0.0)]
    assert_rows(failure_survival(spark, source), expected_curve)


def test_reports_respect_selection_filters(spark, odd_dir):
    for expected in filtered_slice(spark, odd_dir).collect():
        selected = select(spark, odd_dir, SAVED_SELECTIONS[expected.selection])
        kpis = kpi_overall(spark, selected).first()
        reasons = downtime_pareto(spark, selected).collect()
        assert expected.n_runs > 0
        assert (kpis.n_runs, kpis.mean_oee) == (expected.n_runs, expected.mean_oee)
        assert sum(reason.downtime_min for reason in reasons) == expected.downtime_min


def test_kpis_from_fact_table_match_kpis_from_source(spark, small_dir):
    fact_kpis = compute_plant_kpis(fct_production(spark, small_dir))
    assert_rows(fact_kpis, collect_sorted_rows(kpi_overall(spark, small_dir)))


def test_filters_and_projections_are_pushed_down(spark, small_dir):
    selected = select(spark, small_dir, Selection(shift_id=["SA"], first_date=DAY))
    plan = explain_plan(spark, kpi_overall(spark, selected))
    pushed_filters = " ".join(re.findall(r"PushedFilters: .*", plan))
    assert "EqualTo(shift_id,SA)" in pushed_filters
    assert f"GreaterThanOrEqual(production_date,{DAY})" in pushed_filters
    assert "run_id" not in plan and "downtime_events" not in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


def test_worst_runs_are_deduplicated_by_run_id(spark, plant_dir):
    runs = [
        make_run_with_oee(oee, run_id)
        for run_id, oee in zip("AABCD", (0.1, 0.2, 0.3, 0.3, 0.3))
    ]
    stops = [stop(run_id="A", reason_id=reason) for reason in (None, None, "D2", "D1")]
    worst_runs = worst_runs_drilldown(
        spark, plant_dir(production_runs=runs, downtime_events=stops)
    )
    assert_rows(
        worst_runs.drop("production_line", "year_month"),
        [(1, "A", 0.1, 40, "D1"), (2, "B", 0.3, 0, None), (3, "C", 0.3, 0, None)],
    )


def test_approx_reason_reach_is_close_to_exact_distinct_counts(spark, source):
    _, exact_rows = run_sql(
        """SELECT reason_id, coalesce(strftime(production_date, '%Y-%m'), 'all'),
                  count(*), count(DISTINCT run_id), count(DISTINCT machine_id)
           FROM downtime_events WHERE reason_id IS NOT NULL AND production_date IS NOT NULL
           GROUP BY reason_id, ROLLUP (strftime(production_date, '%Y-%m'))""",
        source,
    )
    approx_rows, errors = sorted(approx_reason_reach(spark, source).collect()), []
    for approx, exact in zip(approx_rows, sorted(exact_rows), strict=True):
        assert approx[:3] == exact[:3]
        errors += [
            (abs(estimate - count), count)
            for estimate, count in zip(approx[3:], exact[3:])
        ]
    assert all(error <= max(0.05 * count, 1) for error, count in errors)


def test_approx_quantile_rank_error_is_within_one_percent(spark, source):
    sql = f"""SELECT production_line, year_month, list(oee ORDER BY oee)
              FROM {SCORED_RUNS_SQL} GROUP BY ALL"""
    oees_by_group = {
        (line, month): oees for line, month, oees in run_sql(sql, source)[1]
    }
    approx_rows = approx_oee_quantiles(spark, source).collect()
    assert len(approx_rows) == len(oees_by_group)
    for line, month, n_runs, *estimates in approx_rows:
        oees = oees_by_group[line, month]
        assert n_runs == len(oees) and estimates == sorted(estimates)
        for prob, estimate in zip((0.1, 0.5, 0.9), estimates):
            low = math.floor((prob - 0.01) * n_runs)
            high = math.ceil((prob + 0.01) * n_runs) + 1
            assert oees[max(low, 1) - 1] <= estimate <= oees[min(high, n_runs) - 1]


def test_preview_sample_is_unbiased_and_partition_independent(
    spark, session_with, medium_dir
):
    preview = approx_kpi_preview(spark, medium_dir)
    rows_by_month = {row.year_month: row for row in preview.collect()}
    sql = f"SELECT year_month, count(*) n, avg(oee), stddev(oee) FROM {SCORED_RUNS_SQL} GROUP BY 1"
    for month, n_runs, mean, stddev in run_sql(f"{sql} HAVING n >= 500", medium_dir)[1]:
        std_error = stddev / math.sqrt(rows_by_month[month].n_sampled)
        assert abs(rows_by_month[month].n_sampled - n_runs / 10) <= 1.5 * math.sqrt(
            n_runs
        )
        assert abs(rows_by_month[month].approx_oee - mean) <= 5 * std_error
        assert std_error < rows_by_month[month].margin < 4 * std_error
    other_session = session_with({"spark.sql.files.maxPartitionBytes": "50k"})
    assert_rows(
        approx_kpi_preview(other_session, medium_dir), collect_sorted_rows(preview)
    )
    assert collect_sorted_rows(
        approx_kpi_preview(spark, medium_dir, seed=1)
    ) != collect_sorted_rows(preview)


def test_duplicate_rows_are_sampled_independently(spark, plant_dir):
    source_dir = plant_dir(production_runs=[run()] * 2500)
    for plant_source in (source_dir, Plant(spark, source_dir).tables()):
        assert approx_kpi_preview(
            spark, plant_source
        ).first().n_sampled == pytest.approx(250, abs=75)
