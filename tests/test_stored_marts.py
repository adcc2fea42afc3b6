"""Tests for stored marts: reports, releases, the data dictionary and multi-site consolidation."""

from datetime import date

import pytest
from millgauge.functions.categories import UNPLANNED
from millgauge.plans.dashboard_model import bi_model_load
from millgauge.plans.dictionary import warehouse_catalog
from millgauge.plans.sites import site_consolidation
from millgauge.reports.cube import cube_drilldown, oee_cube
from millgauge.reports.dashboard import dashboard_cross_filter
from millgauge.sources.warehouse import AUDIT, MARTS
from tests.comparison import assert_rows
from tests.plants import run, make_run_with_oee, stop, write_plant

EMPTY_SOURCE = {}
SUNDAY = date(2024, 3, 3)


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return write_plant(
        tmp_path_factory.mktemp("built"),
        operators=[("W1", "Alex", "SA"), ("W1", "Alex", "SB")],
        production_runs=[
            *[make_run_with_oee(0.5)] * 2,
            make_run_with_oee(0.8, "R2", production_date=SUNDAY),
        ],
        downtime_events=[
            stop(),
            stop("E2", run_id="R2", reason_id="D100"),
            stop("E3", run_id="?"),
        ],
    )


def test_consolidated_marts_scope_ids_by_site(spark, plant_dir, warehouse):
    header = "run_id,machine_id,planned_time_min,run_time_min,total_count,good_count"
    runs_csv = f"{header}\nR1,M1,10,10,10,9"
    files = [
        ("", "production_runs.csv", runs_csv),
        ("east", "production_runs.csv", runs_csv),
        ("east", "machines.csv", "machine_id,ideal_cycle_time_sec\nM1,6\nM1,30\nM1,"),
        (
            "east",
            "downtime_reasons.csv",
            f"reason_id,reason_category\nD,Externa\nD,{UNPLANNED}",
        ),
        (
            "east",
            "downtime_events.csv",
            "event_id,run_id,reason_id,duration_min\nE1,R1,D,7\nE2,R1",
        ),
        ("idle", "notes.txt", "nothing"),
    ]
    source = plant_dir(
        production_runs=[run()],
        downtime_events=[stop()],
        export_files=[(file_id, *file) for file_id, file in enumerate(files)],
    )
    assert_rows(
        site_consolidation(spark, source, warehouse),
        [
            (None, 1, 1, 2160, 10, 1.0, 1.0, 0.9, 0.9, 0, 1),
            ("", 1, 0, 9, 0, 1.0, 1.0, 0.9, 0.9, 1, 1),
            ("east", 1, 1, 9, 7, 1.0, 0.5, 0.9, 0.45, 3, 3),
            ("idle", 0, 0, 0, 0, None, None, None, None, 0, None),
        ],
    )
    assert warehouse.table(AUDIT, "site_test_results").count() == 4 * 24
    machine_counts = warehouse.table(MARTS, "site_dim_machines").groupBy("site").count()
    assert_rows(machine_counts, [(None, 2), ("east", 3)])
