"""Tests for persisted tables under late-arriving, replayed and interrupted updates."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from millgauge.functions.calendar import export_period_filters
from millgauge.history.audit import month_close_restatement, run_version_history
from millgauge.history.backfill import MonthlyDowntime
from millgauge.history.incremental import IncrementalFact, fct_production_incremental
from millgauge.history.upsert import EXPORT_CUTOFFS, LatestRuns
from millgauge.operators.ranges import build_pushdown_filter
from millgauge.sources.batch_table import BatchTable
from millgauge.sources.plant import Plant
from millgauge.statements import load_statement
from tests.comparison import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.faults import Outage, crash_after_commit
from tests.plans import count_scanned_rows
from tests.plants import NOON, run, stop

ONE_DAY = timedelta(days=1)


def test_batch_upserts_are_atomic_and_idempotent(spark, tmp_path):
    columns = {"id": "string", "value": "int"}
    table = BatchTable(
        spark, str(tmp_path / "odd [name]*"), columns, key=["id"], compact_every=3
    )

    def make_df(values: str):
        return spark.sql(
            f"SELECT string(id) AS id, value FROM VALUES {values} t (id, value)"
        )

    assert table.last_batch() is None and collect_sorted_rows(table.read()) == []
    table.commit(0, make_df("('a', 1), ('a', 2), ('b', 3), (NULL, 4)"))
    failing_df = make_df("('a', 9)").withColumn(
        "value", F.raise_error("power cut").cast("int")
    )
    with pytest.raises(Exception, match="power cut"):
        table.commit(1, failing_df)
    assert table.last_batch() == 0 and table.read().count() == 4

    table.commit(1, make_df("('a', 5), (NULL, 6)"))
    table.commit(1, make_df("('b', 9)"))
    assert_rows(table.read(), [("a", 5), ("b", 3), (None, 4), (None, 6)])
    table.append(make_df("('c', 7)"))
    assert table.log().count() == 5
    table.append(make_df("('b', 8)"))
    assert_rows(table.read(), [("a", 5), ("b", 8), ("c", 7), (None, 4), (None, 6)])
    assert_rows(table.read(keys_of=make_df("('b', 0), ('z', 0)")), [("b", 8)])
    assert_rows(table.changes(2), [("c", 7)])


def test_append_only_table_is_compacted(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), {"id": "bigint"}, compact_every=2)
    for batch in (0, 1, 2, 4, 5, 6, 7, 8):
        table.commit(batch, spark.range(batch, batch + 1))
    assert_rows(table.read(), [(batch,) for batch in range(9) if batch != 3])
    folders = {"/".join(file.split("/")[-3:-1]) for file in table.read().inputFiles()}
    assert folders == {"merged-8/batch=7", "changes/batch=8"}


def test_key_lookup_scan_does_not_grow_with_table_size(session_with, tmp_path):
    spark = session_with({"spark.sql.adaptive.enabled": "false"})
    rows_scanned = []
    for n_rows in (60_000, 600_000):
        ids = spark.range(n_rows).selectExpr(
            "format_string('R%08d', id) AS run_id", "id"
        )
        table = BatchTable(
            spark, str(tmp_path / str(n_rows)), dict(ids.dtypes), key=["run_id"]
        )
        table.append(ids.repartition("id"))
        recent_and_late_keys = ids.filter(
            f"id >= {n_rows - 500} OR id IN (7, 20007, 40007)"
        )
        result = table.read(keys_of=recent_and_late_keys)
        rows_scanned.append(count_scanned_rows(result))
        assert result.count() == 503
    assert rows_scanned[1] < 1.5 * rows_scanned[0] < 60_000


@pytest.mark.parametrize(
    "value", ["id * id * id", "date_add(date'1582-01-01', int(id))", "'é\\'' || id"]
)
def test_pushdown_filter_matches_all_keys_across_data_types(spark, value):
    df = spark.range(-3000, 3000).selectExpr(
        f"if(id = 0, NULL, {value}) AS value", "id"
    )
    subset_df = df.filter("id % 37 = 0 AND id < 1000")
    assert (
        subset_df.filter(build_pushdown_filter("value", subset_df)).count()
        == subset_df.count()
    )
    assert df.filter(build_pushdown_filter("value", df.limit(0))).isEmpty()


def test_incremental_fact_matches_full_rebuild_after_each_update(
    spark, plant_dir, warehouse
):
    runs, stops = [run("R1")], [stop()]
    batches = [
        ([run("next day", exported_at=NOON + ONE_DAY)], []),
        (
            [run("next day", exported_at=NOON + ONE_DAY)],
            [stop(exported_at=NOON + ONE_DAY)],
        ),
        (
            [run(None, exported_at=NOON + ONE_DAY)],
            [stop(exported_at=NOON + 200 * ONE_DAY)],
        ),
    ]
    for new_runs, new_stops in [([], []), *batches]:
        runs, stops = runs + new_runs, stops + new_stops
        source = plant_dir(production_runs=runs, downtime_events=stops)
        fact_df = fct_production_incremental(spark, source, warehouse)
        assert_matches_sql(
            fact_df, load_statement("fct_production_incremental"), source
        )


def test_upsert_is_order_independent_and_idempotent(spark, odd_dir, warehouse):
    exports = Plant(spark, odd_dir).run_exports
    table = LatestRuns(warehouse)
    for period_filter in reversed(export_period_filters(EXPORT_CUTOFFS)):
        table.merge(exports.filter(period_filter))
    table.merge(exports)
    assert table.runs.changes(table.runs.last_batch()).isEmpty()
    assert_matches_sql(table.runs.read(), load_statement("runs_upsert"), odd_dir)
    assert collect_sorted_rows(table.unidentified.read()) == collect_sorted_rows(
        exports.filter("run_id IS NULL").distinct()
    )


@pytest.mark.parametrize(
    "last_write", ["fct_production_updates", "fct_production_stop_minutes"]
)
def test_interrupted_update_does_not_double_count(
    spark, plant_dir, warehouse, last_write
):
    late_run = run("late", exported_at=NOON + 4 * ONE_DAY)
    source = plant_dir(
        production_runs=[run("R1"), run("calm"), run(None), late_run],
        downtime_events=[
            stop(duration_min=1),
            stop(duration_min=20, exported_at=NOON + 2 * ONE_DAY),
            stop(duration_min=300, exported_at=NOON + 4 * ONE_DAY),
            stop(run_id="late", duration_min=7),
        ],
    )
    incremental = IncrementalFact(warehouse, Plant(spark, source))
    incremental.update(NOON + ONE_DAY)
    with crash_after_commit(last_write), pytest.raises(Outage):
        incremental.update(NOON + 3 * ONE_DAY)
    assert incremental.applied_until() == NOON + ONE_DAY
    assert_rows(incremental.fact.read().select("downtime_min"), [(1,), (0,), (0,)])

    resumed = IncrementalFact(warehouse, Plant(spark, source))
    resumed.update()
    resumed.update()
    downtime_df = resumed.fact.read().select("run_id", "downtime_min")
    assert_rows(downtime_df, [("R1", 321), ("calm", 0), (None, 0), ("late", 7)])
    assert resumed.applied_until() == NOON + 4 * ONE_DAY + datetime.resolution
    last_batch_df = resumed.fact.changes(resumed.fact.last_batch())
    assert_rows(last_batch_df.select("run_id"), [("R1",), ("late",)])


def test_backfill_overwrites_only_selected_partitions(spark, plant_dir, warehouse):
    def make_stops(*months: int | None):
        days = [month and date(2024, month, 29) for month in months]
        source = plant_dir(downtime_events=[stop(production_date=day) for day in days])
        return Plant(spark, source).stop_exports

    def list_january_files() -> set[Path]:
        return set(Path(table.location, "year_month=2024-01").iterdir())

    table = MonthlyDowntime(warehouse)
    table.load(make_stops(1, 2, 3, None))
    files_before = list_january_files()
    for _ in range(2):
        table.backfill(make_stops(1, 1, 2, 2, 2, 4, None, None), ["2024-02", "2024-03"])
    counts = table.read().groupBy("year_month").count()
    assert_rows(counts, [("2024-01", 1), ("2024-02", 3), (None, 1)])
    assert list_january_files() == files_before


def test_version_history_ignores_resends_but_records_reverted_values(spark, plant_dir):
    exports = [(0, 5), (1, 5), (2, None), (2, 6), (3, 5), (4, None), (5, None)]
    runs = [
        run(good_count=good, exported_at=NOON + days * ONE_DAY)
        for days, good in exports
    ]
    history = run_version_history(spark, plant_dir(production_runs=runs))
    assert_rows(
        history.select("version_no", "good_count", "valid_from", "valid_to"),
        [
            (1, 5, NOON, NOON + 2 * ONE_DAY),
            (2, 6, NOON + 2 * ONE_DAY, NOON + 3 * ONE_DAY),
            (3, 5, NOON + 3 * ONE_DAY, NOON + 4 * ONE_DAY),
            (4, None, NOON + 4 * ONE_DAY, None),
        ],
    )


def test_date_correction_at_month_close_restates_both_months(spark, plant_dir):
    close_ts = datetime(2024, 4, 3, tzinfo=UTC)
    runs = [
        run("moved", good_count=10),
        run(
            "moved",
            good_count=10,
            production_date=date(2024, 2, 1),
            exported_at=close_ts,
        ),
        run("just in time", good_count=1, exported_at=close_ts - datetime.resolution),
    ]
    assert_rows(
        month_close_restatement(spark, plant_dir(production_runs=runs)),
        [("M1", "2024-03", 2, 11, 1, 1), ("M1", "2024-02", 0, 0, 1, 10)],
    )
