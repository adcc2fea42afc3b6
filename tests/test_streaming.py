"""Tests for streaming tables under restarts, failures and out-of-order data."""

from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from millgauge.sources.plant import Plant
from millgauge.sources.warehouse import LIVE
from millgauge.statements import load_statement
from millgauge.streaming import figures, ingest, maintenance
from millgauge.streaming.live import Feed, LiveTable
from millgauge.streaming.replay import split_into_batches, replay
from tests.comparison import assert_matches_sql, assert_rows
from tests.faults import crash_after_commit
from tests.plans import work_done
from tests.plants import DAY, NOON, read_rows, run, stop, write_rows

HOUR = timedelta(hours=1)


class FeedSimulator:
    """Writes files to a feed and restarts a live table from its checkpoint to process them."""

    def __init__(self, spark, source: str, folder: Path, table_factory):
        self.feed = Feed(spark, str(folder / "feed"))
        self._n_sent = 0
        self.live = lambda: table_factory(self.feed, Plant(spark, source), str(folder))

    def drop(self, **tables) -> None:
        self._n_sent += 1
        for table, rows in tables.items():
            write_rows(
                Path(self.feed.location(table), f"{self._n_sent}.parquet"), table, rows
            )

    def send(self, **tables):
        self.drop(**tables)
        live_table = self.live()
        live_table.catch_up()
        return live_table.read()


@pytest.mark.parametrize(
    ("keep", "stated_as", "last_write"),
    [
        (ingest.distinct_stops, "stream_stop_dedup", "table"),
        (ingest.matched_stops, "stream_stop_run_match", "table"),
        (maintenance.downtime_alerts, "stream_downtime_alerts", "table"),
        (figures.daily_oee, "stream_daily_oee", "table"),
        (figures.weekly_pareto, "stream_corrected_pareto", "versions"),
        (figures.feed_quality, "stream_quality_monitor", "table"),
        (maintenance.breakdown_episodes, "stream_breakdown_episodes", "table"),
        (maintenance.services_due, "stream_service_due", "table"),
    ],
)
def test_results_match_batch_sql_after_out_of_order_rows_and_crash(
    spark, odd_dir, tmp_path, keep, stated_as, last_write
):
    tables = {
        name: read_rows(odd_dir, name)
        for name in ("production_runs", "downtime_events")
    }
    first, second, third = (
        {name: rows[n::3] for name, rows in tables.items()} for n in range(3)
    )
    simulator = FeedSimulator(spark, odd_dir, tmp_path, keep)
    simulator.send(**first)
    with crash_after_commit(last_write), pytest.raises(
        StreamingQueryException, match="Outage"
    ):
        simulator.send(**second)
    assert_matches_sql(simulator.send(**third), load_statement(stated_as), odd_dir)


def test_interrupted_replay_resumes_then_processes_new_files(spark, odd_dir, warehouse):
    with crash_after_commit("table"), pytest.raises(
        StreamingQueryException, match="Outage"
    ):
        maintenance.stream_downtime_alerts(spark, odd_dir, warehouse)
    alerts = maintenance.stream_downtime_alerts(spark, odd_dir, warehouse)
    assert_matches_sql(alerts, load_statement("stream_downtime_alerts"), odd_dir)

    folder = Path(warehouse.folder(LIVE, "downtime_alerts"))
    assert len(list(folder.glob("checkpoint/sources/0/[0-9]*"))) >= 3
    simulator = FeedSimulator(spark, odd_dir, folder, maintenance.downtime_alerts)
    new_stop = stop(
        machine_id="NEW", duration_min=240, exported_at=NOON + timedelta(days=999)
    )
    assert (
        simulator.send(downtime_events=[new_stop]).filter("machine_id = 'NEW'").count()
        == 4
    )


@pytest.mark.parametrize(
    ("hour", "rows_per_core", "sizes"),
    [
        ("id div 10", 1_000, [40, 40, 40]),
        ("id div 10", 10, [20] * 6),
        ("least(id, 5)", 1_000, [2, 2, 116]),
    ],
)
def test_batching_preserves_order_and_scales_batch_count(
    session_with, hour, rows_per_core, sizes
):
    spark = session_with({"spark.millgauge.replayRowsPerCore": str(rows_per_core)})
    df = spark.range(120)
    rows = (
        df.orderBy("id").select(split_into_batches(df, F.expr(hour)).number).collect()
    )
    assert [batch_id for (batch_id,) in rows] == [
        n for n, s in enumerate(sizes) for _ in range(s)
    ]


def test_arbitrarily_late_stop_triggers_alerts(spark, plant_dir, tmp_path):
    simulator = FeedSimulator(spark, plant_dir(), tmp_path, maintenance.downtime_alerts)
    simulator.send(downtime_events=[stop(duration_min=240)])
    late_stop = stop(duration_min=240, exported_at=NOON.replace(year=1969))
    assert simulator.send(downtime_events=[late_stop]).count() == 8


def test_stream_preserves_session_shuffle_partitions(session_with, plant_dir, tmp_path):
    spark = session_with({"spark.sql.shuffle.partitions": "50"})
    simulator = FeedSimulator(spark, plant_dir(), tmp_path, figures.daily_oee)
    assert simulator.send(production_runs=[run()]).count() == 1
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "50"


def test_stop_run_join_window_is_exactly_24_hours(spark, plant_dir, tmp_path):
    simulator = FeedSimulator(spark, plant_dir(), tmp_path, ingest.matched_stops)
    early_stop = stop("too early", exported_at=NOON - datetime.resolution)
    simulator.send(
        downtime_events=[stop("waiting"), early_stop], production_runs=[run("other")]
    )
    matched = simulator.send(production_runs=[run(exported_at=NOON + 24 * HOUR)] * 2)
    assert_rows(matched.select("event_id", "product_id"), [("waiting", "P1")] * 2)


def test_stop_run_join_is_complete_after_feed_lag_and_crash(spark, odd_dir, tmp_path):
    runs, stops = (
        sorted(read_rows(odd_dir, table), key=lambda row: row["exported_at"])
        for table in ("production_runs", "downtime_events")
    )
    simulator = FeedSimulator(spark, odd_dir, tmp_path, ingest.matched_stops)
    simulator.send(downtime_events=stops[:500])
    with crash_after_commit("table"), pytest.raises(
        StreamingQueryException, match="Outage"
    ):
        simulator.send(downtime_events=stops[500:900], production_runs=runs[:700])
    matched = simulator.send(downtime_events=stops[900:], production_runs=runs[700:])
    assert_matches_sql(matched, load_statement("stream_stop_run_match"), odd_dir)


def test_micro_batch_uses_adaptive_query_execution(spark, tmp_path):
    """Joins within a micro-batch rely on AQE to split skewed partitions."""
    plans = []

    def capture_plan(batch_df, batch):
        plans.append(
            batch_df.distinct()._jdf.queryExecution().executedPlan().toString()
        )

    def make_live_table(feed, plant, folder):
        return LiveTable(lambda: None, feed.stops, folder, capture_plan)

    FeedSimulator(spark, "", tmp_path, make_live_table).send(downtime_events=[stop()])
    assert "AdaptiveSparkPlan" in plans[0]


def test_correction_retracts_downtime_from_original_week(spark, plant_dir, tmp_path):
    simulator = FeedSimulator(spark, plant_dir(), tmp_path, figures.weekly_pareto)
    assert_rows(simulator.send(downtime_events=[stop()]), [(DAY, "D207", 1, 10, 1)])
    corrected = stop(
        production_date=date(2024, 3, 3), reason_id="D100", exported_at=NOON + HOUR
    )
    assert_rows(
        simulator.send(downtime_events=[corrected]),
        [(date(2024, 2, 26), "D100", 1, 10, 1)],
    )


def test_late_breakdown_merges_two_episodes(spark, plant_dir, tmp_path):
    def make_breakdowns(*hours: int) -> list[dict]:
        return [stop(duration_min=30, exported_at=NOON + hour * HOUR) for hour in hours]

    simulator = FeedSimulator(
        spark, plant_dir(), tmp_path, maintenance.breakdown_episodes
    )
    assert simulator.send(downtime_events=make_breakdowns(0, 24)).count() == 2
    episodes = simulator.send(downtime_events=make_breakdowns(12))
    assert_rows(episodes, [("M1", NOON, NOON + 24 * HOUR, 3, 90)])


def test_running_stream_deduplicates_and_quarantines_null_ids(
    spark, plant_dir, tmp_path
):
    simulator = FeedSimulator(spark, plant_dir(), tmp_path, ingest.distinct_stops)
    simulator.send(downtime_events=[stop(), stop(None)])
    duplicate = stop(exported_at=NOON + HOUR)
    correction = stop(duration_min=11)
    simulator.drop(downtime_events=[duplicate, correction, stop(None)])
    live_table = simulator.live()
    query = live_table.start("100 milliseconds")
    query.processAllAvailable()
    query.stop()
    assert_rows(
        live_table.read().select("event_id", "duration_min"), [("E1", 10), ("E1", 11)]
    )
    assert spark.read.parquet(str(tmp_path / "unidentified" / "changes")).count() == 2


def test_files_are_ingested_exactly_once_after_crash(spark, plant_dir, warehouse):
    files = [
        (n, f"site-{n}", "downtime_events.csv", "event_id\nE1\nE1\n") for n in range(6)
    ]
    source = plant_dir(export_files=files)
    with crash_after_commit("table"), pytest.raises(
        StreamingQueryException, match="Outage"
    ):
        ingest.stream_file_ingest(spark, source, warehouse, turn="file_id")
    stops = ingest.stream_file_ingest(spark, source, warehouse, turn="file_id")
    assert_rows(stops.groupBy("folder").count(), [(f"site-{n}", 2) for n in range(6)])


def test_stop_run_join_has_bounded_shuffle_overhead(session_with, tmp_path):
    def make_daily_batch(day: int) -> dict[str, list[dict]]:
        run_ids = [f"R{day}-{n}" for n in range(2_000)]
        exported_at = NOON + timedelta(days=day)
        return {
            "production_runs": [
                run(run_id, exported_at=exported_at) for run_id in run_ids
            ],
            "downtime_events": [
                stop(run_id=run_id, exported_at=exported_at) for run_id in run_ids
            ],
        }

    spark = session_with({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    simulator = FeedSimulator(spark, "", tmp_path, ingest.matched_stops)
    simulator.send(**make_daily_batch(0))
    with work_done(spark) as metrics:
        assert simulator.send(**make_daily_batch(9)).count() == 4_000
    assert 0 < metrics["shuffleWriteRecords"] < 8_000


def test_file_listing_does_not_launch_one_task_per_file(spark, plant_dir):
    files = [
        (n, f"site-{n}", "downtime_events.csv", "event_id\nE1\n") for n in range(150)
    ]
    with work_done(spark) as metrics:
        assert (
            ingest.stream_file_ingest(spark, plant_dir(export_files=files)).count()
            == 150
        )
    assert 0 < metrics["numCompleteTasks"] < 75


def test_late_duplicates_do_not_shuffle_stored_stops(spark, tmp_path):
    simulator = FeedSimulator(spark, "", tmp_path, ingest.distinct_stops)
    simulator.send(downtime_events=[stop(f"E{n}") for n in range(5_000)])
    corrections = [stop(f"E{n}", duration_min=11) for n in range(0, 5_000, 100)]
    with work_done(spark) as metrics:
        assert (
            simulator.send(downtime_events=[stop("E0"), *corrections]).count() == 5_050
        )
    assert 0 < metrics["shuffleWriteRecords"] < 1_000


def test_long_replay_scans_stored_stops_only_when_row_count_doubles(
    session_with, plant_dir, warehouse
):
    spark = session_with({"spark.millgauge.replayRowsPerCore": "1"})
    stops = [stop(f"E{n % 11}", exported_at=NOON + n * HOUR) for n in range(16)]
    deduplicated = ingest.stream_stop_dedup(
        spark, plant_dir(downtime_events=stops), warehouse
    )
    assert_rows(deduplicated.select("event_id"), [(f"E{n}",) for n in range(11)])
    folder = Path(warehouse.folder(LIVE, "distinct_stops"))
    assert len(list(folder.glob("table/changes/batch=*"))) == 4


def test_corrections_in_large_batch_do_not_shuffle_stored_versions(
    session_with, tmp_path
):
    spark = session_with({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    simulator = FeedSimulator(spark, "", tmp_path, figures.weekly_pareto)
    simulator.send(downtime_events=[stop(f"E{n:05}") for n in range(20_000)])
    corrections = [stop(f"E{n:05}", duration_min=11) for n in range(0, 20_000, 200)]
    new_stops = [stop(f"E{n:05}") for n in range(20_000, 25_000)]
    with work_done(spark) as metrics:
        pareto = simulator.send(downtime_events=corrections + new_stops)
    assert_rows(pareto, [(DAY, "D207", 25_000, 250_100, 1)])
    assert 0 < metrics["shuffleWriteRecords"] < 6_000


def test_staging_peak_memory_does_not_grow_with_archive_size(spark, tmp_path):
    def measure_peak_memory(n_rows: int) -> int:
        columns = (
            "repeat('x', 500) || id AS event_id",
            "timestamp(id % 3 * 3600) AS exported_at",
        )
        feed = Feed(spark, str(tmp_path / str(n_rows)))
        Path(feed.location("downtime_events")).mkdir(parents=True)
        with work_done(spark) as metrics:
            replay(
                {"downtime_events": spark.range(n_rows).selectExpr(*columns)},
                feed,
                Mock(),
            )
        replayed = spark.read.parquet(
            feed.location("downtime_events"), recursiveFileLookup=True
        )
        assert replayed.count() == n_rows
        return metrics["peakExecutionMemory"]

    assert measure_peak_memory(400_000) < 1.05 * measure_peak_memory(4_000)


def test_quality_monitor_stages_archive_without_sorting(spark, odd_dir):
    def get_staging_plans() -> list[str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        executions = store.executionsList(max(store.executionsCount() - 30, 0), 30)
        plans = (
            executions.apply(i).physicalPlanDescription()
            for i in range(executions.size())
        )
        return [plan for plan in plans if "feed_quality/feed/staged" in plan]

    counts = figures.stream_quality_monitor(spark, odd_dir)
    assert "Sort" not in get_staging_plans()[-1]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    assert_matches_sql(counts, load_statement("stream_quality_monitor"), odd_dir)
