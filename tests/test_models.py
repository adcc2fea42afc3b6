"""Tests for model fits against brute-force solutions and for predictions on holdout data."""

import itertools
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from millgauge.models import TRAIN_CUTOFF_DATE
from millgauge.models.anomalies import run_anomaly_scores
from millgauge.models.attribution import FACTORS, oee_adjusted_effects
from millgauge.models.drift import oee_change_points
from millgauge.models.failures import (
    breakdown_risk,
    failure_weibull_fit,
    build_daily_features,
)
from millgauge.models.forecast import FORECAST_START_DATE, oee_forecast
from millgauge.models.groups import frequent_reason_sets, machine_loss_clusters
from millgauge.models.root_causes import oee_drop_root_causes
from millgauge.models.scrap import scrap_rate_model, train_scrap_model
from millgauge.models.stop_categories import stop_category_model
from millgauge.operators.effects import OVERALL, fit_effects
from millgauge.sources.plant import Plant
from millgauge.sources.warehouse import MODELS
from millgauge.statements import load_statement
from tests.comparison import assert_rows, collect_sorted_rows, run_sql
from tests.plans import checked_writes, work_done
from tests.plants import DAY, run, make_run_with_oee, stop
from tests.settings import LARGE_DATA_SETTINGS

MEASURED = f"({load_statement('measured_runs')})"
HISTORY = f"({load_statement('machine_history')})"
STOPS_SQL = f"({load_statement('categorized_stops')})"


@pytest.fixture(params=["sample", "odd"])
def source(request, small_dir, odd_dir) -> str:
    return small_dir if request.param == "sample" else odd_dir


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def assert_ridge_solution(spark, source: str) -> None:
    not_null = " AND ".join(f"{name} IS NOT NULL" for name in ("oee", *FACTORS))
    _, runs = run_sql(
        f"SELECT oee, {', '.join(FACTORS)} FROM {MEASURED} WHERE {not_null}", source
    )
    counts = Counter(level for _, *ids in runs for level in zip(FACTORS, ids))
    design = np.array(
        [[level in zip(FACTORS, ids) for level in counts] for _, *ids in runs], float
    )
    oee = np.array([row[0] for row in runs])
    regularized_gram = design.T @ design + 50 * np.eye(len(counts))
    effects = np.linalg.solve(regularized_gram, (oee - oee.mean()) @ design)
    expected = {
        level: (n_runs, pytest.approx(oee.mean() + effect, rel=1e-5))
        for (level, n_runs), effect in zip(counts.items(), effects)
    }
    assert {
        row[:2]: row[2:] for row in oee_adjusted_effects(spark, source).collect()
    } == expected


def test_adjusted_effects_match_ridge_solution(spark, source):
    assert_ridge_solution(spark, source)


def test_join_based_solver_matches_ridge_solution(session_with, odd_dir):
    assert_ridge_solution(session_with(LARGE_DATA_SETTINGS), odd_dir)


def test_weibull_fits_maximize_likelihood(spark, source):
    def log_likelihood(gaps: np.ndarray, shape: float, scale: float) -> float:
        return (
            np.log(shape / gaps)
            + shape * np.log(gaps / scale)
            - (gaps / scale) ** shape
        ).sum()

    _, machines = run_sql(
        f"""SELECT machine_id, list(gap_days) FROM ({load_statement("breakdown_gaps")})
            JOIN machines USING (machine_id) WHERE gap_days IS NOT NULL
            GROUP BY 1 HAVING count(*) >= 10 AND min(gap_days) < max(gap_days)""",
        source,
    )
    fits = {
        row.machine_id: row[1:] for row in failure_weibull_fit(spark, source).collect()
    }
    assert len(fits) == len(machines) > 0
    for machine_id, gaps in machines:
        n_gaps, shape, scale = fits[machine_id]
        multipliers = itertools.product((1 - 1e-5, 1, 1 + 1e-5), repeat=2)
        best = max(
            multipliers,
            key=lambda m: log_likelihood(np.array(gaps), shape * m[0], scale * m[1]),
        )
        assert (n_gaps, best) == (len(gaps), (1, 1))


def test_weibull_fits_near_constant_gaps_and_skips_constant_gaps(spark, plant_dir):
    days = [DAY + timedelta(days=300 * n) for n in range(12)]
    stops = [
        stop(machine_id=machine_id, duration_min=30, production_date=day)
        for machine_id, day in itertools.product(("M1", "M2"), days)
    ]
    stops.append(stop(duration_min=30, production_date=DAY - timedelta(days=299)))
    (fit,) = failure_weibull_fit(spark, plant_dir(downtime_events=stops)).collect()
    assert fit == (
        "M1",
        12,
        pytest.approx(3594, rel=1e-3),
        pytest.approx(299.993, abs=1e-3),
    )


def test_change_points_minimize_segmentation_cost(spark, source):
    def cost(values: list[float]) -> float:
        return np.var(values) * len(values) + 0.15

    sql = f"SELECT machine_id, production_date, avg(oee) FROM {HISTORY} GROUP BY ALL ORDER BY 2"
    _, daily_oee = run_sql(sql, source)
    series = defaultdict(dict)
    actual = defaultdict(list)
    for machine_id, day, oee in daily_oee:
        series[machine_id][day] = oee
    for machine_id, *segment in sorted(oee_change_points(spark, source).collect()):
        actual[machine_id].append(segment)
    assert set(actual) == {
        machine_id for machine_id, oees in series.items() if len(oees) >= 14
    }
    assert max(map(len, actual.values())) > 1

    for machine_id, segments in actual.items():
        dates, values = list(series[machine_id]), np.array(
            list(series[machine_id].values())
        )
        min_cost = [0.0] + [np.inf] * len(values)
        for end in range(14, len(values) + 1):
            min_cost[end] = min(
                min_cost[start] + cost(values[start:end]) for start in range(end - 13)
            )
        start, total_cost = 0, 0.0
        for start_date, end_date, n_days, mean in segments:
            segment_values = values[start : start + n_days]
            assert (start_date, end_date) == (dates[start], dates[start + n_days - 1])
            assert n_days >= 14 and mean == pytest.approx(segment_values.mean())
            start, total_cost = start + n_days, total_cost + cost(segment_values)
        assert start == len(values) and total_cost == pytest.approx(
            min_cost[-1], abs=1e-9
        )


def test_loss_clusters_match_brute_force_optimum(spark, source):
    clusters = machine_loss_clusters(spark, source)
    _, expected = run_sql(
        f"""SELECT machine_id, avg(availability), avg(performance), avg(quality) FROM {MEASURED}
            WHERE is_listed AND oee IS NOT NULL GROUP BY 1 HAVING count(*) >= 30""",
        source,
    )
    assert_rows(clusters.drop("cluster_no"), expected)
    rows = sorted(clusters.collect())
    assert list(dict.fromkeys(row.cluster_no for row in rows)) == [1, 2, 3, 4]

    means = np.array([row[1:4] for row in rows])
    points = (means - means.mean(axis=0)) / means.std(axis=0)

    def inertia(assignments: np.ndarray) -> np.ndarray:
        masks = (assignments == label for label in (1, 2, 3, 4))
        between_ss = sum(
            ((m @ points) ** 2).sum(axis=1) / m.sum(axis=1).clip(1) for m in masks
        )
        return (points**2).sum() - between_ss

    remaining_labels = itertools.product((1, 2, 3, 4), repeat=len(rows) - 1)
    assignments = np.array([(1, *labels) for labels in remaining_labels])
    assert inertia(np.array([[row.cluster_no for row in rows]])) == pytest.approx(
        inertia(assignments).min()
    )


def test_machines_with_identical_measures_share_a_cluster(spark, plant_dir):
    oees = {"A": 0.9, "B": 0.5, "C": 0.9, "D": 0.5, "E": 0.9}
    source = plant_dir(
        machines=[(name, None, None, 12) for name in oees],
        production_runs=[
            make_run_with_oee(oee, machine_id=name) for name, oee in oees.items()
        ]
        * 30,
    )
    clusters = machine_loss_clusters(spark, source).select("machine_id", "cluster_no")
    assert_rows(clusters, zip(oees, (1, 2, 1, 2, 1)))


def test_breakdown_risk_holdout_auc_and_calibration(spark, medium_dir):
    risks = breakdown_risk(spark, medium_dir)
    _, expected = run_sql(
        f"""SELECT machine_id, production_date, coalesce(bool_or(is_breakdown), false)
            FROM production_runs JOIN machines USING (machine_id)
            LEFT JOIN {STOPS_SQL} USING (machine_id, production_date)
            WHERE production_date >= '{TRAIN_CUTOFF_DATE}' GROUP BY ALL""",
        medium_dir,
    )
    assert_rows(risks.drop("risk"), expected)
    holdout = pd.DataFrame(risks.collect(), columns=risks.columns)
    assert area_under_curve(holdout.had_breakdown, holdout.risk) >= 0.64
    assert holdout.risk.mean(skipna=False) == pytest.approx(
        holdout.had_breakdown.mean(), abs=0.06
    )


def test_daily_features_do_not_leak_outcomes_or_future_data(spark, odd_dir):
    as_of_date = date(2024, 3, 5)
    tables = Plant(spark, odd_dir).tables()
    zeroed_outcomes = dict.fromkeys(
        ("run_time_min", "total_count", "good_count"), F.lit(0)
    )
    masked_runs = tables["production_runs"].withColumns(zeroed_outcomes)
    as_of_tables = tables | {
        "production_runs": masked_runs.where(F.col("production_date") <= as_of_date),
        "downtime_events": tables["downtime_events"].where(
            F.col("production_date") < as_of_date
        ),
    }
    as_of_features, full_history_features = (
        build_daily_features(Plant(spark, input_tables))
        .where(F.col("production_date") == as_of_date)
        .drop("had_breakdown")
        for input_tables in (as_of_tables, tables)
    )
    assert not as_of_features.isEmpty()
    assert_rows(as_of_features, collect_sorted_rows(full_history_features))


def test_forecast_beats_naive_baseline_without_leakage(spark, medium_dir):
    _, weekly_oee = run_sql(
        f"""SELECT machine_id, date_trunc('week', production_date)::DATE, avg(oee)
            FROM {HISTORY} GROUP BY ALL ORDER BY 2""",
        medium_dir,
    )
    actual = {row[:2]: row[2] for row in weekly_oee}
    history = defaultdict(list)
    for machine_id, week, oee in weekly_oee:
        history[machine_id] += [oee] * (week < FORECAST_START_DATE)
    horizon = [FORECAST_START_DATE + timedelta(weeks=n) for n in range(4)]
    keys = itertools.product(
        [name for name, oees in history.items() if len(oees) >= 8], horizon
    )
    forecast = oee_forecast(spark, medium_dir)
    assert_rows(
        forecast.drop("forecast_oee"), [(*key, actual.get(key)) for key in keys]
    )

    holdout = forecast.where("actual_oee IS NOT NULL").collect()
    naive_error = sum(
        abs(row.actual_oee - history[row.machine_id][-1]) for row in holdout
    )
    assert (
        sum(abs(row.actual_oee - row.forecast_oee) for row in holdout)
        <= 0.95 * naive_error
    )

    plant = Plant(spark, medium_dir)
    train_tables = {
        "production_runs": plant.runs.where(
            F.col("production_date") < FORECAST_START_DATE
        )
    }
    as_of_forecast = oee_forecast(spark, plant.tables() | train_tables)
    assert_rows(
        as_of_forecast.drop("actual_oee"),
        collect_sorted_rows(forecast.drop("actual_oee")),
    )


def test_scrap_model_beats_machine_mean_baseline(spark, medium_dir, warehouse):
    from_sql = "FROM production_runs WHERE total_count > 0 AND scrap_count BETWEEN 0 AND total_count"
    rate = "scrap_count / total_count"
    is_train = f"production_date < '{TRAIN_CUTOFF_DATE}'"
    _, train = run_sql(
        f"SELECT machine_id, {rate} {from_sql} AND {is_train}", medium_dir
    )
    _, holdout = run_sql(
        f"SELECT run_id, production_date, machine_id, {rate} {from_sql} AND NOT {is_train}",
        medium_dir,
    )
    scored = scrap_rate_model(spark, medium_dir, warehouse)
    assert_rows(scored.drop("predicted_rate"), holdout)
    assert not warehouse.table(MODELS, "scrap_effects").isEmpty()

    train = pd.DataFrame(train, columns=["machine_id", "rate"])
    runs = pd.DataFrame(scored.collect(), columns=scored.columns)
    baseline = runs.machine_id.map(train.groupby("machine_id").rate.mean()).fillna(
        train.rate.mean()
    )
    mae = (runs.actual_rate - runs.predicted_rate).abs().mean(skipna=False)
    assert mae <= 0.9 * (runs.actual_rate - baseline).abs().mean()


def test_stop_category_model_holdout_auc_and_calibration(spark, medium_dir):
    scored = stop_category_model(spark, medium_dir)
    _, expected = run_sql(
        f"""SELECT event_id, duration_min, if(is_planned OR is_unplanned, is_unplanned, NULL) known
            FROM {STOPS_SQL} WHERE known IS NULL OR production_date >= '{TRAIN_CUTOFF_DATE}'""",
        medium_dir,
    )
    assert_rows(scored.drop("p_unplanned"), expected)
    stops = pd.DataFrame(scored.collect(), columns=scored.columns).dropna(
        subset="is_unplanned"
    )
    assert area_under_curve(stops.is_unplanned, stops.p_unplanned) >= 0.66
    assert stops.p_unplanned.mean() == pytest.approx(
        stops.is_unplanned.mean(), abs=0.05
    )


@pytest.mark.parametrize(
    "model", [breakdown_risk, oee_forecast, scrap_rate_model, stop_category_model]
)
def test_edge_case_predictions_are_between_zero_and_one(spark, odd_dir, model):
    predictions = [row[-1] for row in model(spark, odd_dir).collect()]
    assert predictions and all(0 <= prediction <= 1 for prediction in predictions)


@pytest.mark.parametrize(
    "model", [breakdown_risk, scrap_rate_model, stop_category_model]
)
def test_models_predict_without_training_data(spark, plant_dir, model):
    source = plant_dir(
        production_runs=[run(production_date=TRAIN_CUTOFF_DATE)],
        downtime_events=[stop(reason_id=None)],
    )
    (row,) = model(spark, source).collect()
    assert 0 <= row[-1] <= 1


def test_anomalies_are_scored_per_machine(spark, plant_dir):
    def make_normal_runs(machine_id: str, scrap: int) -> list[dict]:
        return [
            run("usual", machine_id=machine_id, scrap_count=scrap + n % 9)
            for n in range(40)
        ]

    abnormal_runs = [
        run("ruined", scrap_count=600),
        run("crawling", total_count=1200, scrap_count=12),
        run("jammed", scrap_count=24),
        run("blank", machine_id=None, planned_time_min=None, total_count=None),
    ]
    source = plant_dir(
        production_runs=make_normal_runs("M1", 20)
        + make_normal_runs("M2", 600)
        + abnormal_runs,
        downtime_events=[stop(run_id="jammed", duration_min=200)],
    )
    scores = run_anomaly_scores(spark, source)
    assert scores.count() == 84
    signals = {
        "ruined": "scrap",
        "crawling": "speed",
        "jammed": "unplanned_stops",
        "blank": None,
    }
    flagged_or_unscored = scores.where("is_anomaly IS NOT false")
    assert_rows(flagged_or_unscored.select("run_id", "main_signal"), signals.items())


def test_injected_root_cause_explains_oee_drop(spark, plant_dir):
    runs = [
        make_run_with_oee(
            (0.5 if (month, machine_id, product_id) == (3, "M2", "P1") else 0.8)
            + n / 1000,
            production_date=date(2024, month, 1),
            machine_id=machine_id,
            product_id=product_id,
            operator_id=("W1", "W2", None)[n % 3],
        )
        for month, machine_id, product_id, n in itertools.product(
            (1, 2, 3, 4), ("M1", "M2"), ("P1", "P2"), range(12)
        )
    ]
    source = plant_dir(production_runs=runs)
    cause, residual = oee_drop_root_causes(spark, source).collect()
    assert (residual.cause_rank, residual.n_runs, residual.share_of_fall) == (
        None,
        36,
        pytest.approx(0),
    )
    assert (cause.year_month, cause.description) == ("2024-03", "Lathe / Pipe")
    assert (cause.machine_id, cause.product_id, cause.operator_id) == ("M2", "P1", None)
    assert (cause.plant_change, cause.share_of_fall) == pytest.approx((-0.075, 1))
    assert (cause.n_runs_before, cause.n_runs) == (12, 12)
    assert oee_drop_root_causes(spark, source, month="2024-04").isEmpty()


def test_incorrect_cycle_time_does_not_cause_anomalies(spark, plant_dir):
    machines = [("M1", "Press", "North", 12), ("M2", "Twin", "North", 144)]
    runs = [
        run(f"R{n}", machine_id=machine_id, total_count=2300 + n, scrap_count=240)
        for machine_id, n in itertools.product(("M1", "M2"), range(60))
    ]
    scores = run_anomaly_scores(
        spark, plant_dir(machines=machines, production_runs=runs)
    )
    assert scores.where("NOT is_anomaly").count() == 120


def make_noisy_runs(oee_drop) -> list[dict]:
    """Generate two months of random runs. ``oee_drop(ids)`` is a March run's extra OEE loss."""
    rng, runs = np.random.default_rng(8), []
    for month in (2, 3) * 1_500:
        dimensions = ("machine", "product", "operator", "shift")
        ids = {f"{name}_id": f"{name}{rng.integers(3)}" for name in dimensions}
        oee = (
            0.85 - rng.exponential(0.05) - (0.004 + oee_drop(ids) if month == 3 else 0)
        )
        runs.append(make_run_with_oee(oee, production_date=date(2024, month, 1), **ids))
    return runs


def test_oee_drop_from_noise_has_no_root_cause(spark, plant_dir):
    runs = [
        *make_noisy_runs(lambda ids: 0),
        make_run_with_oee(0.01, operator_id="unlucky"),
    ]
    causes = oee_drop_root_causes(spark, plant_dir(production_runs=runs))
    assert_rows(causes.select("cause_rank", "share_of_fall"), [(None, 1.0)])


def test_root_causes_distinguish_three_way_interaction_from_mix_shift(spark, plant_dir):
    affected_ids = {
        "machine_id": "machine0",
        "product_id": "product1",
        "shift_id": "shift2",
    }
    runs = make_noisy_runs(lambda ids: 0.3 * (affected_ids.items() <= ids.items()))
    runs += [
        make_run_with_oee(0.5, machine_id=None, shift_id=None, operator_id=None)
    ] * 20
    causes = oee_drop_root_causes(spark, plant_dir(production_runs=runs))
    assert_rows(
        causes.where("cause_rank > 0").select(*affected_ids, "operator_id", "kind"),
        [(*affected_ids.values(), None, "rate"), (None, "P1", None, None, "mix")],
    )


def test_large_scrap_model_does_not_shuffle_levels_every_iteration(session_with):
    def train(spark):
        factors = (
            "machine_id",
            "product_id",
            "product_category",
            "operator_id",
            "shift_id",
        )
        id_exprs = (
            f"string(pmod(hash(id, '{name}'), 200)) AS {name}" for name in factors
        )
        return train_scrap_model(
            spark.range(400).selectExpr(*id_exprs, "id % 7 / 50 AS actual_rate")
        )

    expected = {
        row[:3]: pytest.approx(row.effect) for row in train(session_with({})).collect()
    }
    spark = session_with(LARGE_DATA_SETTINGS)
    with work_done(spark) as metrics:
        assert {row[:3]: row.effect for row in train(spark).collect()} == expected
    assert 0 < metrics["shuffleWriteRecords"] < 20_000


def test_adjusted_effects_shuffle_equations_only_once(session_with, plant_dir):
    rng = np.random.default_rng(3)
    spark = session_with(LARGE_DATA_SETTINGS)
    runs = [
        make_run_with_oee(
            rng.uniform(0.4, 0.9), **{name: str(rng.integers(200)) for name in FACTORS}
        )
        for _ in range(400)
    ]
    with work_done(spark) as metrics:
        assert_ridge_solution(spark, plant_dir(production_runs=runs))
    assert 0 < metrics["shuffleWriteRecords"] < 13_000


def test_level_pair_shuffle_does_not_grow_with_partition_count(session_with):
    def count_shuffled_rows(n_partitions: int) -> int:
        settings = {
            "spark.sql.adaptive.enabled": "false",
            "spark.millgauge.sliceRows": "1000",
        }
        spark = session_with(
            settings | {"spark.sql.shuffle.partitions": str(n_partitions)}
        )
        n_levels = dict(zip(FACTORS, (200, 8, 8, 3)))
        id_exprs = (
            f"string(pmod(hash(id, '{name}'), {n})) AS {name}"
            for name, n in n_levels.items()
        )
        runs = spark.range(30_000).selectExpr("id", *id_exprs, "id % 10 / 10 AS oee")
        runs = runs.withColumn(
            "machine_id", F.expr("if(id % 3 = 0, 'pooled', machine_id)")
        )
        with work_done(spark) as metrics:
            model = {
                row[:2]: row[2:]
                for row in fit_effects(runs, FACTORS, "oee", 50).collect()
            }
        assert len(model) == sum(n_levels.values()) + 2
        assert model[OVERALL, None] == (30_000, pytest.approx(0.45))
        assert model["machine_id", "pooled"][0] == 10_000
        return metrics["shuffleWriteRecords"]

    assert 0 < count_shuffled_rows(40) < 1.25 * count_shuffled_rows(2)


def test_identical_reason_sets_are_aggregated_before_mining(spark, plant_dir):
    baskets = [[f"D{i:02}{suffix}" for suffix in "abc"] for i in range(24)]
    stops = [
        stop(run_id=f"R{n}", reason_id=name)
        for n in range(2_400)
        for name in baskets[n % 24]
    ]
    reasons = [(name, "", None) for basket in baskets for name in basket]
    source = plant_dir(downtime_events=stops + stops[:50], downtime_reasons=reasons)
    with checked_writes() as folders:
        result = frequent_reason_sets(spark, source)
    itemsets = [
        ids
        for basket in baskets
        for n in (2, 3)
        for ids in itertools.combinations(basket, n)
    ]
    assert_rows(
        result, [(",".join(x), len(x), 100, 24.0 ** (len(x) - 1)) for x in itemsets]
    )
    assert max(spark.read.parquet(folder).count() for folder in folders) < 240


def test_root_cause_search_shuffles_runs_not_exploded_slices(session_with, plant_dir):
    rng = np.random.default_rng(5)
    runs = make_noisy_runs(lambda ids: 0)
    for row, name in itertools.product(
        runs, ("machine_id", "product_id", "operator_id")
    ):
        row[name] = str(rng.integers(300))
    spark = session_with({"spark.millgauge.sliceRows": "1000"})
    with work_done(spark) as metrics:
        causes = oee_drop_root_causes(spark, plant_dir(production_runs=runs))
    assert_rows(causes.select("cause_rank", "n_runs"), [(None, 1_500)])
    assert 0 < metrics["shuffleWriteRecords"] < 5 * len(runs)
