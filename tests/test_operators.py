"""Tests for the DataFrame operators against the naive implementations they replace."""

import random
from fractions import Fraction
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from millgauge.functions.arithmetic import ratio_sort_key
from millgauge.operators.clusters import with_cluster
from millgauge.operators.components import with_component
from millgauge.operators.joins import lookup, salted_lookup, salted_inner_join
from millgauge.operators.ordering import Ordering
from millgauge.sources.folders import (
    SCRATCH_SETTING,
    exists,
    materialize,
    materialized,
    create_scratch_folder,
)
from tests.comparison import assert_rows, collect_sorted_rows
from tests.plans import checked_writes, work_done


@pytest.fixture(scope="module")
def crowded_rows(session_with):
    """Return 3000 skewed rows: a third have the key ``hot`` and another third a null key."""
    return (
        session_with({"spark.millgauge.sliceRows": "100"})
        .range(3000)
        .selectExpr(
            "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 200) END AS key",
            "id * 7919 % 3001 AS place",
            "nullif(id % 50, 7) AS tied",
        )
    )


def test_sliced_lag_lead_and_totals_match_native_window(crowded_rows):
    ordering = Ordering.of(crowded_rows, ["key"], ["place"])
    assert ordering.n_cuts > 10
    actual = ordering.with_previous(crowded_rows, "tied", "before")
    actual = ordering.with_next(actual, "tied", "after")
    actual = ordering.with_running_total(actual, "place", "so_far", whole="whole")

    window = Window.partitionBy("key").orderBy("place")
    expected = crowded_rows.withColumns(
        {
            "before": F.lag("tied").over(window),
            "after": F.lead("tied").over(window),
            "so_far": F.sum("place").over(window),
            "whole": F.sum("place").over(Window.partitionBy("key")),
        }
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_rank_matches_native_window_on_ties_and_subsets(crowded_rows, keys):
    ordering = Ordering.of(crowded_rows, keys, ["tied"])
    subset_df = crowded_rows.filter("tied IS NULL OR tied NOT BETWEEN 10 AND 30")
    expected = subset_df.withColumn(
        "rank", F.rank().over(Window.partitionBy(*keys).orderBy("tied"))
    )
    assert ordering.n_cuts > 10
    assert collect_sorted_rows(
        ordering.with_rank(subset_df, "rank")
    ) == collect_sorted_rows(expected)


def test_aqe_skew_join_applies_between_aggregations_on_join_key(session_with):
    spark = session_with(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    df = spark.range(0, 90_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    counts = df.groupBy("key").count()
    result = (
        lookup(df, counts, "key")
        .groupBy("key")
        .agg(F.max(F.col("id") * F.col("count")))
    )
    assert len(result.collect()) == 60_001
    assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()


def test_skewed_key_is_salted_regardless_of_byte_size(session_with):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    settings |= {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.millgauge.sliceRows": "200",
    }
    spark = session_with(settings)
    df = spark.range(12_000, numPartitions=12).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(9_000).selectExpr("id AS key", "id + 1 AS value")
    joined = salted_lookup(df, lookup_df, "key")
    assert (
        joined.filter("value = key + 1").count() == 10_500 and joined.count() == 12_000
    )
    single_key_df = spark.range(100).withColumn("key", F.col("id") % 1)
    pairs = salted_inner_join(
        single_key_df, single_key_df.withColumnRenamed("id", "other"), "key"
    )
    assert pairs.count() == pairs.distinct().count() == 10_000
    for result in (joined, pairs):
        assert (
            result.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 3_000
        )


def test_salted_lookup_does_not_reshuffle_aggregates_without_skew(session_with):
    spark = session_with({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(3_000).selectExpr("nullif(id, 7) AS key")
    counts = spark.range(4_000).groupBy(F.expr("id DIV 2").alias("key")).count()
    with work_done(spark) as metrics:
        joined = dict(salted_lookup(df, counts, "key").collect())
    assert joined == {
        None if n == 7 else n: 2 if 7 != n < 2_000 else None for n in range(3_000)
    }
    assert 0 < metrics["shuffleWriteRecords"] < 5_100


def test_ordering_materializes_only_skewed_groups(session_with):
    spark = session_with({"spark.millgauge.sliceRows": "100"})
    df = spark.range(3_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    with checked_writes() as folders:
        ranked = Ordering.of(df, ["key"], ["id"]).with_rank(df, "place")
    assert spark.read.parquet(*folders).count() == 1_000
    assert ranked.filter("place = if(key = 0, id / 3 + 1, 1)").count() == 3_000


def test_intermediate_scratch_tables_are_deleted(spark):
    double_ids = materialized(lambda df: materialize(df).selectExpr("2 * id"))
    with checked_writes() as folders:
        assert_rows(double_ids(spark.range(2)), [(0,), (2,)])
    assert [exists(spark, folder) for folder in folders] == [False, True]


def test_ratio_sort_key_orders_fractions_beyond_double_precision(spark):
    big = 10**17
    pairs = [(big + 1, big), (big + 2, big + 1), (-big, 3 * big + 1)]
    pairs += [(1, 1), (1, 3), (2, 6), (-1, 3)]
    values = ", ".join(f"({a}L, {b}L)" for a, b in pairs)
    rank = F.dense_rank().over(Window.orderBy(ratio_sort_key("a", "b")))
    ranked = spark.sql(f"FROM VALUES {values} t (a, b)").withColumn("rank", rank)
    sorted_fractions = sorted({Fraction(*pair) for pair in pairs})
    assert_rows(
        ranked, [(*pair, sorted_fractions.index(Fraction(*pair)) + 1) for pair in pairs]
    )


def test_connected_components_of_chain_star_ring_and_isolated_nodes(spark):
    names = [f"{number:04}" for number in range(600)]
    chain = names[:300]
    star = names[300:500]
    ring = random.Random(1).sample(names[500:590], 90)
    edges = [
        *zip(chain, chain[1:]),
        *((star[-1], dst) for dst in star),
        *zip(ring, ring[1:] + ring),
    ]
    nodes_df = spark.createDataFrame(pa.table({"name": names}))
    edges_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*edges))), names=["a", "b"])
    )
    result = (
        with_component(nodes_df, "name", edges_df)
        .groupBy("component")
        .agg(F.collect_list("name"))
    )
    components = sorted(sorted(members) for _, members in result.collect())
    assert components == [chain, star, sorted(ring), *([name] for name in names[590:])]


def test_clustering_finds_small_cluster_in_imbalanced_data(spark):
    centres = np.repeat(
        [[0, 0], [3, 0], [0, 3], [40, 40]], [2700, 1800, 1497, 3], axis=0
    )
    x, y = (centres + np.random.default_rng(1).normal(0, 0.2, centres.shape)).T
    points = spark.createDataFrame(pa.table({"x": x, "y": y, "home": centres @ [1, 2]}))
    clustered = with_cluster(points, ["x", "y"], k=4)
    pairs = collect_sorted_rows(clustered.select("home", "cluster").distinct())
    assert sorted(cluster for _, cluster in pairs) == [1, 2, 3, 4]


def test_materialize_writes_to_checkpoint_folder(spark):
    folder = (
        spark.conf.get(SCRATCH_SETTING, None) or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(10)).inputFiles()
    assert files and all(folder.removeprefix("file:") in file for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_create_scratch_folder_raises_on_cluster_without_shared_storage(master):
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match=SCRATCH_SETTING):
        create_scratch_folder(mock_spark)
