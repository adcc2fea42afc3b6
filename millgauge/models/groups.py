"""Group machines by shared products or loss profile, and find co-occurring stop reasons."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millgauge.functions.arithmetic import safe_divide
from millgauge.functions.measures import COMPONENTS, mean_measures
from millgauge.jobs import job
from millgauge.operators.clusters import with_cluster
from millgauge.operators.components import with_component
from millgauge.operators.itemsets import count_baskets, find_frequent_itemsets
from millgauge.operators.joins import lookup, semi_join, with_group_aggregates
from millgauge.operators.rows import drop_null_rows
from millgauge.operators.runs import get_scored_runs
from millgauge.sources.folders import materialize
from millgauge.sources.plant import Plant, Source


@job
def machine_planning_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find connected components of machines that share products and must be planned together.

    For each product, its machines are linked only to the one with the lowest ID. This gives the
    same components as linking all pairs, but keeps the edge count linear for widely made products.
    """
    plant = Plant(spark, source)
    machines = plant.machines.select("machine_id")
    machine_products = plant.runs.select("machine_id", "product_id").distinct()
    machine_products = semi_join(machine_products, machines, "machine_id")
    machine_products = materialize(
        semi_join(machine_products, plant.products, "product_id")
    )
    representatives = machine_products.groupBy("product_id").agg(
        F.min("machine_id").alias("a")
    )
    edges = lookup(machine_products, representatives, "product_id").withColumnRenamed(
        "machine_id", "b"
    )

    product_counts = representatives.groupBy(F.col("a").alias("machine_id")).agg(
        F.count("*").alias("n_led")
    )
    members = with_component(machines, "machine_id", edges).join(
        product_counts, "machine_id", "left"
    )
    return with_group_aggregates(
        materialize(members.fillna(0)),
        "component",
        group_id=F.min("machine_id"),
        n_machines=F.count("*"),
        n_products=F.sum("n_led"),
    ).select("machine_id", "group_id", "n_machines", "n_products")


@job
def machine_loss_clusters(
    spark: SparkSession, source: Source, n_clusters: int = 4, min_runs: int = 30
) -> DataFrame:
    """Cluster machines by availability, performance and quality so each cluster can share a plan.

    The three means are standardized to give them equal weight. Clusters are numbered in order of
    their lowest machine ID.
    """
    plant = Plant(spark, source)
    mean_cols = [f"mean_{name}" for name in COMPONENTS]
    machine_stats = materialize(
        get_scored_runs(plant.runs, plant.machines)
        .filter("is_listed")
        .groupBy("machine_id")
        .agg(F.count("*").alias("n_runs"), *mean_measures(COMPONENTS))
        .filter(F.col("n_runs") >= min_runs)
    )
    moments = machine_stats.agg(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in mean_cols)
    ).first()
    scaled_features = {
        name: F.coalesce(
            safe_divide(F.col(f"mean_{name}") - mean, F.lit(stddev)), F.lit(0.0)
        )
        for name, (mean, stddev) in zip(COMPONENTS, moments, strict=True)
    }
    clustered = with_cluster(
        machine_stats.withColumns(scaled_features), COMPONENTS, n_clusters
    )
    cluster_number = (
        F.row_number().over(Window.orderBy(F.min("machine_id"))).cast("bigint")
    )
    cluster_mapping = clustered.groupBy("cluster").agg(
        cluster_number.alias("cluster_no")
    )
    return lookup(clustered, cluster_mapping, "cluster").select(
        "machine_id", *mean_cols, "cluster_no"
    )


@job
def frequent_reason_sets(
    spark: SparkSession, source: Source, one_run_in: int = 200, min_runs: int = 5
) -> DataFrame:
    """Find frequent itemsets of two or more known stop reasons that occur in the same run.

    An itemset must occur in at least ``min_runs`` runs, and in at least one of every ``one_run_in``
    runs with a stop. A ``lift`` above 1 means its reasons co-occur more often than they would if
    independent.
    """
    plant = Plant(spark, source)
    valid_stops = semi_join(
        drop_null_rows(plant.stops, "run_id"), plant.reasons, "reason_id"
    )
    reason_counts = (
        valid_stops.groupBy("reason_id")
        .count()
        .filter(F.col("count") >= min_runs)
        .collect()
    )
    reasons = [
        reason for reason, _ in sorted(reason_counts, key=lambda row: -row["count"])
    ]
    baskets = materialize(count_baskets(valid_stops, "run_id", "reason_id", reasons))
    n_baskets = baskets.agg(F.sum("freq")).first()[0] or 0
    min_support_count = max(math.ceil(n_baskets / one_run_in), min_runs)
    reason_ids = F.transform(
        "items", lambda index: F.lit(reasons).cast("array<string>")[index]
    )
    itemsets = materialize(
        find_frequent_itemsets(baskets, min_support_count).withColumn(
            "items", reason_ids
        )
    )

    support = safe_divide("freq", F.lit(n_baskets))
    item_supports = itemsets.filter(F.size("items") == 1).select(
        F.col("items")[0].alias("reason_id"), support.alias("own_share")
    )
    exploded_itemsets = itemsets.filter(F.size("items") > 1).withColumn(
        "reason_id", F.explode("items")
    )
    return (
        lookup(exploded_itemsets, item_supports, "reason_id")
        .groupBy("items", "freq")
        .agg(F.product("own_share").alias("chance_share"))
        .select(
            F.array_join(F.sort_array("items"), ",").alias("reason_ids"),
            F.size("items").cast("bigint").alias("set_size"),
            F.col("freq").alias("n_runs"),
            (support / F.col("chance_share")).alias("lift"),
        )
    )
