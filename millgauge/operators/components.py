"""Connected components of a graph that is too large for one machine."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millgauge.operators.joins import lookup
from millgauge.sources.folders import materialize


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = (F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return materialize(
        edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Select each node's ``leader``: the minimum among the node and its neighbours.

    Nodes are ordered by id on even iterations and by hash on odd iterations.
    """
    incident_edges = edges.select("a", "b", F.explode(F.array("a", "b")).alias("node"))
    if iteration % 2 == 0:
        return incident_edges.groupBy("node").agg(F.min("a").alias("leader"))
    sort_keys = (
        F.struct(F.xxhash64(endpoint, F.lit(iteration)), F.col(endpoint).alias("id"))
        for endpoint in "ab"
    )
    return incident_edges.groupBy("node").agg(
        F.min(F.least(*sort_keys))["id"].alias("leader")
    )


def _relabel_nodes(rows: DataFrame, node_col: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, if it has one."""
    joined = lookup(rows, leaders.toDF(node_col, "_leader"), node_col)
    return joined.withColumn(node_col, F.coalesce("_leader", node_col)).select(
        *rows.columns
    )


def with_component(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` id shared by all nodes connected through ``edges`` (``a``, ``b``).

    Each iteration merges every node into a leader among its neighbours, until no edges remain.
    Leaders are chosen alternately by id, which contracts a hub at once, and by a reseeded hash,
    which shrinks any graph by a constant factor (randomised contraction; Bögeholz, Brand and Todor,
    2020). The number of iterations is therefore logarithmic even for a long chain, and each is
    cheaper than the last.
    """
    edges, leader_maps = _normalize_edges(edges), []
    for iteration in count():
        if edges.isEmpty():
            break
        leader_maps.append(_select_leaders(edges, iteration))
        edges = _normalize_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "a", leader_maps[-1]), "b", leader_maps[-1]
            )
        )

    # Compose the mappings in reverse order, so all but the final joins are between small tables.
    while len(leader_maps) > 1:
        last_map = leader_maps.pop()
        leader_maps[-1] = _relabel_nodes(leader_maps[-1], "leader", last_map)
    labelled = nodes.withColumn("component", F.col(node_col))
    return (
        _relabel_nodes(labelled, "component", leader_maps[0])
        if leader_maps
        else labelled
    )
