"""Graph algorithms on a DataFrame of links (edges) with the columns ``source`` and ``target``.

Every step is a join or an aggregation, so no task holds a whole neighbourhood or component. Each
iteration is checkpointed to a scratch table to truncate lineage and limit recomputation after executor loss.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.combine import lookup_join, union_by_name
from tallyhouse.runtime.scratch import (
    RollingCheckpoint,
    materialize,
    materialize_counted,
    materialize_measured,
)

# Target shard size when splitting a node's outgoing links.
LINKS_PER_SHARD = 20_000


def connected_components(links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``component`` (the minimum node ID) and the component's ``size``.

    Uses randomised contraction: every node merges into its lowest-hash neighbour until no edges
    remain. Hashes change each iteration, so a constant fraction of nodes is eliminated regardless of
    topology, and even a long chain takes a logarithmic number of progressively cheaper iterations. See
    Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
    """
    edges, _ = materialize_counted(_to_undirected_edges(links))
    label_maps = []
    for iteration in count():
        label_map = materialize(_merge_targets(edges, iteration))
        label_maps.append(label_map)
        contracted = _relabel_nodes(
            _relabel_nodes(edges, label_map, "source"), label_map, "target"
        )
        edges, edge_count = materialize_counted(_to_undirected_edges(contracted))
        if not edge_count:
            break

    labels = label_maps.pop()
    while label_maps:
        labels = _relabel_nodes(label_maps.pop(), labels, "label")
    labels = materialize(labels)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels, components, "label").drop("label")


def page_rank(
    links: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each linked ``node``. Duplicate links add weight, and scores sum to 1.

    Dangling nodes (no outgoing links) distribute their score across all nodes. Links are partitioned
    once by source and shard, so each iteration shuffles only the scores.
    """
    weighted_links, link_count = materialize_counted(
        links.groupBy("source", "target").agg(F.count("*").alias("weight"))
    )
    endpoints = union_by_name(
        [
            weighted_links.selectExpr("source AS node", "weight"),
            weighted_links.selectExpr("target AS node"),
        ]
    )
    nodes, (node_count, dangling_count) = materialize_measured(
        endpoints.groupBy("node").agg(
            F.sum("weight").alias("outgoing"),
            F.ceil(F.count("weight") / LINKS_PER_SHARD).alias("shards"),
        ),
        F.struct(F.count("*"), F.count_if(F.col("outgoing").isNull())),
    )
    scores = nodes.withColumn("score", F.try_divide(F.lit(1.0), F.lit(node_count)))
    if not node_count:
        return scores.select("node", "score")

    outgoing_links = lookup_join(
        weighted_links.withColumnRenamed("source", "node"), nodes, "node"
    )
    with _partitioned_links(
        outgoing_links, link_count, "weight / outgoing AS share"
    ) as cached_links:
        dangling_mass, checkpoint = dangling_count / node_count, RollingCheckpoint()
        for _ in range(iterations):
            contributions = _join_outgoing_links(cached_links, scores).selectExpr(
                "target AS node", "score * share AS received"
            )
            base_score = (1 - damping + damping * dangling_mass) / node_count
            scores, dangling_mass = checkpoint.advance(
                union_by_name([nodes, contributions])
                .groupBy("node")
                .agg(
                    F.max("shards").alias("shards"),
                    (base_score + damping * F.zeroifnull(F.sum("received"))).alias(
                        "score"
                    ),
                ),
                F.expr("sum(IF(shards = 0, score, 0))"),
            )
    return scores.select("node", "score")


def reachable_nodes(links: DataFrame, origins: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``origins``, a DataFrame with a single ``node`` column.

    Each row includes the minimum ``hops`` from any origin and the smallest ``origin`` at that distance.

    A node with in-degree 1 is one hop past its predecessor, so pointer jumping first compresses chains
    and trees of such nodes to distances from their upstream junction (an origin or a node with in-degree > 1).
    The search then runs only between junctions, over links shuffled once, until no distance improves.
    """
    edges = materialize(links.selectExpr("source AS node", "target").distinct())
    predecessors = union_by_name(
        [
            edges.selectExpr("target AS node", "node AS before"),
            origins.selectExpr("node", "1 AS starts"),
        ]
    )
    nodes = materialize(
        predecessors.groupBy("node").agg(
            F.expr("count(starts) > 0 AS is_origin"),
            F.expr("count(starts) > 0 OR count(before) > 1 AS is_junction"),
            F.min("before").alias("before"),
        )
    )
    upstream_junctions = _find_upstream_junctions(nodes)
    junction_edges = lookup_join(
        edges,
        nodes.filter("is_junction").selectExpr("node AS target"),
        "target",
        "left_semi",
    )
    shortcuts = lookup_join(junction_edges, upstream_junctions, "node").groupBy(
        F.col("junction").alias("node"), "target"
    )
    distances = _shortest_paths(
        shortcuts.agg((F.min("steps") + 1).alias("steps")), nodes.filter("is_origin")
    )
    return lookup_join(
        upstream_junctions, distances.withColumnRenamed("node", "junction"), "junction"
    ).selectExpr("node", "int(hops + steps) AS hops", "origin")


def _find_upstream_junctions(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with its upstream ``junction`` and the distance from it in ``steps``.

    Each round of pointer jumping resolves at least one node per chain. If a round resolves none, the
    remaining nodes are on or downstream of cycles with no incoming link, and are dropped.
    """
    initial_exprs = (
        "IF(is_junction, node, before) AS junction",
        "IF(is_junction, 0L, 1L) AS steps",
    )
    pointers = nodes.selectExpr("node", *initial_exprs, "is_junction AS done")
    previous_count = None
    checkpoint = RollingCheckpoint()
    while True:
        pointers, unresolved_count = checkpoint.advance(
            pointers, F.expr("count_if(NOT done)")
        )
        if unresolved_count in (0, previous_count):
            return pointers.filter("done").drop("done")
        next_pointers = pointers.selectExpr(
            "node AS junction", "junction AS next", "steps AS more", "done"
        )
        advanced_pointers = lookup_join(
            pointers.filter("NOT done").drop("done"), next_pointers, "junction"
        ).selectExpr("node", "next AS junction", "steps + more AS steps", "done")
        pointers = union_by_name([pointers.filter("done"), advanced_pointers])
        previous_count = unresolved_count


def _shortest_paths(links: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the minimum (``hops``, ``origin``) for each reachable ``node``, weighting links by ``steps``."""
    links, link_count = materialize_counted(links)
    node_state = materialize(
        links.groupBy("node").agg(
            F.ceil(F.count("*") / LINKS_PER_SHARD).alias("shards")
        )
    )
    candidates = origins.selectExpr(
        "node", "struct(0L AS hops, node AS origin, TRUE AS is_new) AS best"
    )
    with _partitioned_links(
        lookup_join(links, node_state, "node"), link_count, "steps"
    ) as cached_links:
        checkpoint = RollingCheckpoint()
        while True:
            by_node = union_by_name([node_state, candidates]).groupBy("node")
            node_state, improved_count = checkpoint.advance(
                by_node.agg(
                    F.max("shards").alias("shards"), F.min("best").alias("best")
                ),
                F.count_if("best.is_new"),
            )
            if not improved_count:
                return node_state.filter("best IS NOT NULL").select(
                    "node", "best.hops", "best.origin"
                )
            candidates = _join_outgoing_links(
                cached_links, node_state.filter("best.is_new")
            ).selectExpr(
                "target AS node",
                "struct(best.hops + steps AS hops, best.origin AS origin, TRUE AS is_new) AS best",
            )
            node_state = node_state.withColumn(
                "best", F.col("best").withField("is_new", F.lit(False))
            )


@contextmanager
def _partitioned_links(
    links: DataFrame, link_count: int, value: str
) -> Iterator[DataFrame]:
    """Cache links partitioned and sorted for ``_join_outgoing_links``. Each must carry its node's ``shards`` count."""
    max_partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cached_links = (
        links.selectExpr(
            "node", "pmod(xxhash64(target), shards) + 1 AS shard", "target", value
        )
        .repartition(
            min(max_partitions, 1 + link_count // LINKS_PER_SHARD), "node", "shard"
        )
        .sortWithinPartitions("node", "shard")
        .persist()
    )
    try:
        yield cached_links
    finally:
        cached_links.unpersist()


def _join_outgoing_links(cached_links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join nodes to their outgoing links. Only the nodes are shuffled."""
    source_shards = nodes.filter("shards > 0").withColumn(
        "shard", F.expr("explode(sequence(1, shards))")
    )
    return cached_links.join(source_shards, ["node", "shard"])


def _to_undirected_edges(links: DataFrame) -> DataFrame:
    """Convert links to deduplicated undirected edges, dropping self-loops."""
    endpoints = (
        "least(source, target) AS source",
        "greatest(source, target) AS target",
    )
    return links.filter("source != target").selectExpr(*endpoints).distinct()


def _merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each ``node`` to the ``label`` it merges into by following the neighbourhood's lowest hash twice."""
    bidirectional_edges = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, neighbour)"
    )
    label_sql = f"""least(min(struct(xxhash64({iteration}, neighbour) AS hash, neighbour AS label)),
                      struct(xxhash64({iteration}, node) AS hash, node AS label)).label AS label"""
    labels = (
        bidirectional_edges.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.expr(label_sql))
    )
    return _relabel_nodes(labels, labels, "label")


def _relabel_nodes(rows: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    labelled = lookup_join(
        rows,
        labels.selectExpr(f"node AS {column}", "label AS new_label"),
        column,
        "left",
    )
    return labelled.withColumn(column, F.coalesce("new_label", column)).drop(
        "new_label"
    )
