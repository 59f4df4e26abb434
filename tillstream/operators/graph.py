"""Iterative graph algorithms implemented with joins and aggregations.

High-degree nodes are expected: joins on a node are salted for hot keys, and everything else is an aggregation.
Lineage is truncated by checkpointing to shared storage, so a lost executor costs a few iterations at most.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    substr,
    when,
)

from tillstream.operators.skew import SaltedJoin, lookup_join
from tillstream.session import get_shuffle_partitions
from tillstream.sources.scratch import IterationState, cached, materialize

CHECKPOINT_INTERVAL = 5


def propagate(
    edges: DataFrame, initial_values: DataFrame, iterations: int
) -> DataFrame:
    """Iterate `value(target) = sum(weight * value(origin) + constant)` over each node's incoming edges.

    `edges` has origin, target, weight and constant, and should be cheap to read. `initial_values` and the result
    have node and value. Every node needs an incoming edge, even if only a zero-weight self-loop. The edges are
    partitioned once; each iteration shuffles only values.
    """
    salted_join = SaltedJoin(edges, ["origin"])
    join_keys = salted_join.join_keys
    partitioned_edges = salted_join.scatter(edges).repartition(
        get_shuffle_partitions(edges.sparkSession), *join_keys
    )
    incoming_sum = F.sum(col("weight") * col("value") + col("constant")).alias("value")
    values = initial_values.select(col("node").alias("origin"), "value")
    state = IterationState()
    with cached(partitioned_edges.sortWithinPartitions(*join_keys)) as cached_edges:
        for iteration in range(1, iterations + 1):
            messages = cached_edges.join(salted_join.replicate(values), join_keys)
            values = messages.groupBy(col("target").alias("origin")).agg(incoming_sum)
            if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                values = state.advance(values)
    return values.withColumnRenamed("origin", "node")


def compute_page_rank(
    nodes: DataFrame, links: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return each node's PageRank as `value`. `links` has one row per origin and target, with their `count`.

    Dangling nodes distribute their score across all nodes. To avoid an extra pass per iteration, their total
    score is tracked as the value of a virtual node, which receives a copy of every contribution they receive.
    """
    out_degrees = links.groupBy(col("origin").alias("node")).agg(
        F.sum("count").alias("links_out")
    )
    nodes = materialize(nodes.join(out_degrees, "node", "left"))
    num_nodes, num_linked = nodes.agg(count("*"), count("links_out")).first()
    uniform_score = 1 / max(num_nodes, 1)
    virtual_node = lit("")

    def prefix_id(column: str) -> Column:
        """Prefix a node ID to reserve the empty string for the virtual node."""
        return concat(lit(":"), column)

    links_with_degree = lookup_join(
        links, nodes.toDF("origin", "links_out"), ["origin"]
    )
    link_edges = lookup_join(
        links_with_degree, nodes.toDF("target", "onward_links"), ["target"], like=links
    ).select(
        prefix_id("origin").alias("origin"),
        "target",
        "onward_links",
        (damping * col("count") / col("links_out")).alias("weight"),
        lit(0.0).alias("constant"),
    )
    teleport_edges = nodes.toDF("target", "onward_links").withColumns(
        {
            "origin": virtual_node,
            "weight": lit(damping * uniform_score),
            "constant": lit((1 - damping) * uniform_score),
        }
    )
    is_dangling = col("onward_links").isNull()
    targets = when(is_dangling, array(prefix_id("target"), virtual_node)).otherwise(
        array(prefix_id("target"))
    )
    edges = link_edges.unionByName(teleport_edges).select(
        "origin", explode(targets).alias("target"), "weight", "constant"
    )

    one_row = nodes.sparkSession.range(1)
    edges = materialize(
        edges.union(one_row.select(virtual_node, virtual_node, lit(0.0), lit(0.0)))
    )
    initial = nodes.select(
        prefix_id("node").alias("node"), lit(uniform_score).alias("value")
    )
    scores = propagate(
        edges,
        initial.union(
            one_row.select(virtual_node, lit((num_nodes - num_linked) * uniform_score))
        ),
        iterations,
    )
    return scores.where(col("node") != virtual_node).withColumn(
        "node", substr("node", lit(2))
    )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to its `root`, the smallest node in its connected component. Roots get no row.

    `links` has the columns node and root, with root < node. Large-star and small-star steps alternate, preserving
    connectivity, until each component is a star. The number of iterations is roughly logarithmic in
    the length of the longest path (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    state = IterationState()
    links = state.advance(links.distinct())
    steps = [_large_star, _small_star]
    unchanged_steps = 0
    while unchanged_steps < len(steps):
        min_neighbours = links.groupBy("node").agg(F.min("root").alias("least"))
        changes = Observation()
        rewired = (
            steps[0](links, min_neighbours)
            .groupBy("node", "root")
            .agg(bool_or("moved").alias("moved"))
        )
        links = state.advance(
            rewired.observe(changes, count_if("moved").alias("moved")).drop("moved")
        )
        unchanged_steps = 0 if changes.get["moved"] else unchanged_steps + 1
        steps.reverse()
    return links


def _large_star(links: DataFrame, least: DataFrame) -> DataFrame:
    """Apply the large-star step: if a link's root has smaller neighbours, repoint the link to the smallest."""
    joined = lookup_join(
        links, least.withColumnRenamed("node", "root"), ["root"], "left"
    )
    return joined.select(
        "node",
        coalesce("least", "root").alias("root"),
        col("least").isNotNull().alias("moved"),
    )


def _small_star(links: DataFrame, least: DataFrame) -> DataFrame:
    """Apply the small-star step: link each node and its other smaller neighbours to its smallest neighbour."""
    is_moved = col("root") != col("least")
    node = when(is_moved, col("root")).otherwise(col("node"))
    joined = lookup_join(links, least, ["node"])
    return joined.select(
        node.alias("node"), col("least").alias("root"), is_moved.alias("moved")
    )
