"""Connected components of a bipartite link graph, on DataFrames.

Nodes (e.g. logins) are linked through shared values (e.g. IP addresses).
Minimum-label propagation alternates two aggregates: each value takes the
smallest label of its nodes, then each node the smallest label of its
values.  The number of rounds is the graph's diameter in hops; each round
is two hash aggregates and two joins, and the labels are checkpointed to
the cluster's checkpoint folder every few rounds so lineage stays short.
A value shared by a third of all nodes is handled by partial aggregation
and by adaptive execution splitting the skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.session import checkpoint_root


def connected_components(edges: DataFrame, scope: list[str], node: str, value: str) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``edges`` has ``scope`` columns (components never cross a scope, e.g. a
    router), a ``node`` and a ``value`` column.  Returns scope, node and
    ``component``.

    Each round takes the smallest label two hops away (node -> value ->
    node), then jumps once more through the label table (a node takes the
    label of its label), which shortens long chains geometrically.  The
    label table (one row per node) is checkpointed every round, so each
    round's plan has constant size and a lost executor recomputes at most
    one round.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.select(*scope, node, value).distinct().checkpoint(eager=True)
    labels = e.select(*scope, node).distinct().withColumn("component", F.col(node)).checkpoint(eager=True)
    while True:
        by_value = (e.join(labels, [*scope, node])
                    .groupBy(*scope, value).agg(F.min("component").alias("_c")))
        proposed = (e.join(by_value, [*scope, value])
                    .groupBy(*scope, node).agg(F.min("_c").alias("_p")))
        stepped = (labels.join(proposed, [*scope, node], "left")
                   .select(*scope, node, F.col("component").alias("_old"),
                           F.least(F.col("component"), F.coalesce("_p", "component")).alias("component"))
                   .persist())
        roots = stepped.select(*scope, F.col(node).alias("component"), F.col("component").alias("_jump"))
        jumped = (stepped.join(roots, [*scope, "component"], "left")
                  .select(*scope, node, "_old",
                          F.least(F.col("component"), F.coalesce("_jump", "component")).alias("component"))
                  .checkpoint(eager=True))
        stepped.unpersist()
        moved = jumped.filter(F.col("component") < F.col("_old")).limit(1).count()
        labels = jumped.select(*scope, node, "component")
        if moved == 0:
            return labels
