"""Connected components over an edge list with the alternating Large-Star
and Small-Star rounds of Kiveris et al. ("Connected Components in MapReduce
and Beyond", SoCC 2014), expressed as DataFrame aggregations and joins.

* Large-Star: every node links each strictly larger neighbour to the
  smallest node among itself and its neighbours.
* Small-Star: every node links itself and each smaller neighbour to the
  smallest node among itself and its smaller neighbours.

Both keep components intact, and alternating them turns every component
into a star around its smallest node within O(log^2 n) rounds.  Each round
is a grouped ``min`` per node (partial aggregation map-side, so a hub with
millions of edges does not put them in one task) and a join back to the
edges.  Each round is one job that writes its edges to the shared checkpoint
folder, which cuts the lineage; the same job counts and sums up the edges'
hashes, and the loop stops when a round leaves both unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from storelens.session import new_work_dir


def _downward(edges: DataFrame, scope: list[str]) -> DataFrame:
    """Each edge once, from its larger node ``u`` to its smaller node ``v``."""
    return (edges.where(F.col("u") != F.col("v"))
            .select(*scope, F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())


def _large_star(edges: DataFrame, scope: list[str]) -> DataFrame:
    both = edges.unionByName(edges.select(*scope, F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy(*scope, "u").agg(F.min("v").alias("m"))
    low = low.select(*scope, "u", F.least("u", "m").alias("m"))
    return (both.join(low, [*scope, "u"]).where(F.col("v") > F.col("u"))
            .select(*scope, F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame, scope: list[str]) -> DataFrame:
    # Edges lead from larger to smaller nodes, so all of a node's ``v`` are smaller.
    low = edges.groupBy(*scope, "u").agg(F.min("v").alias("m"))
    linked_nbrs = (edges.join(low, [*scope, "u"])
                   .select(*scope, F.col("v").alias("u"), F.col("m").alias("v")))
    linked_self = low.select(*scope, "u", F.col("m").alias("v"))
    # Every edge is a smaller-neighbour edge of its larger end, so the two
    # link sets above replace all edges.
    return _downward(linked_nbrs.unionByName(linked_self), scope)


def _written(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """``edges`` written and read back, with their number and sum of hashes."""
    seen, path = Observation(), new_work_dir(edges.sparkSession, "components")
    hashes = F.xxhash64(*edges.columns).cast("decimal(20,0)")
    edges.observe(seen, F.count(F.lit(1)).alias("n"), F.sum(hashes).alias("hashes")).write.parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path), (seen.get["n"], seen.get["hashes"])


def connected_components(edges: DataFrame, nodes: DataFrame | None = None, scope: Sequence[str] = ()) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``edges`` has columns ``*scope, src, dst``; ``nodes`` has ``*scope, node``
    and may be left out if only nodes with an edge to another are wanted.
    Components never cross ``scope`` (for example a tenant).  Returns
    ``*scope, node, component``.
    """
    scope = list(scope)
    current, state = _written(_downward(edges.select(*scope, F.col("src").alias("u"), F.col("dst").alias("v")), scope))
    before = (0, None)
    while state not in (before, (0, None)):
        before = state
        current, state = _written(_small_star(_large_star(current, scope), scope))
    # All edges now lead to the smallest node of their component.
    centre = current.select(*scope, F.col("u").alias("node"), F.col("v").alias("component"))
    centre = centre.unionByName(centre.select(*scope, F.col("component").alias("node"), "component").distinct())
    if nodes is None:
        return centre
    all_nodes = nodes.select(*scope, "node").distinct()
    return (all_nodes.join(centre, [*scope, "node"], "left")
            .select(*scope, "node", F.coalesce("component", "node").alias("component")))
