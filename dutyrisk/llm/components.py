"""Connected components of a large graph, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyrisk.sources.sinks import Staging


def _point_to_smallest(edges: DataFrame, staging: Staging, name: str) -> DataFrame:
    """Replace each edge (node, other) by (other, smallest neighbour of node).

    The smallest neighbours are stored first, so that both sides of the join
    are plain scans and a node with very many edges is split over tasks.
    """
    smallest = staging.stage(edges.groupBy("node").agg(F.min("other").alias("smallest")), name)
    return edges.join(smallest, "node").select("node", "other", F.least("node", "smallest").alias("smallest"))


def connected_components(edges: DataFrame, staging: Staging) -> DataFrame:
    """The smallest reachable node for every node that has an edge.

    ``edges`` has two columns of one type; direction, repeats and loops do not
    matter, and edges with a null end are ignored. Returns ``node`` and
    ``root``. Every round links larger neighbours to a node's smallest one and
    then smaller neighbours likewise, which turns any graph into stars in
    about log(size) rounds; each round is stored, so a lost executor repeats
    at most one.
    """
    stars = staging.stage(
        edges.toDF("a", "b").where("a != b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
        .distinct(),
        "edges",
    )
    before, rounds = None, 0
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select("node", F.col("other").alias("root")).unionByName(
                stars.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct())
        before, rounds = state, rounds + 1
        both_ways = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (
            _point_to_smallest(both_ways, staging, f"large-{rounds}")
            .where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("node"), F.col("smallest").alias("other"))
            .distinct()
        )
        large = staging.stage(large, f"large-star-{rounds}")
        small = _point_to_smallest(large, staging, f"small-{rounds}")
        stars = staging.stage(
            small.select(F.explode(F.array("node", "other")).alias("node"), F.col("smallest").alias("other"))
            .where(F.col("node") != F.col("other"))
            .distinct(),
            f"small-star-{rounds}",
        )
