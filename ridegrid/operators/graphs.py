"""Connected components and PageRank over edge lists with integer node IDs."""

from collections.abc import Iterable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.literals import create_local_df, sql_double
from ridegrid.operators.joins import lookup_join
from ridegrid.workspace import cached, materialise

# Graphs with at most this many edges (two integers each) are processed on the driver.
MAX_LOCAL_EDGES = 100_000
# Nodes with more outgoing edges than this are salted to spread their edges over several tasks.
EDGES_PER_SALT_BUCKET = 10_000

_EDGES_PER_TASK = 5_000_000


def connected_components(
    edges: DataFrame, local_links: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return ``(node, component)`` for each node in the undirected ``(source, target)`` edges.

    A component is identified by one of its nodes. Large graphs are reduced by randomised
    contraction (Boegeholz, Brand and Todor, 2020): each node merges into the member of its
    neighbourhood with the smallest hash, which removes a constant fraction of the nodes per
    iteration regardless of path length. Each hash seed is reused for several iterations, since a
    star then collapses in two. Once at most ``local_links`` edges remain, they are resolved with
    union-find on the driver.
    """
    edges = edges.select("source", "target")
    contractions = []
    for iteration in count():
        local_edges = edges.take(local_links + 1)
        if len(local_edges) <= local_links:
            break
        neighbourhoods = edges.selectExpr(
            "stack(4, source, source, source, target, target, source, target, target)"
            " AS (node, member)"
        )
        contraction = materialise(
            neighbourhoods.groupBy("node").agg(
                F.expr(
                    f"min_by(member, xxhash64(member, {iteration // 4})) AS component"
                )
            )
        )
        contractions.append(contraction)
        for endpoint in ("source", "target"):
            edges = edges.join(
                contraction.toDF(endpoint, "merged"), endpoint
            ).withColumn(endpoint, F.col("merged"))
            edges = edges.drop("merged")
        edges = materialise(
            edges.filter("source != target").select("source", "target").distinct()
        )

    roots = _union_find(local_edges).items()
    components = create_local_df(
        edges.sparkSession, roots, "node BIGINT, component BIGINT"
    )
    for contraction in reversed(contractions):
        components = materialise(
            contraction.join(
                components.toDF("component", "root"), "component", "left"
            ).selectExpr("node", "nvl(root, component) AS component")
        )
    return components


def _union_find(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for source, target in edges:
        parents[find_root(source)] = find_root(target)
    return {node: find_root(node) for node in parents}


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_lane: int = EDGES_PER_SALT_BUCKET,
) -> DataFrame:
    """Return PageRank ``(node, score)`` after a fixed number of iterations from uniform scores.

    ``edges`` is ``(source, target, weight)`` with one row per pair, and ``nodes`` is
    ``(node, out_weight)``. Dangling nodes (no outgoing weight) distribute their score to all nodes.

    Edges are partitioned by source and cached once, so they are never reshuffled. Edges of
    high-degree nodes are salted into buckets (the ``lane`` column), and the node's score is
    replicated to each bucket. The dangling mass is a single scalar per iteration.
    """
    num_nodes = max(nodes.count(), 1)
    salt_counts = edges.groupBy("source").agg(
        F.expr(f"ceil(count(*) / {links_per_lane}) AS lanes")
    )
    nodes = materialise(
        nodes.join(salt_counts.toDF("node", "lanes"), "node", "left").na.fill(0)
    )
    source_nodes = nodes.filter("lanes > 0").withColumnRenamed("node", "source")
    transitions = materialise(
        lookup_join(
            edges, source_nodes, ["source"], "inner", row_counts="lanes"
        ).selectExpr(
            "source",
            "pmod(xxhash64(target), lanes) AS lane",
            "target",
            "weight / out_weight AS share",
        )
    )
    num_partitions = max(
        nodes.sparkSession.sparkContext.defaultParallelism,
        transitions.count() // _EDGES_PER_TASK,
    )
    zero_contributions = nodes.selectExpr("node", "lanes", "0D AS received")
    scores = nodes.selectExpr("node", "lanes", f"{sql_double(1 / num_nodes)} AS score")
    with cached(
        transitions.repartition(num_partitions, "source", "lane")
    ) as transitions:
        for _ in range(iterations):
            (dangling_mass,) = scores.selectExpr(
                "nvl(sum(score) FILTER (WHERE lanes = 0), 0)"
            ).first()
            base_score_sql = sql_double(
                (1 - damping + damping * dangling_mass) / num_nodes
            )
            salted_scores = scores.filter("lanes > 0").selectExpr(
                "node AS source", "explode(sequence(0, lanes - 1)) AS lane", "score"
            )
            scored_edges = transitions.join(
                salted_scores.hint("shuffle_hash"), ["source", "lane"]
            )
            scores = materialise(
                zero_contributions.union(
                    scored_edges.selectExpr("target", "0L", "share * score")
                )
                .groupBy("node")
                .agg(
                    F.expr("max(lanes) AS lanes"),
                    F.expr(f"{base_score_sql} + {damping}D * sum(received) AS score"),
                )
            )
    return scores.select("node", "score")
