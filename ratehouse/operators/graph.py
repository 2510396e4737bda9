"""Graph algorithms for chain roots and connected components, in logarithmically many passes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.operators.skew import salted_join
from ratehouse.scratch import materialize


def find_chain_roots(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``root`` of its chain and the number of ``hops`` to it.

    ``edges`` has a unique ``node`` and a nullable ``successor``. A root is a node whose successor
    is null or not a known node. Nodes in or leading into a cycle are excluded. Pointer jumping
    doubles the distance covered in each iteration, so once an iteration resolves no nodes, only
    cycles remain.
    """
    nodes = edges.selectExpr("node AS successor", "true AS listed")
    state = materialize(
        salted_join(edges, nodes, ["successor"], "left").selectExpr(
            "node",
            "if(listed, successor, node) AS target",
            "if(listed, 1L, 0L) AS hops",
            "listed IS NULL AS settled",
        )
    )
    prev_unresolved_count = None
    while (unresolved_count := state.filter("NOT settled").count()) not in (
        0,
        prev_unresolved_count,
    ):
        prev_unresolved_count = unresolved_count
        next_hops = state.selectExpr(
            "node AS target", "struct(target, hops, settled) AS onward"
        )
        updated_state = salted_join(
            state.filter("NOT settled"), next_hops, ["target"]
        ).selectExpr(
            "node", "onward.target", "hops + onward.hops AS hops", "onward.settled"
        )
        state = materialize(state.filter("settled").unionByName(updated_state))
    return state.filter("settled").selectExpr("node", "target AS root", "hops")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has the columns ``node`` and ``other``. Alternates the large-star and small-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never increase
    the number of edges.
    """
    edges = materialize(
        edges.filter("node != other")
        .selectExpr("greatest(node, other) AS node", "least(node, other) AS other")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    roots = edges.selectExpr("other AS node", "other AS root").distinct()
    return edges.withColumnRenamed("other", "root").unionByName(roots)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("least"))
        .filter("least < node AND degree > 1")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.expr("least(node, min(other)) AS least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges = _symmetrize_edges(edges)
    larger_neighbours = salted_join(
        edges.filter("other > node"), _min_neighbours(edges), ["node"]
    )
    return larger_neighbours.selectExpr("other AS node", "least AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return (
        salted_join(edges, _min_neighbours(edges), ["node"])
        .selectExpr("if(other = least, node, other) AS node", "least AS other")
        .distinct()
    )
