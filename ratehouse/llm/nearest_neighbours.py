"""Approximate nearest neighbours by cosine similarity, using beam search on an NN-descent graph.

NN-descent (Dong, Charikar and Li, 2011) assumes that a neighbour's neighbour is likely to be a
neighbour too. Each iteration joins every node's neighbours and reverse neighbours with their
vectors, compares them pairwise, and merges better candidates into their neighbour lists. The lists
are initialized from small groups of nodes bucketed by random-hyperplane LSH.

Inputs have ``vec_id`` and ``embedding`` columns. Rows are dropped if the ID is null, or if the
vector is null, all zeros, or contains a null or non-finite value. Duplicate IDs are deduplicated by
keeping the lexicographically smallest vector, and short vectors are zero-padded.
"""

import logging
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.llm import neighbour_lists as lists
from ratehouse.llm.frames import keep, workspace
from ratehouse.operators.skew import salted_join

log = logging.getLogger(__name__)

HYPERPLANE_TABLES, GROUP_SIZE = 8, 512
# A search step's visits are broadcast up to this estimated size, and shuffled otherwise.
MAX_BROADCAST_BYTES = 16 << 20
_NO_THRESHOLD_SQL = "float('-Infinity')"


@dataclass(frozen=True)
class NeighbourGraph:
    """Materialized index tables. Identical vectors share one ``node``, keyed by their lowest ID."""

    rows: DataFrame  # vec_id, node
    nodes: DataFrame  # node, vector, code
    neighbourhoods: (
        DataFrame  # group, members: a node, its forward/reverse neighbours, their codes
    )
    cells: DataFrame  # cell, groups: the number of groups each LSH cell is split into
    entrances: (
        DataFrame  # group, entrance: the search entry point for each of those groups
    )
    dimensions: int
    bits: int


def build_graph(
    embeddings: DataFrame,
    *,
    degree: int = 32,
    convergence_threshold: float = 0.1,
    max_iterations: int = 20,
) -> NeighbourGraph:
    """Build a graph that links each vector to its approximate ``degree`` nearest neighbours.

    Stops once the fraction of edges replaced in an iteration is at most ``convergence_threshold``.
    Logs a warning and stops if the graph has not converged after ``max_iterations``.
    """
    with workspace(embeddings.sparkSession) as materialize:
        vectors = materialize(_filter_valid_embeddings(embeddings))
        num_vectors, dimensions = vectors.selectExpr(
            "count(*)", "coalesce(max(size(vector)), 1)"
        ).first()
        bits = (num_vectors // GROUP_SIZE).bit_length()
        nodes = vectors.groupBy("vector").agg(F.min("vec_id").alias("node"))
        nodes = keep(nodes.withColumn("code", _encode_vectors(dimensions)))
        rows = keep(salted_join(vectors, nodes.drop("code"), ["vector"]).drop("vector"))

        cell_assignments = materialize(
            _assign_cells(nodes.select("node", "code"), bits)
        )
        cells = keep(
            cell_assignments.groupBy("cell").agg(
                F.ceil(F.count("*") / GROUP_SIZE).alias("groups")
            )
        )
        group_assignments = materialize(_assign_groups(cell_assignments, cells))
        entry_points = keep(
            group_assignments.groupBy("group").agg(F.min("node").alias("entrance"))
        )
        groups = _collect_group_members(
            group_assignments.selectExpr(
                "*", f"{_NO_THRESHOLD_SQL} AS floor", "true AS fresh"
            )
        )
        graph = materialize(
            _refine_neighbour_lists(_init_neighbour_lists(nodes), groups, degree)
        )
        for _ in range(max_iterations):
            graph = materialize(
                _refine_neighbour_lists(
                    graph, _build_neighbourhoods(graph, degree), degree
                )
            )
            num_new_edges, num_edges = _count_entries(graph)
            if num_new_edges <= convergence_threshold * num_edges:
                break
        else:
            log.warning(
                "The neighbour graph has not settled after %d iterations.",
                max_iterations,
            )
        neighbourhoods = keep(_build_neighbourhoods(graph, degree))
    return NeighbourGraph(
        rows, nodes, neighbourhoods, cells, entry_points, dimensions, bits
    )


def search(
    graph: NeighbourGraph, queries: DataFrame, k: int, *, beam: int = 160
) -> DataFrame:
    """Return each query's approximate ``k`` nearest rows, excluding the row with the query's ID.

    Each query tracks the ``beam`` nearest nodes seen so far and expands newly added ones until none
    remain. The search starts from an entry point in each of the query's LSH cells, and from the
    query's own vector if it is in the graph. Returns ``query_id``, a 1-based ``rank``, ``vec_id``
    and the exact cosine similarity as ``score``. Ties are broken by the smaller ID.
    """
    num_candidates = 4 * (k + 1)
    beam = max(beam, num_candidates)
    with workspace(queries.sparkSession) as materialize:
        query_nodes = _filter_valid_embeddings(queries).withColumnRenamed(
            "vec_id", "node"
        )
        query_nodes = materialize(
            query_nodes.withColumn("code", _encode_vectors(graph.dimensions))
        )
        lsh_matches = _assign_groups(
            materialize(_assign_cells(query_nodes.drop("vector"), graph.bits)),
            graph.cells,
        )
        exact_matches = salted_join(
            query_nodes,
            graph.nodes.selectExpr("vector", "node AS entrance"),
            ["vector"],
        )
        visit_exprs = [
            "node",
            "code",
            "entrance AS group",
            f"{_NO_THRESHOLD_SQL} AS floor",
        ]
        lsh_matches = salted_join(lsh_matches, graph.entrances, ["group"])
        visits = materialize(
            lsh_matches.selectExpr(*visit_exprs).union(
                exact_matches.selectExpr(*visit_exprs)
            )
        )
        beams, num_pending = _init_neighbour_lists(query_nodes), visits.count()
        while num_pending:
            beams = materialize(
                _refine_neighbour_lists(
                    beams,
                    _join_queries_to_neighbourhoods(graph, visits, num_pending),
                    beam,
                )
            )
            visits = (
                _explode_neighbours(beams, beam)
                .filter("fresh")
                .withColumnRenamed("other", "group")
            )
            num_pending, _ = _count_entries(beams)
        candidates = beams.select(
            "node", F.explode(F.slice("others", 1, num_candidates)).alias("found")
        )
        return keep(
            _select_top_k_rows(
                graph,
                materialize(_compute_cosine_scores(graph, candidates, query_nodes)),
                k,
            )
        )


def _compute_cosine_scores(
    graph: NeighbourGraph, candidates: DataFrame, query_nodes: DataFrame
) -> DataFrame:
    pairs = candidates.join(query_nodes, "node").selectExpr(
        "node AS query_id", "vector AS query", "found AS node"
    )
    score = F.arrow_udf(lists.cosines, "double")("query", "vector").alias("score")
    return salted_join(pairs, graph.nodes, ["node"]).select("query_id", "node", score)


def _select_top_k_rows(
    graph: NeighbourGraph, scored_pairs: DataFrame, k: int
) -> DataFrame:
    top_rows_per_node = _top_n_per_key(graph.rows, "node", ["vec_id"], k + 1).drop(
        "rank"
    )
    candidates = salted_join(scored_pairs, top_rows_per_node, ["node"]).filter(
        "vec_id != query_id"
    )
    nearest = _top_n_per_key(candidates, "query_id", [F.desc("score"), "vec_id"], k)
    return nearest.select("query_id", "rank", "vec_id", "score")


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite_sql = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    return (
        embeddings.selectExpr(
            "bigint(vec_id) AS vec_id", "embedding::array<double> AS vector"
        )
        .filter(
            f"vec_id IS NOT NULL AND {is_finite_sql} AND exists(vector, x -> x != 0)"
        )
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _encode_vectors(dimensions: int) -> Column:
    def encode(vectors: pa.Array) -> pa.Array:
        return lists.encode(vectors, dimensions)

    return F.arrow_udf(encode, "binary")("vector")


def _assign_cells(nodes: DataFrame, bits: int) -> DataFrame:
    def compute_cells(codes: pa.Array) -> pa.Array:
        return lists.cells(codes, HYPERPLANE_TABLES, bits)

    return nodes.withColumn(
        "cell", F.explode_outer(F.arrow_udf(compute_cells, "array<long>")("code"))
    )


def _assign_groups(cell_assignments: DataFrame, cells: DataFrame) -> DataFrame:
    group_sql = "xxhash64(cell, pmod(xxhash64(node, cell), groups)) AS group"
    return salted_join(cell_assignments, cells, ["cell"]).selectExpr(
        "node", "code", group_sql
    )


def _top_n_per_key(rows: DataFrame, key: str, order: list, most: int) -> DataFrame:
    """Return the top ``most`` rows per key. Spark also applies this limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= most)


def _init_neighbour_lists(nodes: DataFrame) -> DataFrame:
    return nodes.selectExpr(
        "node", "code", "array() AS others", "array() AS scores", "array() AS fresh"
    )


def _get_score_threshold(max_neighbours: int) -> Column:
    return F.expr(
        f"coalesce(get(scores, {max_neighbours - 1}), {_NO_THRESHOLD_SQL})"
    ).alias("floor")


def _explode_neighbours(neighbour_lists: DataFrame, max_neighbours: int) -> DataFrame:
    entry = F.inline(F.arrays_zip("others", "scores", "fresh")).alias(
        "other", "score", "fresh"
    )
    return neighbour_lists.select(
        "node", "code", _get_score_threshold(max_neighbours), entry
    )


def _count_entries(neighbour_lists: DataFrame) -> tuple[int, int]:
    """Return the number of new (``fresh``) entries and total entries across all neighbour lists."""
    return (
        neighbour_lists.select(F.explode("fresh"))
        .selectExpr("count_if(col)", "count(*)")
        .first()
    )


def _collect_group_members(members: DataFrame, *keys: str) -> DataFrame:
    entry = F.struct("node", "code", "floor", "fresh")
    return members.groupBy("group", *keys).agg(F.collect_list(entry).alias("members"))


def _build_neighbourhoods(graph: DataFrame, degree: int) -> DataFrame:
    """Group each node with its neighbours and its ``degree`` nearest reverse neighbours."""
    edges = _explode_neighbours(graph, degree).select("node", "other", "score", "fresh")
    reverse_edges = _top_n_per_key(edges, "other", [F.desc("score"), "node"], degree)
    members = (
        edges.selectExpr("node AS group", "other AS node", "fresh")
        .union(reverse_edges.selectExpr("other", "node", "fresh"))
        .union(graph.selectExpr("node", "node", "false"))
    )
    members = members.join(
        graph.select("node", "code", _get_score_threshold(degree)), "node"
    )
    return _collect_group_members(members.repartition("group"))


def _join_queries_to_neighbourhoods(
    graph: NeighbourGraph, visits: DataFrame, due: int
) -> DataFrame:
    """Join each neighbourhood to its pending queries (``visitors``), in batches of bounded size.

    ``due`` is the number of pending visits, used to decide whether to broadcast them.
    """
    row_number = F.row_number().over(Window.partitionBy("group").orderBy("node"))
    visits = visits.withColumns(
        {"party": F.floor(row_number / GROUP_SIZE), "fresh": F.lit(True)}
    )
    query_batches = _collect_group_members(visits, "party").selectExpr(
        "group", "members AS visitors"
    )
    if due * (2 * graph.dimensions + 64) <= MAX_BROADCAST_BYTES:
        query_batches = F.broadcast(query_batches)
    return graph.neighbourhoods.join(query_batches, "group")


def _refine_neighbour_lists(
    neighbour_lists: DataFrame, groups: DataFrame, max_neighbours: int
) -> DataFrame:
    candidates = groups.mapInArrow(
        partial(lists.make_offers, max_neighbours), lists.NEIGHBOUR_LIST_SCHEMA
    )
    return (
        candidates.unionByName(neighbour_lists)
        .repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(
            partial(lists.merge_offers, max_neighbours), lists.NEIGHBOUR_LIST_SCHEMA
        )
    )
