"""Near-duplicate detection with bottom-k MinHash sketches.

1. Shingles are hashed with a single hash function, and each document's smallest hashes form its
   sketch.
2. Documents with identical shingle sets collapse into one node, so exact duplicates add no work.
3. The sketches are inverted into posting lists of nodes. Near duplicates share most of their
   hashes, so each node is indexed only under its rarest ones (prefix filtering), which keeps common
   passages from generating candidates.
4. Long posting lists with the same centre (their most typical member) are merged and first compared
   against that centre. This connects large clusters of near duplicates in linear time, and nodes
   that are already connected need no further comparison.
5. The remaining pairs in each list are compared in tiles of bounded size. The sketch of a pair's
   union estimates its similarity, and candidates that pass are verified on their full shingle sets.
   Each tile emits a spanning forest rather than every matching pair.

The cost is quadratic only for texts that consist mostly of one shared passage but are not near
duplicates of each other.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.llm import arrays
from ratehouse.llm.frames import (
    Materializer,
    keep,
    select_keyed_texts,
    map_texts,
    pack_keyed_rows,
    apply_bloom_filter,
    split_by_bloom_filter,
    workspace,
)
from ratehouse.llm.sketches import (
    SKETCH_TYPE,
    SimilarityConfig,
    intersection_sizes,
    pad_sketches,
    count_sketch_mismatches,
)
from ratehouse.operators.graph import connected_components
from ratehouse.operators.skew import salted_join

# Approximate limits on the nodes and total shingles per side of a tile, whichever is reached first.
BLOCK_NODES, BLOCK_SHINGLES = 1_000, 500_000
LONG_LIST_THRESHOLD = 100
LINKS_PER_TASK = 500_000


def find_near_duplicates(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents that are directly or transitively similar in their word shingles.

    Returns one row per input row, with ``key``, ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ID in the cluster) and ``kept`` (true for the cluster's representative). A text with no
    words forms its own cluster. A document with a null ID is kept only if its cluster has no
    non-null ID.
    """
    texts = select_keyed_texts(docs)
    with workspace(docs.sparkSession) as materialize:
        sketch_col = map_texts(F.col("text"), resemblance.sketches, SKETCH_TYPE)
        sketches = materialize(
            texts.select("key", sketch_col.alias("of")).select("key", "of.*")
        )
        nodes = materialize(
            sketches.filter("n_shingles > 0")
            .groupBy("fingerprint", "n_shingles")
            .agg(
                F.expr("min(struct(key.doc_id IS NULL AS unnamed, key)) AS first"),
                F.first("sketch").alias("sketch"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        candidate_nodes = materialize(_apply_prefix_filter(nodes, resemblance))
        candidate_texts = apply_bloom_filter(texts, candidate_nodes).dropDuplicates(
            ["key"]
        )
        candidates = materialize(
            candidate_nodes.join(candidate_texts, "key").drop("key")
        )
        clustered_nodes = materialize(
            nodes.join(
                _cluster_candidates(candidates, resemblance, materialize),
                "node",
                "left",
            ).select("fingerprint", "first", F.coalesce("root", "node").alias("root"))
        )
        representatives = clustered_nodes.groupBy("root").agg(
            F.min("first")["key"].alias("keeper")
        )
        representative_by_fingerprint = salted_join(
            clustered_nodes.drop("first"), representatives, ["root"]
        )
        clustered_docs = salted_join(
            sketches.drop("sketch"),
            representative_by_fingerprint,
            ["fingerprint"],
            "left",
        )
        representative_key = F.coalesce("keeper", "key")
        return keep(
            clustered_docs.select(
                "key",
                "key.doc_id",
                "n_shingles",
                representative_key["doc_id"].alias("component_id"),
                (representative_key == F.col("key")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster, with all its columns. Repeated rows are deduplicated too."""
    key_counts = find_near_duplicates(docs, resemblance).groupBy("key", "kept").count()
    duplicate_keys = keep(key_counts.filter("NOT kept OR count > 1"))
    candidates, unique_rows = split_by_bloom_filter(
        pack_keyed_rows(docs), duplicate_keys
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    flagged_rows = (
        candidates.withColumn("copy", row_number)
        .filter("copy = 1")
        .join(duplicate_keys, "key", "left")
    )
    return (
        flagged_rows.filter("kept IS NOT FALSE")
        .select("row.*")
        .union(unique_rows.select("row.*"))
    )


def _apply_prefix_filter(nodes: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Return candidate nodes with the posting ``lists`` of their rarest hashes, rarest first.

    If a match can lack at most t of a node's hashes, the two must share one of the first t + 1.
    A posting list is identified by a hash of its members, so sketch values that occur in the same
    set of nodes share one list.
    """
    postings = nodes.select("node", F.explode("sketch").alias("value"))
    posting_lists = (
        postings.groupBy("value")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("list"))
        .filter("size > 1")
    )
    lists_by_node = (
        salted_join(postings, posting_lists, ["value"])
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("size", "list"))).alias("shared"))
    )
    threshold_pct = resemblance.percent
    max_missing_sql = f"least({resemblance.tolerated()}, n_shingles * {100 - threshold_pct} DIV {threshold_pct})"
    return (
        nodes.join(lists_by_node, "node")
        .withColumn(
            "needed",
            F.expr(f"int({max_missing_sql} + 1 - (size(sketch) - size(shared)))"),
        )
        .filter("needed > 0")
        .selectExpr(
            "node",
            "first.key",
            "n_shingles",
            "sketch",
            "array_distinct(slice(shared.list, 1, needed)) AS lists",
            "aggregate(shared.size, 0L, (total, size) -> total + size) AS typicality",
        )
    )


def _explode_posting_lists(nodes: DataFrame) -> DataFrame:
    """Explode ``lists`` into one row per ``list``, with the preceding entries in ``earlier``."""
    exploded = nodes.select("*", F.posexplode("lists").alias("place", "list"))
    return exploded.selectExpr(
        "* EXCEPT (lists, place)", "slice(lists, 1, place) AS earlier"
    )


def _cluster_candidates(
    candidates: DataFrame, resemblance: SimilarityConfig, materialize: Materializer
) -> DataFrame:
    """Return the ``node`` and its component ``root`` for every node that has a near duplicate."""
    members = _explode_posting_lists(candidates).drop("sketch", "text")
    centres = materialize(
        members.groupBy("list")
        .agg(
            F.count("*").alias("size"),
            F.expr("max(struct(typicality, node)).node AS centre"),
        )
        .filter(F.col("size") > LONG_LIST_THRESHOLD)
    )
    members = members.drop("typicality")
    components = candidates.selectExpr("node", "node AS root").limit(0)
    if not centres.isEmpty():
        merged_members = materialize(
            salted_join(members, centres, ["list"])
            .groupBy("node", "n_shingles")
            .agg(F.sort_array(F.collect_set("centre")).alias("lists"))
            .transform(_explode_posting_lists)
        )
        members = salted_join(members, centres, ["list"], "left_anti").unionByName(
            merged_members
        )
        star_members = merged_members.selectExpr(
            "* EXCEPT (earlier)",
            "slice(earlier, 1, 0) AS earlier",
            "node AS root",
            "node = list AS probe",
        )
        components = materialize(
            _find_connected_components(
                materialize(
                    _find_duplicate_edges(
                        _split_into_tiles(star_members), candidates, resemblance
                    )
                )
            )
        )

    members = members.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    members = materialize(members)
    unresolved_lists = (
        members.groupBy("list", "root")
        .count()
        .groupBy("list")
        .agg(
            F.count("*").alias("roots"), F.expr("max(struct(count, root)).root AS main")
        )
        .filter("roots > 1")
    )
    unresolved_members = salted_join(members, unresolved_lists, ["list"]).withColumn(
        "probe", F.expr("root != main")
    )
    return _find_connected_components(
        materialize(
            _find_duplicate_edges(
                _split_into_tiles(materialize(unresolved_members)),
                candidates,
                resemblance,
            ).union(components)
        )
    )


def _split_into_tiles(members: DataFrame) -> DataFrame:
    """Split each posting list into tiles that pair a block of probes with a block of members."""
    weight_sql = f"greatest(n_shingles / {BLOCK_SHINGLES}, 1 / {BLOCK_NODES})"
    grid_sizes = members.groupBy("list").agg(
        F.expr(
            f"ceil(sum(if(probe, least({weight_sql}, 1), 0)::decimal(9, 6))) AS rows"
        ),
        F.expr(f"ceil(sum(least({weight_sql}, 1)::decimal(9, 6))) AS columns"),
    )
    cells_sql = """
        array_union(
            transform(sequence(0, rows - 1), r -> r * columns + column),
            if(probe, transform(sequence(0, columns - 1), c -> row * columns + c), array()))
    """
    return (
        salted_join(
            members,
            grid_sizes.selectExpr("list", "bigint(rows)", "bigint(columns)"),
            ["list"],
        )
        .withColumn("row", F.expr("pmod(xxhash64(node), rows)"))
        .withColumn("column", F.expr("pmod(xxhash64(node), columns)"))
        .withColumn("cell", F.explode(F.expr(cells_sql)))
        .selectExpr(
            "xxhash64(list, cell) AS tile",
            "node",
            "root",
            "earlier",
            "probe",
            "probe AND cell DIV columns = row AS on_left",
            "cell % columns = column AS on_right",
        )
    )


def _find_duplicate_edges(
    tiles: DataFrame, candidates: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    def join_and_partition_by_tile(df: DataFrame, *columns: str) -> DataFrame:
        df = df.join(candidates.select("node", *columns), "node")
        return df.repartition("tile").sortWithinPartitions("tile")

    sketch_matches = join_and_partition_by_tile(
        tiles, "n_shingles", "sketch"
    ).mapInArrow(
        partial(_filter_by_sketch, resemblance),
        "tile long, node long, on_left boolean, on_right boolean",
    )
    verify = partial(_verify_candidates, resemblance)
    return join_and_partition_by_tile(sketch_matches, "text").mapInArrow(
        verify, "node long, root long"
    )


def _sides(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right row indices of each tile, skipping tiles with an empty side."""
    on_left, on_right = (np.asarray(batch[side]) for side in ("on_left", "on_right"))
    for row_indices in np.split(
        np.arange(len(batch)), arrays.find_run_starts(batch["tile"].to_numpy())[1:]
    ):
        left = row_indices[on_left[row_indices]]
        right = row_indices[on_right[row_indices]]
        if len(left) and len(right):
            yield left, right


def _filter_by_sketch(
    resemblance: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep the nodes that may form a new edge in their tile, based on set size and sketch."""
    max_mismatches = resemblance.tolerated()
    threshold_pct = resemblance.percent
    for batch in arrays.rebatch_by_key(batches, "tile"):
        column_names = ("node", "root", "probe", "n_shingles", "earlier")
        node, root, probe, size, earlier = (
            np.asarray(batch[name]) for name in column_names
        )
        sketches = pad_sketches(batch["sketch"], resemblance.sketch_size)
        on_left, on_right = np.zeros((2, len(batch)), bool)
        for left, right in _sides(batch):
            a, b = left[:, None], right[None, :]
            pair_mask = (root[a] != root[b]) & (~probe[b] | (node[a] < node[b]))
            pair_mask &= 100 * np.minimum(
                size[a], size[b]
            ) >= threshold_pct * np.maximum(size[a], size[b])
            # Compare each pair only in the first posting list that contains both nodes.
            row, column = np.nonzero(
                pair_mask & (intersection_sizes(earlier[left], earlier[right]) == 0)
            )
            is_similar = (
                count_sketch_mismatches(sketches, left[row], right[column])
                <= max_mismatches
            )
            on_left[left[row[is_similar]]] = on_right[right[column[is_similar]]] = True
        columns = {
            "tile": batch["tile"],
            "node": node,
            "on_left": on_left,
            "on_right": on_right,
        }
        yield pa.record_batch(columns).filter(on_left | on_right)


def _verify_candidates(
    resemblance: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Check exact Jaccard similarity and yield a spanning forest of each tile's matches."""
    for batch in arrays.rebatch_by_key(arrays.split_batches(batches), "tile"):
        node = batch["node"].to_numpy()
        shingle_sets = np.fromiter(
            resemblance.shingle_sets(batch["text"]), object, len(batch)
        )
        size = np.array([len(shingles) for shingles in shingle_sets])
        edges = []
        for left, right in _sides(batch):
            intersection = intersection_sizes(shingle_sets[left], shingle_sets[right])
            union = size[left, None] + size[right] - intersection
            row, column = np.nonzero(100 * intersection >= resemblance.percent * union)
            edges.append(_contract_to_stars(node[left[row]], node[right[column]]))
        yield pa.record_batch(list(np.hstack(edges)), ["node", "root"])


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Find connected components, first contracting each bounded partition of edges to stars."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            endpoints = (
                column.to_numpy()
                for column in pa.concat_batches(partition_batches).columns
            )
            yield pa.record_batch(
                list(_contract_to_stars(*endpoints)), ["node", "other"]
            )

    partitioned_edges = edges.repartitionByRange(
        edges.count() // LINKS_PER_TASK + 1, "root", "node"
    )
    return connected_components(
        partitioned_edges.mapInArrow(contract_partition, "node long, other long")
    )


def _contract_to_stars(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a 2 x N array of edges from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]
