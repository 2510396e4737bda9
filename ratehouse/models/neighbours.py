"""Approximate nearest-neighbour search for correlated series, avoiding an all-pairs comparison.

Each pass computes a random-hyperplane locality-sensitive hash (LSH) of every profile and sorts by it,
which places correlated profiles close together. A profile is compared only with those near it in that
order, so a pass's comparisons per series do not grow with the table. The number of passes is adaptive:
the search continues until recall against a sample's exact neighbours reaches the target.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.models.vectors import as_matrix
from ratehouse.operators.skew import salted_join
from ratehouse.scratch import checkpoint

log = logging.getLogger(__name__)

PASSES_PER_ROUND = 4
CODE_BITS = 62
# Each profile is compared with those in its own tile and the two adjacent tiles in sort order.
TILE_ROWS = 1_000
_MATCH_SCHEMA = "shape string, neighbour_name string, correlation double"


def find_similar_series(
    profiles: DataFrame,
    num_neighbours: int = 5,
    min_correlation: float = 0.6,
    *,
    target_recall: float = 0.98,
    recall_sample_size: int = 1_000,
    max_passes: int = 128,
) -> DataFrame:
    """Return up to ``num_neighbours`` neighbours per series, ranked by exact correlation, highest first.

    The search stops once it reaches ``target_recall`` on a sample of ``recall_sample_size`` series.
    If that takes more than ``max_passes``, it logs a warning with the recall achieved.
    """
    # Identical profiles share one result set. Keep only k duplicates, as no result can list more.
    k = num_neighbours + 1
    hashed_profiles = checkpoint(
        profiles.selectExpr("*", "sha2(string(profile), 256) AS shape")
    )
    duplicate_rank = F.row_number().over(
        Window.partitionBy("shape").orderBy("series_name")
    )
    candidates = checkpoint(
        hashed_profiles.withColumn("copy", duplicate_rank).filter(F.col("copy") <= k)
    )
    ground_truth = checkpoint(
        _find_exact_neighbours(candidates, recall_sample_size, k, min_correlation)
    )

    best_matches = ground_truth.limit(0)
    for seed in range(0, max_passes, PASSES_PER_ROUND):
        matches = best_matches.union(
            _run_search_round(candidates, seed, k, min_correlation)
        )
        deduplicated = matches.repartition("shape").dropDuplicates(
            ["shape", "neighbour_name"]
        )
        best_matches = checkpoint(
            _top_k_matches(deduplicated, "shape", k).drop("place")
        )
        hits = ground_truth.drop("correlation").join(
            best_matches, ["shape", "neighbour_name"], "left"
        )
        recall = hits.selectExpr(
            "coalesce(avg(int(correlation IS NOT NULL)), 1)"
        ).first()[0]
        if recall >= target_recall:
            break
    else:
        log.warning(
            "The search reached a recall of %.2f in %d passes.", recall, max_passes
        )

    series_matches = salted_join(
        hashed_profiles.select("series_name", "shape"), best_matches, ["shape"]
    )
    non_self_matches = series_matches.filter("series_name != neighbour_name")
    return _top_k_matches(non_self_matches, "series_name", num_neighbours).select(
        "series_name", "neighbour_name", "place", "correlation"
    )


def _top_k_matches(matches: DataFrame, partition_col: str, k: int) -> DataFrame:
    window = Window.partitionBy(partition_col).orderBy(
        F.desc("correlation"), "neighbour_name"
    )
    return matches.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= k
    )


def _compute_best_matches(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, k: int, min_correlation: float
) -> pa.RecordBatch:
    """Return the top ``k`` candidates for each query, including ties."""
    query_matrix = as_matrix(queries["profile"])
    candidate_matrix = as_matrix(candidates["profile"])
    # Round off floating-point noise so that equal correlations tie. Ties are later broken by name.
    correlations = (
        query_matrix @ candidate_matrix.T / candidate_matrix.shape[1]
    ).round(12)
    kth = max(len(candidates) - k, 0)
    threshold = np.maximum(
        np.partition(correlations, kth, axis=1)[:, [kth]], min_correlation
    )
    query_indices, candidate_indices = np.nonzero(correlations >= threshold)
    return pa.record_batch(
        {
            "shape": queries["shape"].take(query_indices),
            "neighbour_name": candidates["series_name"].take(candidate_indices),
            "correlation": correlations[query_indices, candidate_indices],
        }
    )


def _split_into_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), TILE_ROWS):
            yield batch.slice(start, TILE_ROWS)


def _find_exact_neighbours(
    candidates: DataFrame, size: int, k: int, min_correlation: float
) -> DataFrame:
    """Find the exact neighbours of ``size`` sampled profiles by brute force, excluding self-matches."""
    sample = candidates.filter("copy = 1").orderBy("shape").limit(size).toArrow()
    query_batches = sample.combine_chunks().to_batches(TILE_ROWS)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _split_into_tiles(batches):
            for queries in query_batches:
                yield _compute_best_matches(queries, tile, k, min_correlation)

    matches = _top_k_matches(
        candidates.mapInArrow(match_batches, _MATCH_SCHEMA), "shape", k
    )
    return matches.filter("place > 1").drop("place")


def _run_search_round(
    candidates: DataFrame, seed: int, k: int, min_correlation: float
) -> DataFrame:
    """Run ``PASSES_PER_ROUND`` LSH passes and return their matches."""

    @F.arrow_udf("array<bigint>")
    def compute_lsh_codes(profile: pa.Array) -> pa.Array:
        points = as_matrix(profile)
        size = PASSES_PER_ROUND, points.shape[1], CODE_BITS
        sign_bits = points @ np.random.default_rng(seed).normal(size=size) > 0
        codes = (sign_bits @ (1 << np.arange(CODE_BITS))).T.ravel()
        return pa.ListArray.from_arrays(
            np.arange(len(points) + 1) * PASSES_PER_ROUND, codes
        )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_tiles = []
        for tile in _split_into_tiles(batches):
            adjacent_tiles = pa.concat_batches([*previous_tiles, tile])
            for pass_id in np.unique(adjacent_tiles["pass"]):
                pass_rows = adjacent_tiles.filter(
                    adjacent_tiles["pass"].to_numpy() == pass_id
                )
                yield _compute_best_matches(pass_rows, pass_rows, k, min_correlation)
            previous_tiles = [tile]

    with_codes = candidates.select(
        "*", F.posexplode_outer(compute_lsh_codes("profile")).alias("pass", "code")
    )
    return with_codes.orderBy("pass", "code", "series_name").mapInArrow(
        match_batches, _MATCH_SCHEMA
    )
