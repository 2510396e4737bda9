"""Tests for inflation series neighbours, clusters and factors against brute-force NumPy results."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from ratehouse.models import neighbours, queries
from ratehouse.models.clusters import cluster_profiles
from ratehouse.models.factors import compute_common_factors
from ratehouse.models.profiles import build_inflation_profiles
from ratehouse.sources.datasets import read_datasets
from tests.support import MONTHS, collect_sorted_rows, make_silver_rows, write_datasets


@pytest.fixture(scope="module")
def series():
    """Generate noisy variations of ten base patterns, with many duplicates of one series."""
    rng = np.random.default_rng(8)
    patterns = rng.normal(size=(10, 60))
    generated = {
        f"s{n:03}": (patterns[n % 10] + rng.normal(0, 0.7, 60)).round(2)
        for n in range(200)
    }
    generated |= {f"copy{n:02}": generated["s000"] for n in range(30)}
    return generated | {
        "scaled": 3 * generated["s001"] + 1,
        "loner": rng.normal(size=60).round(2),
    }


@pytest.fixture(scope="module")
def profiles(series):
    return {
        name: (values - values.mean()) / values.std() for name, values in series.items()
    }


@pytest.fixture(scope="module")
def data_dir(series, tmp_path_factory):
    """Write the test series along with incomplete or ineligible series that must be filtered out."""
    values = list(series["s002"])
    ineligible = {
        "flat": [1] * 60,
        "short": values[1:],
        "placeholder": [-100, *values[1:]],
    }
    ineligible |= {"doubled": values[1:], "daily": values, "unlisted": values}
    rows = make_silver_rows(series | ineligible) + make_silver_rows(
        {"doubled": [1]}, [date(2020, 1, 31)]
    )
    rows += make_silver_rows(
        {"s003": [50, -999.99]}, [date(1921, 1, 1), date(2020, 1, 31)]
    )
    catalog_rows = [
        (name, "interest" if name == "daily" else "inflation", None, None, None)
        for name in (series | ineligible).keys() - {"unlisted"}
    ]
    tables = {"silver_rates": rows, "series_catalog": catalog_rows}
    return write_datasets(tmp_path_factory.mktemp("profiles"), tables)


@pytest.fixture
def profile_rows(spark, data_dir):
    return build_inflation_profiles(
        *read_datasets(spark, data_dir, "silver_rates", "series_catalog")
    )


@pytest.mark.parametrize("tile_rows", [neighbours.TILE_ROWS, 10])
def test_approximate_neighbours_have_high_recall(
    spark, data_dir, profiles, tile_rows, monkeypatch
):
    def correlation(name, other):
        return round(profiles[name] @ profiles[other] / 60, 10)

    def rank_by_correlation(name, candidates):
        return sorted(candidates, key=lambda other: (-correlation(name, other), other))

    expected_pairs = {
        (name, other)
        for name in profiles
        for other in rank_by_correlation(name, profiles.keys() - {name})[:5]
        if correlation(name, other) >= 0.6
    }
    monkeypatch.setattr(neighbours, "TILE_ROWS", tile_rows)
    actual = collect_sorted_rows(queries.approx_similar_series(spark, data_dir))

    assert len(expected_pairs & {row[:2] for row in actual}) >= 0.95 * len(
        expected_pairs
    )
    rankings = defaultdict(dict)
    for name, other, rank, score in actual:
        assert name != other and other not in rankings[name].values() and rank <= 5
        assert 0.6 <= score == pytest.approx(correlation(name, other))
        rankings[name][rank] = other
    for name, ranking in rankings.items():
        assert ranking == dict(
            enumerate(rank_by_correlation(name, ranking.values()), start=1)
        )


def test_clusters_converge_with_low_inertia(spark, data_dir, profiles):
    actual = collect_sorted_rows(queries.inflation_clusters(spark, data_dir))
    assert [name for name, *_ in actual] == sorted(profiles)
    members = defaultdict(list)
    for name, cluster, _ in actual:
        members[cluster].append(name)
    assert len(members) == 8
    assert all(cluster == min(names) for cluster, names in members.items())
    assert {"s000", "copy29"} <= set(members["copy00"])

    centroids = {
        c: np.mean([profiles[n] for n in names], axis=0) for c, names in members.items()
    }
    converged_count = 0
    for name, cluster, distance in actual:
        distances = {
            c: np.linalg.norm(profiles[name] - centroid)
            for c, centroid in centroids.items()
        }
        assert distance == pytest.approx(distances[cluster], abs=1e-9)
        converged_count += distances[cluster] == min(distances.values())
    assert converged_count >= 0.98 * len(actual)
    total_sum_of_squares = np.var(list(profiles.values()), axis=0).sum() * len(profiles)
    assert sum(distance**2 for *_, distance in actual) <= 0.75 * total_sum_of_squares


def test_clusters_are_independent_of_partitioning(profile_rows):
    result_dfs = [
        cluster_profiles(profile_rows.repartition(num_partitions))
        for num_partitions in (1, 7)
    ]
    assert collect_sorted_rows(result_dfs[0].drop("distance")) == collect_sorted_rows(
        result_dfs[1].drop("distance")
    )


def test_one_cluster_per_distinct_profile_when_fewer_than_k(profile_rows):
    subset_df = profile_rows.filter(
        "series_name IN ('copy00', 's000', 's001', 'scaled', 'loner')"
    )
    assert dict(collect_sorted_rows(cluster_profiles(subset_df).drop("distance"))) == {
        "copy00": "copy00",
        "s000": "copy00",
        "s001": "s001",
        "scaled": "s001",
        "loner": "loner",
    }


def test_factors_match_leading_singular_vectors(spark, data_dir, profiles):
    _, singular_values, vectors = np.linalg.svd(np.array(list(profiles.values())))
    explained_variance_ratios = singular_values**2 / len(profiles) / 60
    assert collect_sorted_rows(queries.inflation_common_factors(spark, data_dir)) == [
        (
            idx + 1,
            month,
            pytest.approx(loading, abs=1e-9),
            pytest.approx(explained_variance_ratios[idx]),
        )
        for idx, vector in enumerate(vectors[:3])
        for month, loading in zip(MONTHS, vector * np.sign(max(vector, key=abs)))
    ]


def test_factors_are_empty_with_fewer_than_three_series(profile_rows):
    assert compute_common_factors(
        profile_rows.filter("series_name IN ('s000', 's001')")
    ).isEmpty()
