"""Tests for chain roots, connected components and mirrored series against a Python reference."""

import random

import pytest

from ratehouse.analytics import identity
from ratehouse.analytics.identity import find_mirror_groups
from ratehouse.operators.graph import connected_components, find_chain_roots
from tests.support import (
    create_input_df,
    month_range,
    collect_sorted_rows,
    make_silver_rows,
)


def reference_connected_components(edges):
    """Map each node to the set of nodes in its connected component, ignoring self-loops."""
    components = {}
    for src, dst in edges:
        if src != dst:
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components |= dict.fromkeys(merged, merged)
    return components


def test_chain_roots_handle_long_paths_merges_cycles_and_dangling_edges(spark):
    successors = {node: node + 1 for node in range(40)}
    successors |= {50: 20, 51: 50, 60: 61, 61: 62, 62: 60, 63: 60, 70: 70, 80: None}

    def traverse_to_root(start):
        node, hops = start, 0
        while successors[node] in successors and hops <= len(successors):
            node, hops = successors[node], hops + 1
        return [(start, node, hops)] if hops <= len(successors) else []

    edges_df = spark.createDataFrame(
        list(successors.items()), "node int, successor int"
    )
    assert collect_sorted_rows(find_chain_roots(edges_df)) == [
        row for node in successors for row in traverse_to_root(node)
    ]


def test_connected_components_span_long_paths(spark):
    path = random.Random(6).sample(range(100), 60)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(150, 190)),
        (300, 300),
    ]
    edges += edges[:5]
    result_df = connected_components(
        spark.createDataFrame(edges, "node int, other int")
    )
    assert collect_sorted_rows(result_df) == sorted(
        (n, min(component))
        for n, component in reference_connected_components(edges).items()
    )


def generate_random_variants(series_count, years, choices):
    """Map each series to a set of (year, variant) pairs, with `choices` possible variants per year."""
    rng = random.Random(years)
    return {
        f"series_{idx:02}": {
            (2000 + year, rng.randrange(choices)) for year in range(years)
        }
        for idx in range(series_count)
    }


def make_variant_rows(variants):
    return [
        row
        for name, year_variants in variants.items()
        for year, variant in year_variants
        for row in make_silver_rows(
            {name: range(variant, variant + 12)}, month_range(year, year)
        )
    ]


def test_counting_linked_series_scales_linearly(spark, monkeypatch):
    original_extend = identity._with_one_more_year
    row_counts = []

    def spy_extend(sets_df):
        extended_df = original_extend(sets_df)
        row_counts[-1] += extended_df.count()
        return extended_df

    monkeypatch.setattr(identity, "_with_one_more_year", spy_extend)
    for series_count in (1_000, 2_000):
        row_counts.append(0)
        variants = generate_random_variants(series_count, years=12, choices=10)
        result_df = find_mirror_groups(
            create_input_df(spark, "silver_rates", make_variant_rows(variants))
        )
        assert dict(collect_sorted_rows(result_df, "series_name", "linked_series")) == {
            name: sum(
                not year_variants.isdisjoint(other) for other in variants.values()
            )
            - 1
            for name, year_variants in variants.items()
        }
    assert row_counts[1] < 2.2 * row_counts[0]


@pytest.mark.parametrize(
    ("years", "choices", "few"), [(4, 20, 64), (16, 20, 64), (7, 3, 2)]
)
def test_mirror_groups_and_direct_link_counts_match_reference(
    spark, monkeypatch, years, choices, few
):
    monkeypatch.setattr(identity, "FEW_VARIANTS", few)
    variants = generate_random_variants(40, years, choices)
    variants["twin"] = variants["series_00"]
    rows = make_variant_rows(variants)
    rows += make_silver_rows(
        {"flat": [1] * 60, "flat_too": [1] * 60, "short": range(11)}
    )
    rows += make_silver_rows({"short_too": range(11)})

    edges = [
        (a, b)
        for a in variants
        for b in variants
        if a != b and variants[a] & variants[b]
    ]
    assert collect_sorted_rows(
        find_mirror_groups(create_input_df(spark, "silver_rates", rows))
    ) == sorted(
        (name, min(component), len(component), sum(a == name for a, _ in edges))
        for name, component in reference_connected_components(edges).items()
    )
