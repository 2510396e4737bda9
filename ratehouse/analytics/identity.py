"""Entity resolution for series: splice discontinued series and detect duplicates."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.operators.graph import connected_components, find_chain_roots
from ratehouse.operators.merge import first_per_key
from ratehouse.operators.skew import salted_join
from ratehouse.scratch import materialize

# Series sharing a set of years are compared pairwise once they have at most this many variants
# (distinct lists of remaining years).
FEW_VARIANTS = 64


def splice_series(catalog: DataFrame, silver: DataFrame) -> DataFrame:
    """Merge each current series with its predecessors, preferring the fewest hops for each date."""
    chains = find_chain_roots(
        catalog.selectExpr("series_name AS node", "replaced_by AS successor")
    )
    predecessors = chains.filter("hops > 0")
    members = predecessors.union(
        predecessors.selectExpr("root", "root", "0L").distinct()
    ).selectExpr("root AS current_series", "node AS series_name", "int(hops) AS hops")
    candidates = silver.join(members, "series_name").selectExpr(
        "current_series",
        "reference_date",
        "value_pct",
        "series_name AS source_series",
        "hops",
    )
    return first_per_key(
        candidates, ["current_series", "reference_date"], ["hops", "source_series"]
    )


def find_mirror_groups(silver: DataFrame, min_rows: int = 12) -> DataFrame:
    """Group series that share an identical year of data into connected components.

    Years are compared by a SHA-256 hash of their rows. Short and constant years are excluded
    because they are not evidence of duplication. Series sharing a hash are linked only to the one
    with the minimum name, which avoids pairwise edges.
    """
    year_hashes = materialize(
        silver.groupBy("series_name", F.year("reference_date"))
        .agg(
            F.expr(
                "sort_array(collect_list(struct(reference_date, value_pct))) AS rows"
            )
        )
        .filter(f"size(rows) >= {int(min_rows)}")
        .filter("array_min(rows.value_pct) < array_max(rows.value_pct)")
        .selectExpr("series_name", "sha2(string(rows), 256) AS year")
    )
    duplicate_hashes = materialize(
        year_hashes.groupBy("year")
        .agg(F.expr("min(series_name) AS other"), F.expr("count(*) AS holders"))
        .filter("holders > 1")
        .withColumn("year_id", F.monotonically_increasing_id())
    )
    shared_years = materialize(salted_join(year_hashes, duplicate_hashes, ["year"]))

    groups = connected_components(
        shared_years.selectExpr("series_name AS node", "other")
    )
    groups = groups.toDF("series_name", "group_name")
    group_sizes = groups.groupBy("group_name").agg(F.expr("count(*) AS group_size"))
    return (
        salted_join(groups, group_sizes, ["group_name"])
        .join(_count_matching_series(shared_years), "series_name")
        .select("series_name", "group_name", "group_size", "linked_series")
    )


def _count_matching_series(shared_years: DataFrame) -> DataFrame:
    """For each series, count exactly how many others share at least one of its years.

    Series with the same shared years have the same matches, so they are grouped by a signature
    (``kin``). The count uses inclusion-exclusion: add the series sharing each year, subtract those
    sharing each pair of years, and so on. Year sets are extended one year at a time, rarest first,
    and only while they have more than ``FEW_VARIANTS`` variants.
    """
    series_signatures = (
        shared_years.groupBy("series_name")
        .agg(
            F.expr("sort_array(collect_list(struct(holders, year_id))).year_id AS rest")
        )
        .withColumn("kin", F.expr("unhex(sha2(string(rest), 256))"))
    )
    signature_groups = series_signatures.groupBy("kin", "rest").agg(
        F.expr("count(*) AS members")
    )
    frontier = signature_groups.withColumn("chosen", F.array().cast("array<bigint>"))
    terms = []
    while not terms or not frontier.isEmpty():
        terms.append(_with_one_more_year(frontier))
        frontier = terms[-1].filter("NOT settled AND size(rest) > 0")
    match_counts = (
        reduce(DataFrame.union, terms)
        .groupBy("kin")
        .agg(
            F.expr("sum(if(size(chosen) % 2 = 1, reach, -reach)) - 1 AS linked_series")
        )
    )
    return salted_join(series_signatures.drop("rest"), match_counts, ["kin"])


def _with_one_more_year(sets: DataFrame) -> DataFrame:
    """Extend each ``chosen`` set by each year in ``rest`` and count matching series as ``reach``.

    If a set has at most ``FEW_VARIANTS`` distinct ``rest`` values, the inclusion-exclusion terms of
    all its extensions are applied at once: they cancel every series that also shares a year in
    ``rest``. Such a set is marked ``settled`` and needs no further expansion.
    """
    sets = materialize(
        sets.selectExpr("*", "posexplode(rest) AS (place, year_id)").selectExpr(
            "kin",
            "members",
            "array_append(chosen, year_id) AS chosen",
            "slice(rest, place + 2, size(rest)) AS rest",
        )
    )
    variants = sets.groupBy("chosen", "rest").agg(F.expr("sum(members) AS members"))
    totals = variants.groupBy("chosen").agg(
        F.expr("sum(members) AS holders"),
        F.expr(f"count(*) <= {FEW_VARIANTS} AS settled"),
    )
    variants = materialize(salted_join(variants, totals, ["chosen"]))
    disjoint_count_sql = "aggregate(others, 0L, (n, v) -> n + if(arrays_overlap(rest, v.rest), 0, v.members))"
    settled = (
        variants.filter("settled")
        .groupBy("chosen", "settled")
        .agg(F.expr("collect_list(struct(rest, members)) AS others"))
        .selectExpr("*", "explode(others.rest) AS rest")
        .selectExpr("chosen", "rest", "settled", f"{disjoint_count_sql} AS reach")
    )
    unsettled = variants.filter("NOT settled").select(
        "chosen", "rest", "settled", "holders"
    )
    return materialize(salted_join(sets, settled.union(unsettled), ["chosen", "rest"]))
