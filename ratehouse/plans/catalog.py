"""Series catalog lookups. The catalog grows with the data, so it is not assumed broadcastable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.operators.skew import salted_join


def get_series_by_kind(catalog: DataFrame, kind: str) -> DataFrame:
    """Return the names of the series of the given kind, ``interest`` or ``inflation``."""
    return catalog.filter(F.col("kind") == kind).select("series_name")


def filter_by_kind(df: DataFrame, catalog: DataFrame, kind: str) -> DataFrame:
    """Return the rows whose series is of the given kind."""
    return df.join(get_series_by_kind(catalog, kind), "series_name", "left_semi")


def with_catalog_label(
    df: DataFrame, catalog: DataFrame, label_col: str, counted: DataFrame | None = None
) -> DataFrame:
    """Add the series' ``kind`` or ``market``, or ``unknown`` if null or not in the catalog."""
    labels_df = catalog.select("series_name", label_col)
    labelled_df = salted_join(df, labels_df, ["series_name"], "left", counted=counted)
    return labelled_df.fillna("unknown", [label_col])
