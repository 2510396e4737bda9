"""Helpers for adding columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, even if a later filter references them.

    Predicate pushdown inlines a projected expression into every filter that uses it, which doubles
    the cost of parsing. Spark does not push such filters through a generator, so the columns are
    wrapped in one that yields exactly one row.
    """
    struct_col = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select("*", F.inline(F.array(struct_col)))
