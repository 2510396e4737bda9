"""Registry of the queries and streaming jobs from all packages, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratehouse.analytics import queries as analytics
from ratehouse.models import queries as models
from ratehouse.plans import queries as loads
from ratehouse.reports import queries as reports
from ratehouse.streaming import queries as streams
from ratehouse.streaming.layers import BronzeFiles, GoldRefresh, SilverUpsert
from ratehouse.streaming.monitors import QualityWindows, RevisionAlerts, SilentSeries

STREAM_JOBS = {
    "bronze": BronzeFiles,
    "silver": SilverUpsert,
    "gold": GoldRefresh,
    "quality": QualityWindows,
    "revisions": RevisionAlerts,
    "silences": SilentSeries,
}


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public queries by name. Each takes a SparkSession and the input data folder."""
    return {
        name: function
        for module in (loads, reports, analytics, models, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
