"""Queries that run the models on a directory of datasets. Each query takes ``(spark, data_dir)``.

A *complete* inflation series has one usable value in each month of the reporting period, and is not
constant. All models are deterministic, regardless of how the input is partitioned.
"""

from pyspark.sql import DataFrame, SparkSession

from ratehouse.models.clusters import cluster_profiles
from ratehouse.models.factors import compute_common_factors
from ratehouse.models.forecast import backtest
from ratehouse.models.neighbours import find_similar_series
from ratehouse.models.profiles import build_inflation_profiles
from ratehouse.models.regimes import detect_real_rate_regimes
from ratehouse.models.trend import compute_real_trend
from ratehouse.sources.datasets import read_dataset, read_datasets


def real_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each pair's real rate into trend and cyclical components.

    Returns one row per pair and month with its Hodrick-Prescott trend, for pairs with 24 or more months.
    """
    return compute_real_trend(
        *read_datasets(spark, data_dir, "silver_rates", "series_pairs")
    )


def real_rate_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify periods of loose, neutral and tight monetary policy.

    Returns one row per pair and month, with the most likely regime relative to the pair's own
    history, its probability, whether the regime has just switched, and the month it started.
    """
    return detect_real_rate_regimes(
        *read_datasets(spark, data_dir, "silver_rates", "series_pairs")
    )


def approx_similar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find proxies for an inflation series that is late or discontinued.

    Returns up to five neighbours per complete series, each with a correlation of at least 0.6. The
    correlations are exact, but a few percent of the true nearest neighbours may be missed.
    """
    return find_similar_series(_load_profiles(spark, data_dir))


def inflation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group inflation series into eight clusters by their standardised profiles.

    Returns one row per complete series, with its cluster and its distance to the centroid.
    """
    return cluster_profiles(_load_profiles(spark, data_dir))


def inflation_common_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate the factors common to all inflation series from idiosyncratic noise.

    Returns one row per month for each of the top three principal components of the complete series.
    """
    return compute_common_factors(_load_profiles(spark, data_dir))


def inflation_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest one-month-ahead inflation forecasts on 2024.

    Returns one row per complete series and month of 2024, with the actual value, the previous month's
    value and the forecast from a model trained on earlier years.
    """
    return backtest(*read_datasets(spark, data_dir, "silver_rates", "series_catalog"))


def _load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_inflation_profiles(
        *read_datasets(spark, data_dir, "silver_rates", "series_catalog")
    )
