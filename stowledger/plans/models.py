"""Forecasts, estimates and suggestions. Supervised models also score a holdout set for evaluation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from stowledger.analytics.growth import monthly_storage_growth
from stowledger.inventory.store import read_inventory
from stowledger.models import deletion, forecast, outliers, profiles, sizes, suggestions
from stowledger.sources.catalog import Catalog


def storage_growth_forecast(
    spark: SparkSession, data_dir: str, *, months: int = 12
) -> DataFrame:
    """Fit each group's monthly import trend and forecast its storage for the coming months."""
    return forecast.storage_growth_forecast(
        monthly_storage_growth(Catalog.from_folder(spark, data_dir)), months
    )


def unusual_filesets(
    spark: SparkSession, data_dir: str, *, threshold: float = 3.5
) -> DataFrame:
    """Return filesets that are size outliers for their format, such as runaway acquisitions and truncated uploads."""
    return outliers.unusual_filesets(Catalog.from_folder(spark, data_dir), threshold)


def fileset_profile_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 8
) -> DataFrame:
    """Cluster filesets by size, file count and image count, for planning storage tiers."""
    return profiles.fileset_profile_clusters(
        Catalog.from_folder(spark, data_dir), clusters
    )


def deletion_risk(
    spark: SparkSession, data_dir: str, *, hold_out_one_in: int = 5
) -> DataFrame:
    """Predict each fileset's deletion probability, for ranking cleanup candidates."""
    return deletion.deletion_risk(
        read_inventory(spark, data_dir), _is_held_out("fileset_id", hold_out_one_in)
    )


def missing_size_estimates(
    spark: SparkSession, data_dir: str, *, hold_out_one_in: int = 10
) -> DataFrame:
    """Impute sizes for files of unknown size, which are excluded from all totals."""
    catalog = Catalog.from_folder(spark, data_dir)
    return sizes.missing_size_estimates(
        catalog, _is_held_out("originalfile_id", hold_out_one_in)
    )


def dataset_suggestions(
    spark: SparkSession, data_dir: str, *, hold_out_one_in: int = 10
) -> DataFrame:
    """Suggest a dataset for each fileset that has none, based on the datasets of similar filesets."""
    catalog = Catalog.from_folder(spark, data_dir)
    return suggestions.dataset_suggestions(
        catalog, _is_held_out("fileset_id", hold_out_one_in)
    )


def _is_held_out(id_col: str, one_in: int) -> Column:
    return expr(f"pmod({id_col}, {one_in:d}) = 0")
