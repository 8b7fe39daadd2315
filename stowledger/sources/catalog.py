"""Access to the eleven catalog tables that describe an image repository."""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from stowledger.schemas import CATALOG_SCHEMAS
from stowledger.sources.parquet import read_table, table_path

# Canonical column names for each table, in schema order. Names are consistent across tables,
# so join keys match by name.
COLUMN_NAMES = {
    "fileset": ("fileset_id", "owner_id", "group_id", "creation_id"),
    "filesetentry": ("fileset_id", "originalfile_id", "client_path"),
    "originalfile": ("originalfile_id", "name", "size_bytes"),
    "image": ("image_id", "fileset_id"),
    "datasetimagelink": ("dataset_id", "image_id"),
    "dataset": ("dataset_id", "dataset_name"),
    "projectdatasetlink": ("project_id", "dataset_id"),
    "project": ("project_id", "project_name"),
    "experimenter": ("owner_id", "username", "firstname", "lastname"),
    "experimentergroup": ("group_id", "group_name"),
    "audit_event": ("creation_id", "imported_at"),
}

# Sort columns for the tables without an id, matching the lookup keys used by a batch of filesets.
_LOOKUP_ORDER = {
    "filesetentry": ("fileset", "originalfile"),
    "datasetimagelink": ("child", "parent"),
    "projectdatasetlink": ("child", "parent"),
}


def rename_catalog_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Apply the canonical column names to a DataFrame that has the catalog table's declared schema."""
    return df.toDF(*COLUMN_NAMES[table_name])


def _view_property(table_name: str) -> property:
    return property(
        lambda catalog: catalog.view(table_name),
        doc=f"`{table_name}` as {', '.join(COLUMN_NAMES[table_name])}.",
    )


class Catalog:
    """The catalog tables as lazily loaded DataFrames.

    A *fileset* is one import: files uploaded together, which produce images. Images belong to datasets
    and datasets to projects; both relationships are many-to-many.
    """

    filesets = _view_property("fileset")
    entries = _view_property("filesetentry")
    files = _view_property("originalfile")
    images = _view_property("image")
    image_links = _view_property("datasetimagelink")
    datasets = _view_property("dataset")
    dataset_links = _view_property("projectdatasetlink")
    projects = _view_property("project")
    owners = _view_property("experimenter")
    groups = _view_property("experimentergroup")
    events = _view_property("audit_event")

    def __init__(self, spark: SparkSession, load_view: Callable[[str], DataFrame]):
        self.spark = spark
        self.view = cache(load_view)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Catalog":
        """Create a catalog from tables exported to `<folder>/<table>.parquet`."""

        def load_view(table_name: str) -> DataFrame:
            return rename_catalog_columns(
                table_name,
                read_table(
                    spark, table_path(folder, table_name), CATALOG_SCHEMAS[table_name]
                ),
            )

        return cls(spark, load_view)

    @classmethod
    def from_tables(cls, tables: Mapping[str, DataFrame]) -> "Catalog":
        """Create a catalog from DataFrames that use the source table and column names."""
        spark = next(iter(tables.values())).sparkSession
        return cls(
            spark,
            lambda table_name: rename_catalog_columns(
                table_name,
                tables[table_name].select(*CATALOG_SCHEMAS[table_name].names),
            ),
        )

    def table(self, table_name: str) -> DataFrame:
        """Return a table with its source column names."""
        return self.view(table_name).toDF(*CATALOG_SCHEMAS[table_name].names)

    def replacing(self, **overrides: DataFrame) -> "Catalog":
        """Return a new catalog with the given tables overridden. Overrides must use the canonical column names."""

        def load_view(table_name: str) -> DataFrame:
            return (
                overrides[table_name].select(*COLUMN_NAMES[table_name])
                if table_name in overrides
                else self.view(table_name)
            )

        return Catalog(self.spark, load_view)

    def sorted_copy(self, folder: str) -> "Catalog":
        """Write and return a copy of the catalog sorted by lookup key, enabling data skipping for small batches."""
        for table_name in CATALOG_SCHEMAS:
            self.table(table_name).orderBy(
                *_LOOKUP_ORDER.get(table_name, ["id"])
            ).write.parquet(table_path(folder, table_name))
        return Catalog.from_folder(self.spark, folder)
