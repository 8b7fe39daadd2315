"""Plans for moving data to other servers, storage nodes or archive volumes."""

from pyspark.sql import DataFrame, SparkSession

from stowledger.analytics import placement, relocation
from stowledger.inventory.store import read_inventory
from stowledger.sources.catalog import Catalog
from stowledger.sources.scratch import checkpoint, new_output_path

_STORAGE_NODES = 8


def shared_file_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of filesets that share files and must be moved or deleted together."""
    return relocation.shared_file_components(Catalog.from_folder(spark, data_dir))


def migration_units(
    spark: SparkSession, data_dir: str, *, assignment_dir: str | None = None
) -> DataFrame:
    """Return self-contained units for migration to another server, and write the fileset-to-unit assignments."""
    units, assignments = relocation.migration_units(
        Catalog.from_folder(spark, data_dir)
    )
    assignments.write.parquet(new_output_path(spark, assignment_dir, "units"))
    return units


def archive_volume_plan(
    spark: SparkSession, data_dir: str, *, capacity: int = 25_000_000_000
) -> DataFrame:
    """Bin-pack each group's active filesets into archive volumes of `capacity` bytes, without splitting filesets."""
    return relocation.archive_volume_plan(read_inventory(spark, data_dir), capacity)


def storage_node_placement(
    spark: SparkSession, data_dir: str, *, nodes: int = _STORAGE_NODES
) -> DataFrame:
    """Assign each fileset to a storage node, balancing bytes while splitting few datasets or shared files."""
    return placement.storage_node_placement(Catalog.from_folder(spark, data_dir), nodes)


def storage_node_balance(
    spark: SparkSession, data_dir: str, *, nodes: int = _STORAGE_NODES
) -> DataFrame:
    """Evaluate the placement by each node's load and its datasets and shared files that span multiple nodes."""
    catalog = Catalog.from_folder(spark, data_dir)
    return placement.placement_quality(
        catalog, checkpoint(placement.storage_node_placement(catalog, nodes))
    )
