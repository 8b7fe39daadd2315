"""Build the fileset snapshot, with one storage-accounting row per fileset."""

from pyspark.sql import DataFrame

from stowledger.inventory.rollups import (
    file_rollup,
    image_and_location_rollup,
    filter_existing_filesets,
)
from stowledger.operators.joins import (
    broadcast_ids_if_small,
    is_large,
    lookup,
    prune_to_batch,
)
from stowledger.schemas import SNAPSHOT_SCHEMA
from stowledger.sources.catalog import Catalog
from stowledger.sources.scratch import checkpoint

# A batch is a bulk load if it meets both thresholds: its fileset count, and catalog entries per batch fileset.
MIN_BULK_FILESETS = 10_000
MAX_ENTRIES_PER_BULK_FILESET = 100

# Rollup columns and their SQL defaults for filesets missing from the rollup.
_COLUMN_DEFAULTS = {
    "source_file_count": "0",
    "image_count": "0",
    "uncontained_image_count": "0",
    "total_bytes": "0",
    "source_files": "'[]'",
    "locations": "'[]'",
}


def fileset_attribution(catalog: Catalog) -> DataFrame:
    """Return each fileset's owner, group and import time. IDs are preserved even when a lookup has no match."""
    return (
        catalog.filesets.join(catalog.events, "creation_id", "left")
        .join(catalog.owners, "owner_id", "left")
        .join(catalog.groups, "group_id", "left")
        .select(
            *(name for name in SNAPSHOT_SCHEMA.names if name not in _COLUMN_DEFAULTS)
        )
    )


def fileset_snapshot(catalog: Catalog) -> DataFrame:
    """Return every fileset with its attribution, counts, total bytes, file list and locations."""
    snapshot = fileset_attribution(catalog)
    for rollup in (image_and_location_rollup, file_rollup):
        snapshot = snapshot.join(rollup(catalog), "fileset_id", "left")
    return snapshot.selectExpr(
        *(
            (
                f"coalesce({name}, {_COLUMN_DEFAULTS[name]}) AS {name}"
                if name in _COLUMN_DEFAULTS
                else name
            )
            for name in SNAPSHOT_SCHEMA.names
        )
    )


def build_partial_snapshot(catalog: Catalog, filesets: DataFrame) -> DataFrame:
    """Build the snapshot for the given filesets, filtering out unrelated rows before any aggregation.

    For a small batch, each table is pruned by join key to reduce the data read. Pruning costs extra
    scans and does not help a bulk load, whose rows are spread throughout the tables.
    """
    if is_large(catalog.entries):
        count = filesets.count()
        if (
            count >= MIN_BULK_FILESETS
            and count * MAX_ENTRIES_PER_BULK_FILESET >= catalog.entries.count()
        ):
            return _build_bulk_snapshot(catalog, checkpoint(filesets), count)
    batch_catalog = catalog.replacing(fileset=filesets)
    entries = filter_existing_filesets(
        prune_to_batch(catalog.entries, filesets, "fileset_id"), batch_catalog
    )
    images = filter_existing_filesets(
        prune_to_batch(catalog.images, filesets, "fileset_id"), batch_catalog
    )
    image_links = prune_to_batch(catalog.image_links, images, "image_id")
    dataset_links = prune_to_batch(catalog.dataset_links, image_links, "dataset_id")
    return fileset_snapshot(
        batch_catalog.replacing(
            filesetentry=entries,
            originalfile=prune_to_batch(catalog.files, entries, "originalfile_id"),
            image=images,
            datasetimagelink=image_links,
            dataset=prune_to_batch(catalog.datasets, image_links, "dataset_id"),
            projectdatasetlink=dataset_links,
            project=prune_to_batch(catalog.projects, dataset_links, "project_id"),
            audit_event=prune_to_batch(catalog.events, filesets, "creation_id"),
        )
    )


def _build_bulk_snapshot(
    catalog: Catalog, filesets: DataFrame, count: int
) -> DataFrame:
    ids = broadcast_ids_if_small(filesets.select("fileset_id"), count)
    entries, images = (
        lookup(df, ids, "fileset_id", "left_semi")
        for df in (catalog.entries, catalog.images)
    )
    return fileset_snapshot(
        catalog.replacing(fileset=filesets, filesetentry=entries, image=images)
    )
