"""Storage by dataset. Datasets may share filesets, and filesets may share files."""

from pyspark.sql import DataFrame

from stowledger.functions.columns import aliased_exprs
from stowledger.inventory.rollups import get_fileset_file_pairs
from stowledger.operators.joins import lookup
from stowledger.operators.reach import compute_two_hop_reachability
from stowledger.sources.catalog import Catalog
from stowledger.sources.scratch import checkpoint


def dataset_reclaimable_bytes(catalog: Catalog) -> DataFrame:
    """Compute the bytes reachable from each dataset and the bytes that deleting it would reclaim.

    A dataset owns a fileset if all of the fileset's images belong exclusively to that dataset. A file is
    reclaimable only if the dataset owns every fileset that references it.
    """
    ownership = checkpoint(_get_dataset_ownership(catalog))
    owners = ownership.filter("owned").selectExpr("fileset_id", "dataset_id AS owner")
    filesets = catalog.filesets.select("fileset_id").join(owners, "fileset_id", "left")
    fileset_files = checkpoint(
        lookup(get_fileset_file_pairs(catalog), filesets, "fileset_id")
    )
    files = checkpoint(
        fileset_files.groupBy("originalfile_id")
        .agg(
            *aliased_exprs(
                is_shared="count(*) > 1",
                holder="min(fileset_id)",
                freed="count(owner) = count(*) AND min(owner) = max(owner)",
            )
        )
        .join(catalog.files.filter("size_bytes > 0").drop("name"), "originalfile_id")
    )
    # Pre-aggregate by fileset, so a large fileset in many datasets contributes only one row to each.
    # A reclaimable file can be attributed to any of its filesets, since the same dataset owns them all.
    fileset_bytes = files.groupBy(*aliased_exprs(fileset_id="holder")).agg(
        *aliased_exprs(
            bytes="sum(IF(is_shared, 0, size_bytes))",
            freed_bytes="sum(IF(freed, size_bytes, 0))",
        )
    )
    measures = {
        "filesets": "count(owned)",
        "owned_filesets": "count_if(owned)",
        "reachable_bytes": "coalesce(sum(bytes), 0)",
        "reclaimable_bytes": "coalesce(sum(freed_bytes), 0)",
    }
    return (
        lookup(ownership, fileset_bytes, "fileset_id", "left")
        .unionByName(
            _get_shared_file_bytes(fileset_files, files.filter("is_shared"), ownership),
            allowMissingColumns=True,
        )
        .unionByName(catalog.datasets.select("dataset_id"), allowMissingColumns=True)
        .groupBy("dataset_id")
        .agg(*aliased_exprs(**measures))
    )


def _get_dataset_ownership(catalog: Catalog) -> DataFrame:
    """Return (fileset_id, dataset_id, owned) for each existing fileset with an image in an existing dataset."""
    links = lookup(
        catalog.image_links, catalog.datasets, "dataset_id", "left_semi"
    ).distinct()
    images = catalog.images.filter("fileset_id IS NOT NULL")
    link_counts = (
        lookup(links, images, "image_id")
        .groupBy("fileset_id", "dataset_id")
        .agg(*aliased_exprs(linked="count(*)"))
    )
    fileset_counts = (
        link_counts.groupBy("fileset_id")
        .agg(*aliased_exprs(all_linked="sum(linked)"))
        .join(
            images.groupBy("fileset_id").agg(*aliased_exprs(images="count(*)")),
            "fileset_id",
        )
        .join(catalog.filesets, "fileset_id", "left_semi")
    )
    return lookup(link_counts, fileset_counts, "fileset_id").selectExpr(
        "fileset_id", "dataset_id", "linked = images AND linked = all_linked AS owned"
    )


def _get_shared_file_bytes(
    fileset_files: DataFrame, shared_files: DataFrame, ownership: DataFrame
) -> DataFrame:
    """Return (dataset_id, bytes) rows, counting each shared file once per dataset containing any of its filesets."""
    file_refs = lookup(
        fileset_files, shared_files, "originalfile_id", "left_semi"
    ).select("originalfile_id", "fileset_id")
    files, anchors, extras = compute_two_hop_reachability(
        file_refs, ownership.select("fileset_id", "dataset_id")
    )
    sizes = shared_files.selectExpr("originalfile_id", "size_bytes AS bytes")
    anchor_bytes = (
        files.join(sizes, "originalfile_id")
        .groupBy("anchor")
        .agg(*aliased_exprs(bytes="sum(bytes)"))
    )
    dataset_anchor_bytes = lookup(anchors, anchor_bytes, "anchor").select(
        "dataset_id", "bytes"
    )
    return dataset_anchor_bytes.union(
        lookup(extras, sizes, "originalfile_id").select("dataset_id", "bytes")
    )
