"""Cleanup reports: orphan files, uncontained filesets, empty containers, cross-group datasets and cold data."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stowledger.functions.columns import aliased_exprs, timestamp_ntz_lit
from stowledger.inventory.rollups import (
    get_dataset_projects,
    get_filesets_with_import_time,
    get_fileset_dataset_pairs,
    sized_filesets,
    with_file_totals,
    with_image_counts,
)
from stowledger.operators.joins import lookup
from stowledger.sources.catalog import Catalog


def orphan_files(catalog: Catalog) -> DataFrame:
    """Return files that no existing fileset references. Their bytes are not counted in any snapshot."""
    reference_counts = (
        catalog.entries.join(
            catalog.filesets.selectExpr("fileset_id", "true AS held"),
            "fileset_id",
            "left",
        )
        .groupBy("originalfile_id")
        .agg(
            *aliased_exprs(
                entries="count(*)", with_fileset="count(fileset_id)", held="max(held)"
            )
        )
    )
    return (
        catalog.files.join(reference_counts, "originalfile_id", "left")
        .filter("held IS NULL")
        .selectExpr(
            "originalfile_id",
            "name",
            "size_bytes",
            "coalesce(entries, 0) AS entries",
            """CASE WHEN with_fileset > 0 THEN 'missing_fileset'
                    WHEN with_fileset = 0 THEN 'null_fileset'
                    ELSE 'no_entry' END AS reason""",
        )
    )


def unfiled_filesets(catalog: Catalog) -> DataFrame:
    """Return filesets that are not fully reachable through projects and datasets, with the most severe reason."""
    project_counts = (
        get_dataset_projects(catalog)
        .groupBy("dataset_id")
        .agg(*aliased_exprs(projects="count(*)"))
    )
    project_membership = (
        lookup(
            get_fileset_dataset_pairs(catalog),
            catalog.datasets.join(project_counts, "dataset_id", "left"),
            "dataset_id",
        )
        .groupBy("fileset_id")
        .agg(*aliased_exprs(in_project="count(projects) > 0"))
    )
    return (
        with_image_counts(sized_filesets(catalog), catalog)
        .join(project_membership, "fileset_id", "left")
        .selectExpr(
            "fileset_id",
            "owner_id",
            "group_id",
            """CASE WHEN image_count = 0 THEN 'no_images'
                    WHEN uncontained_image_count = image_count THEN 'all_uncontained'
                    WHEN in_project IS NULL THEN 'lost_dataset'
                    WHEN uncontained_image_count > 0 THEN 'partly_uncontained'
                    WHEN NOT in_project THEN 'no_project' END AS reason""",
            "image_count",
            "uncontained_image_count",
            "total_bytes",
        )
        .filter("reason IS NOT NULL")
    )


def empty_containers(catalog: Catalog) -> DataFrame:
    """Return datasets and projects that contain no images, with the reason."""
    images = catalog.images.selectExpr("image_id", "true AS filled")
    datasets = _with_child_counts(
        catalog.datasets, "dataset_id", catalog.image_links, images, "image_id"
    )
    child_datasets = datasets.select("dataset_id", "filled")
    projects = _with_child_counts(
        catalog.projects,
        "project_id",
        catalog.dataset_links,
        child_datasets,
        "dataset_id",
    )
    reason = """CASE WHEN children IS NULL THEN 'no_links'
                     WHEN children = 0 THEN 'broken_links'
                     ELSE 'only_empty_datasets' END AS reason"""

    def select_empty(containers: DataFrame, kind: str) -> DataFrame:
        empty = containers.filter("NOT filled")
        return empty.selectExpr(
            f"'{kind}' AS kind",
            f"{kind}_id AS container_id",
            f"{kind}_name AS name",
            reason,
        )

    return select_empty(datasets, "dataset").union(select_empty(projects, "project"))


def cross_group_datasets(catalog: Catalog) -> DataFrame:
    """Return datasets with images from two or more groups, along with the group that has the most images."""
    filesets = catalog.filesets.filter("group_id IS NOT NULL")
    image_counts = (
        catalog.image_links.distinct()
        .join(catalog.images, "image_id")
        .groupBy("dataset_id", "fileset_id")
        .agg(*aliased_exprs(images="count(*)"))
        .join(filesets, "fileset_id")
        .groupingSets(
            [["dataset_id", "group_id"], ["dataset_id", "owner_id"]],
            "dataset_id",
            "group_id",
            "owner_id",
        )
        .agg(*aliased_exprs(share="IF(grouping(group_id) = 0, sum(images), 0)"))
    )
    measures = {
        "group_count": "count(group_id)",
        "owner_count": "count(owner_id)",
        "images": "sum(share)",
        "main_group_id": "min_by(group_id, struct(-share, group_id))",
        "foreign_images": "sum(share) - max(share)",
    }
    cross_group_stats = (
        image_counts.groupBy("dataset_id")
        .agg(*aliased_exprs(**measures))
        .filter("group_count > 1")
    )
    return catalog.datasets.join(cross_group_stats, "dataset_id")


def cold_filesets(catalog: Catalog, cutoff: datetime) -> DataFrame:
    """Return filesets imported before `cutoff` whose datasets have had no imports since the cutoff.

    The latest import time is aggregated per dataset and joined back, avoiding a self-join of its filesets.
    """
    imports = get_filesets_with_import_time(catalog)
    memberships = get_fileset_dataset_pairs(catalog)
    dataset_activity = (
        memberships.join(imports, "fileset_id")
        .groupBy("dataset_id")
        .agg(*aliased_exprs(latest="max(imported_at)"))
        .join(catalog.datasets, "dataset_id", "left_semi")
    )
    fileset_activity = (
        lookup(memberships, dataset_activity, "dataset_id")
        .groupBy("fileset_id")
        .agg(*aliased_exprs(latest="max(latest)"))
    )
    cold_imports = (
        imports.join(fileset_activity, "fileset_id", "left")
        .selectExpr(
            "fileset_id",
            "group_id",
            "imported_at",
            "greatest(imported_at, latest) AS last_activity_at",
        )
        .filter(col("last_activity_at") < timestamp_ntz_lit(cutoff))
    )
    return with_file_totals(cold_imports, catalog).drop("source_file_count")


def _with_child_counts(
    containers: DataFrame,
    parent_key: str,
    links: DataFrame,
    children: DataFrame,
    child_key: str,
) -> DataFrame:
    """Add `children` (count of links to existing children, null if no links) and `filled` (any child is `filled`)."""
    child_counts = (
        lookup(links, children, child_key, "left")
        .groupBy(parent_key)
        .agg(*aliased_exprs(children="count(filled)", filled="max(filled)"))
    )
    return containers.join(child_counts, parent_key, "left").fillna(False, ["filled"])
