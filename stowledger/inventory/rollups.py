"""Per-fileset aggregates of files, images and image locations.

Each rollup aggregates its tables to the fileset level before it is joined to the others. Joining first
would fan out to files x images x locations.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stowledger.functions.columns import aliased_exprs
from stowledger.operators.blocks import PARTITION_KEY_COLUMN, resolve_links
from stowledger.operators.joins import lookup
from stowledger.operators.lists import aggregate_json_arrays
from stowledger.schemas import FILE_FIELDS, LOCATION_FIELDS
from stowledger.sources.catalog import Catalog


def filter_existing_filesets(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Keep the rows whose `fileset_id` exists in the catalog."""
    return lookup(df, catalog.filesets.select("fileset_id"), "fileset_id", "left_semi")


def get_fileset_file_pairs(catalog: Catalog) -> DataFrame:
    """Return the entries' distinct (fileset_id, originalfile_id) pairs. Both ids are non-null but may be dangling."""
    non_null_entries = catalog.entries.filter(
        "fileset_id IS NOT NULL AND originalfile_id IS NOT NULL"
    )
    return non_null_entries.select("fileset_id", "originalfile_id").distinct()


def get_fileset_files(catalog: Catalog) -> DataFrame:
    """Return each fileset id's distinct existing files with their `name` and `size_bytes`. Paths are not read."""
    return get_fileset_file_pairs(catalog).join(catalog.files, "originalfile_id")


def get_fileset_files_with_paths(catalog: Catalog) -> DataFrame:
    """Like `get_fileset_files`, but add the minimum `client_path` of each pair and keep null fileset ids."""
    pairs = catalog.entries.groupBy("fileset_id", "originalfile_id").agg(
        *aliased_exprs(client_path="min(client_path)")
    )
    return pairs.join(catalog.files, "originalfile_id")


def aggregate_file_totals(catalog: Catalog) -> DataFrame:
    """Compute `source_file_count` and `total_bytes` for each fileset id that has files. Null sizes count as 0."""
    agg_exprs = aliased_exprs(
        source_file_count="count(*)", total_bytes="coalesce(sum(size_bytes), 0)"
    )
    return get_fileset_files(catalog).groupBy("fileset_id").agg(*agg_exprs)


def file_rollup(catalog: Catalog) -> DataFrame:
    """Compute the totals of `get_fileset_files_with_paths` per fileset id, plus `source_files` as JSON in file id order.

    Names and paths make up most of a catalog's bytes. They are shuffled once for the join and once as serialized JSON.
    """
    return aggregate_json_arrays(
        resolve_links(
            catalog.entries,
            catalog.files,
            "fileset_id",
            "originalfile_id",
            least="client_path",
        ),
        key="fileset_id",
        order=["originalfile_id"],
        fields=FILE_FIELDS,
        name="source_files",
        placed_by=[PARTITION_KEY_COLUMN],
        source_file_count="1",
        total_bytes="size_bytes",
    )


def aggregate_image_counts(catalog: Catalog) -> DataFrame:
    """Compute `image_count` and `uncontained_image_count` per fileset id.

    An image counts as contained if it has any link, even to a dataset that no longer exists.
    """
    linked_images = (
        catalog.image_links.select("image_id")
        .distinct()
        .withColumn("contained", lit(True))
    )
    return (
        catalog.images.filter("fileset_id IS NOT NULL")
        .join(linked_images, "image_id", "left")
        .groupBy("fileset_id")
        .agg(
            *aliased_exprs(
                image_count="count(*)",
                uncontained_image_count="count_if(contained IS NULL)",
            )
        )
    )


def get_fileset_dataset_pairs(catalog: Catalog) -> DataFrame:
    """Return the distinct (fileset_id, dataset_id) pairs linked by an image. Both ids are non-null but may be dangling."""
    return (
        catalog.image_links.join(catalog.images, "image_id")
        .filter("fileset_id IS NOT NULL AND dataset_id IS NOT NULL")
        .select("fileset_id", "dataset_id")
        .distinct()
    )


def fileset_datasets(catalog: Catalog) -> DataFrame:
    """Return the existing datasets in which each fileset id has an image, with their names."""
    return lookup(get_fileset_dataset_pairs(catalog), catalog.datasets, "dataset_id")


def get_dataset_projects(catalog: Catalog) -> DataFrame:
    """Return the distinct linked (dataset_id, project_id) pairs where both the dataset and the project exist."""
    links = lookup(catalog.dataset_links, catalog.datasets, "dataset_id", "left_semi")
    return (
        lookup(links, catalog.projects, "project_id", "left_semi")
        .select("dataset_id", "project_id")
        .distinct()
    )


def get_fileset_locations(catalog: Catalog) -> DataFrame:
    """Return one row per fileset id, project and dataset.

    The project is null if the dataset has no project link or the link references a missing project.
    """
    return lookup(
        get_fileset_dataset_pairs(catalog),
        _get_dataset_locations(catalog),
        "dataset_id",
    ).select("fileset_id", *LOCATION_FIELDS)


def aggregate_locations(catalog: Catalog) -> DataFrame:
    """Build the `locations` JSON array per fileset id, ordered by project (nulls last) and then dataset."""
    return _collect_locations_json(get_fileset_locations(catalog))


def image_and_location_rollup(catalog: Catalog) -> DataFrame:
    """Compute `aggregate_image_counts` plus each fileset id's `locations` from a single join of images and links.

    The join duplicates an image for each link, so images are counted in a separate union branch. Its rows have
    a null dataset and are partially aggregated per fileset before the shuffle they share with the joined rows.
    """
    images = catalog.images.filter("fileset_id IS NOT NULL")
    counts = (
        images.join(
            catalog.image_links.selectExpr("*", "true AS is_linked"), "image_id", "left"
        )
        .selectExpr(
            "fileset_id",
            "dataset_id",
            "0 AS images",
            "IF(is_linked, 0, 1) AS uncontained",
        )
        .union(images.selectExpr("fileset_id", "NULL", "1", "0"))
        .groupBy("fileset_id", "dataset_id")
        .agg(*aliased_exprs(images="sum(images)", uncontained="sum(uncontained)"))
    )
    with_locations = lookup(
        counts,
        _get_dataset_locations(catalog).selectExpr("*", "true AS is_place"),
        "dataset_id",
        "left",
    )
    return _collect_locations_json(
        with_locations,
        listed="is_place",
        image_count="images",
        uncontained_image_count="uncontained",
    )


def with_file_totals(filesets: DataFrame, catalog: Catalog) -> DataFrame:
    """Add `source_file_count` and `total_bytes` to rows keyed by fileset; both are 0 without files."""
    return filesets.join(aggregate_file_totals(catalog), "fileset_id", "left").fillna(
        0, ["source_file_count", "total_bytes"]
    )


def with_image_counts(filesets: DataFrame, catalog: Catalog) -> DataFrame:
    """Add `image_count` and `uncontained_image_count` to rows keyed by fileset; both are 0 without images."""
    joined = filesets.join(aggregate_image_counts(catalog), "fileset_id", "left")
    return joined.fillna(0, ["image_count", "uncontained_image_count"])


def sized_filesets(catalog: Catalog) -> DataFrame:
    """Return every fileset with its file count and total bytes."""
    return with_file_totals(catalog.filesets, catalog)


def get_filesets_with_import_time(catalog: Catalog) -> DataFrame:
    """Return the filesets that have a known import time, added as `imported_at`."""
    return catalog.filesets.join(
        catalog.events.filter("imported_at IS NOT NULL"), "creation_id"
    )


def _get_dataset_locations(catalog: Catalog) -> DataFrame:
    projects = catalog.projects.selectExpr(
        "project_id AS linked_id", "project_id", "project_name"
    )
    dataset_projects = (
        catalog.dataset_links.withColumnRenamed("project_id", "linked_id")
        .join(projects, "linked_id", "left")
        .drop("linked_id")
        .distinct()
    )
    return catalog.datasets.join(dataset_projects, "dataset_id", "left")


def _collect_locations_json(df: DataFrame, **options: str) -> DataFrame:
    return aggregate_json_arrays(
        df,
        "fileset_id",
        ["project_id", "dataset_id"],
        LOCATION_FIELDS,
        "locations",
        **options
    )
