"""Data migration planning: connected components of the catalog and bin packing onto archive volumes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stowledger.functions.columns import aliased_exprs
from stowledger.inventory.rollups import (
    get_fileset_file_pairs,
    filter_existing_filesets,
)
from stowledger.inventory.upsert import filter_active
from stowledger.operators.components import connected_components, with_component
from stowledger.operators.joins import lookup
from stowledger.operators.packing import pack_bins
from stowledger.sources.catalog import Catalog
from stowledger.sources.scratch import checkpoint

_NODE_KINDS = ("fileset_id", "dataset_id", "project_id")
_UNIT_MEASURES = ("filesets", "files", "images", "datasets", "projects", "total_bytes")


def shared_file_components(catalog: Catalog) -> DataFrame:
    """Assign filesets to connected components by shared files. A component's id is its lowest fileset id."""
    file_totals, edges = _get_file_totals_and_edges(catalog)
    filesets = catalog.filesets.select("fileset_id").join(
        file_totals, "fileset_id", "left"
    )
    members = checkpoint(
        with_component(
            filesets, "fileset_id", connected_components(edges.toDF("a", "b"))
        )
    )
    components = members.groupBy("component").agg(
        *aliased_exprs(
            component_id="min(fileset_id)",
            component_filesets="count(*)",
            component_files="coalesce(sum(files), 0)",
            component_bytes="coalesce(sum(total_bytes), 0)",
        )
    )
    return lookup(
        members.select("fileset_id", "component"), components, "component"
    ).drop("component")


def migration_units(catalog: Catalog) -> tuple[DataFrame, DataFrame]:
    """Split the catalog into independent migration units that share no file, image, dataset or project.

    Returns the per-unit totals and the (fileset_id, unit_id) assignments. A unit's id is its lowest
    fileset id; components without a fileset are dropped.

    Files and images make up most of the catalog, so they are not graph nodes. Each is attributed to
    one adjacent node, which gets an edge to each of the other adjacent nodes.
    """
    file_totals, file_edges = _get_file_totals_and_edges(catalog)
    image_links = lookup(
        catalog.image_links, catalog.datasets, "dataset_id", "left_semi"
    )
    fileset_nodes = catalog.filesets.selectExpr(
        "fileset_id", f"{_encode_node_id('fileset_id')} AS host"
    )
    images = checkpoint(
        catalog.images.join(fileset_nodes, "fileset_id", "left")
        .join(
            image_links.groupBy("image_id").agg(
                *aliased_exprs(dataset_id="min(dataset_id)")
            ),
            "image_id",
            "left",
        )
        .selectExpr(
            "image_id", f"coalesce(host, {_encode_node_id('dataset_id')}) AS host"
        )
        .filter("host IS NOT NULL")
    )
    dataset_projects = catalog.dataset_links.join(catalog.datasets, "dataset_id").join(
        catalog.projects, "project_id"
    )
    edges = (
        file_edges.selectExpr(
            _encode_node_id("fileset_id"), _encode_node_id("fileset_id", "first_holder")
        )
        .union(
            image_links.join(images, "image_id").selectExpr(
                "host", _encode_node_id("dataset_id")
            )
        )
        .union(
            dataset_projects.selectExpr(
                _encode_node_id("dataset_id"), _encode_node_id("project_id")
            )
        )
    )

    node_totals = fileset_nodes.join(file_totals, "fileset_id", "left").withColumn(
        "filesets", lit(1)
    )
    for counts in (
        images.groupBy("host").agg(*aliased_exprs(images="count(*)")),
        catalog.datasets.selectExpr(
            f"{_encode_node_id('dataset_id')} AS host", "1 AS datasets"
        ),
        catalog.projects.selectExpr(
            f"{_encode_node_id('project_id')} AS host", "1 AS projects"
        ),
    ):
        node_totals = node_totals.unionByName(counts, allowMissingColumns=True)
    members = checkpoint(
        with_component(node_totals, "host", connected_components(edges.toDF("a", "b")))
    )

    units = (
        members.groupBy("component")
        .agg(
            *aliased_exprs(
                unit_id="min(fileset_id)",
                **{name: f"coalesce(sum({name}), 0)" for name in _UNIT_MEASURES},
            )
        )
        .filter("unit_id IS NOT NULL")
    )
    assignments = lookup(
        members.filter("fileset_id IS NOT NULL"),
        units.select("component", "unit_id"),
        "component",
    )
    return units.drop("component"), assignments.select("fileset_id", "unit_id")


def archive_volume_plan(inventory: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack each group's active, non-empty filesets into volumes. `volume` is null for `oversize` filesets."""
    filesets = filter_active(inventory).filter("total_bytes > 0")
    items = filesets.selectExpr(
        "group_id AS pool", "fileset_id AS item", "total_bytes AS size"
    )
    packed = pack_bins(items.filter(f"size <= {capacity:d}"), capacity)
    return packed.unionByName(
        items.filter(f"size > {capacity:d}"), allowMissingColumns=True
    ).selectExpr(
        "item AS fileset_id",
        "pool AS group_id",
        "size AS total_bytes",
        "bin IS NULL AS oversize",
        "bin AS volume",
    )


def _encode_node_id(kind: str, column: str | None = None) -> str:
    """Return SQL that encodes a node kind and id as a unique number. Uses a decimal because ids may use all 64 bits."""
    return f"CAST({column or kind} AS DECIMAL(19, 0)) * {len(_NODE_KINDS)} + {_NODE_KINDS.index(kind)}"


def _get_file_totals_and_edges(catalog: Catalog) -> tuple[DataFrame, DataFrame]:
    """Attribute each file to its lowest fileset id, and add an edge from each of its other filesets to that one.

    Returns the totals (fileset_id, files, total_bytes) and the edges (fileset_id, first_holder). A file
    in n filesets produces n - 1 edges rather than one per pair.
    """
    pairs = checkpoint(
        filter_existing_filesets(get_fileset_file_pairs(catalog), catalog)
    )
    files = checkpoint(
        pairs.groupBy("originalfile_id")
        .agg(*aliased_exprs(first_holder="min(fileset_id)", holders="count(*)"))
        .join(catalog.files.drop("name"), "originalfile_id")
    )
    agg_exprs = aliased_exprs(files="count(*)", total_bytes="sum(size_bytes)")
    file_totals = files.groupBy(*aliased_exprs(fileset_id="first_holder")).agg(
        *agg_exprs
    )
    edges = lookup(pairs, files.filter("holders > 1"), "originalfile_id").filter(
        "fileset_id <> first_holder"
    )
    return file_totals, edges.select("fileset_id", "first_holder")
