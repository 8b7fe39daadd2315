"""Load-balanced placement of filesets across storage nodes."""

from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from stowledger.functions.columns import aliased_exprs
from stowledger.inventory.rollups import (
    fileset_datasets,
    get_fileset_files,
    filter_existing_filesets,
    sized_filesets,
)
from stowledger.operators.components import connected_components, with_component
from stowledger.operators.joins import lookup
from stowledger.operators.ordered import with_running_totals
from stowledger.sources.catalog import Catalog
from stowledger.sources.scratch import checkpoint

# A fileset is large if its size exceeds a node's target load divided by this value.
_LARGE_FILESETS_PER_NODE = 50


def storage_node_placement(
    catalog: Catalog, nodes: int, num_levels: int = 3
) -> DataFrame:
    """Assign each fileset a 0-based storage `node`, balancing bytes and co-locating most related filesets.

    Filesets are related if they share a dataset or a file. Each of the `num_levels` rounds of affinity
    clustering merges every cluster with its most strongly connected neighbor. Filesets are then ordered
    by cluster and range-partitioned into one range per node (based on Aydin, Bateni and
    Mirrokni, 2016).
    """
    resources = _get_fileset_resources(catalog)
    shared_resources = (
        resources.groupBy("kind", "thing")
        .agg(*aliased_exprs(b="min(fileset_id)", holders="count(*)"))
        .filter("holders > 1")
    )
    # Connect each resource's filesets to the one with the lowest id. Widely shared resources get lower edge weights.
    edges = lookup(resources, shared_resources, ["kind", "thing"]).selectExpr(
        "fileset_id AS a", "b", "1 + 1000000 DIV (holders - 1) AS weight"
    )
    filesets = sized_filesets(catalog).selectExpr(
        "fileset_id", "total_bytes", "fileset_id AS cluster_0"
    )
    for level in range(num_levels):
        edges = checkpoint(
            edges.filter("a <> b")
            .groupBy(*aliased_exprs(a="least(a, b)", b="greatest(a, b)"))
            .agg(*aliased_exprs(weight="sum(weight)"))
        )
        clusters = _cluster_by_heaviest_edge(edges)
        filesets = with_component(filesets, f"cluster_{level}", clusters)
        filesets = filesets.withColumnRenamed("component", f"cluster_{level + 1}")
        edges = edges.join(clusters.toDF("a", "new_a"), "a").join(
            clusters.toDF("b", "new_b"), "b"
        )
        edges = edges.selectExpr("new_a AS a", "new_b AS b", "weight")
    order_cols = [f"cluster_{level}" for level in range(num_levels, -1, -1)]
    return _range_partition_by_bytes(filesets, order_cols, nodes).select(
        "fileset_id", "total_bytes", "node"
    )


def placement_quality(catalog: Catalog, placement: DataFrame) -> DataFrame:
    """Report each node's load and how many of its datasets and shared files span multiple nodes."""
    loads = placement.groupBy("node").agg(
        *aliased_exprs(filesets="count(*)", total_bytes="sum(total_bytes)")
    )
    node_resources = (
        _get_fileset_resources(catalog)
        .join(placement, "fileset_id")
        .groupBy("kind", "thing", "node")
        .agg(*aliased_exprs(holders="count(*)"))
    )
    resource_totals = node_resources.groupBy("kind", "thing").agg(
        *aliased_exprs(all_holders="sum(holders)")
    )
    locality_stats = (
        lookup(node_resources, resource_totals, ["kind", "thing"])
        .groupBy("node")
        .agg(
            *aliased_exprs(
                datasets="count_if(kind = 'dataset')",
                split_datasets="count_if(kind = 'dataset' AND holders < all_holders)",
                shared_files="count_if(kind = 'file' AND all_holders > 1)",
                split_files="count_if(kind = 'file' AND holders < all_holders)",
            )
        )
    )
    return loads.join(locality_stats, "node", "left").fillna(0)


def _get_fileset_resources(catalog: Catalog) -> DataFrame:
    """Return (fileset_id, kind, thing) for existing filesets, where `thing` is an existing dataset or file id."""
    datasets = fileset_datasets(catalog).selectExpr(
        "fileset_id", "'dataset' AS kind", "dataset_id AS thing"
    )
    files = get_fileset_files(catalog).selectExpr(
        "fileset_id", "'file' AS kind", "originalfile_id AS thing"
    )
    return filter_existing_filesets(datasets.union(files), catalog)


def _cluster_by_heaviest_edge(edges: DataFrame) -> DataFrame:
    """Merge each graph node along its heaviest edge and return (node, cluster), labelled by the lowest node id."""
    heaviest_edges = (
        edges.selectExpr("stack(2, a, b, b, a) AS (a, b)", "weight")
        .groupBy("a")
        .agg(*aliased_exprs(b="min_by(b, struct(-weight, b))"))
    )
    components = connected_components(heaviest_edges)
    cluster_ids = components.groupBy("component").agg(
        *aliased_exprs(cluster="min(node)")
    )
    return checkpoint(
        lookup(components, cluster_ids, "component").select("node", "cluster")
    )


def _range_partition_by_bytes(
    filesets: DataFrame, order_cols: list[str], nodes: int
) -> DataFrame:
    """Add a `node` column by splitting the ordered filesets into ranges of roughly equal bytes.

    The few large filesets are placed first, each on the node for its range if it fits. The range
    boundaries for the remaining filesets are then adjusted to even out the node loads.
    """
    filesets = checkpoint(filesets.withColumn("load", expr("greatest(total_bytes, 1)")))
    total_load = filesets.agg(F.sum("load")).first()[0] or 0
    target_load = total_load // nodes + 1
    is_large = f"load > {target_load // _LARGE_FILESETS_PER_NODE}"
    initial_placement = checkpoint(
        with_running_totals(
            filesets, [], order_cols, load="load", small_load=f"IF({is_large}, 0, load)"
        ).selectExpr(
            "*",
            f"CAST((running_load - (load + 1) DIV 2) DIV {target_load} AS INT) AS own_node",
        )
    )

    # Safe to collect: by definition there are at most _LARGE_FILESETS_PER_NODE large filesets per node.
    large_filesets = (
        initial_placement.filter(is_large)
        .select("load", "fileset_id", "own_node")
        .collect()
    )
    loads, reassignments = _place_largest_first(large_filesets, nodes, target_load)
    reassignments_sql = ", ".join(
        f"{fileset_id}L, {node}" for fileset_id, node in reassignments.items()
    )
    large_node_expr = (
        f"coalesce(map({reassignments_sql})[fileset_id], own_node)"
        if reassignments
        else "own_node"
    )
    boundaries_sql = ", ".join(
        f"{boundary}L"
        for boundary in accumulate(_compute_fill_amounts(loads, total_load))
    )
    small_node_expr = f"least(size(filter(array({boundaries_sql}), cut -> cut < running_small_load - load DIV 2)), {nodes - 1})"
    return initial_placement.withColumn(
        "node", expr(f"IF({is_large}, {large_node_expr}, {small_node_expr})")
    )


def _place_largest_first(
    filesets: list[Row], nodes: int, target_load: int
) -> tuple[list[int], dict[int, int]]:
    """Place filesets largest first, using the least-loaded node if the preferred one would exceed `target_load`.

    Returns the node loads and a mapping of reassigned fileset ids to their new nodes.
    """
    loads, reassignments = [0] * nodes, {}
    for load, fileset_id, node in sorted(filesets, reverse=True):
        if loads[node] + load > target_load and loads[node] > min(loads):
            node = reassignments[fileset_id] = loads.index(min(loads))
        loads[node] += load
    return loads, reassignments


def _compute_fill_amounts(loads: list[int], total_load: int) -> list[int]:
    """Return the load to add per node to reach about `total_load` overall, maximizing the minimum (water-filling)."""
    num_fillable = len(loads)
    for load in sorted(loads, reverse=True):
        if load * num_fillable > total_load:
            total_load, num_fillable = total_load - load, num_fillable - 1
    return [max(total_load // num_fillable - load, 0) for load in loads]
