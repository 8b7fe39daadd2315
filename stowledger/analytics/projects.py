"""Storage by project.

Filesets are linked to projects through datasets. They are pre-aggregated by anchor (see `operators.reach`)
before being joined to the anchor's projects.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from stowledger.functions.columns import aliased_exprs
from stowledger.functions.fingerprints import multiset_fingerprint, row_digest
from stowledger.inventory.rollups import (
    get_dataset_projects,
    get_fileset_dataset_pairs,
    filter_existing_filesets,
    sized_filesets,
)
from stowledger.operators.joins import lookup
from stowledger.operators.reach import Reachability, compute_two_hop_reachability
from stowledger.sources.catalog import Catalog
from stowledger.sources.scratch import checkpoint

# Target salt bucket size: one task pairs about this many of a set's projects with the rest of the set.
PROJECTS_PER_LANE = 256


def project_storage(catalog: Catalog) -> DataFrame:
    """Compute reachable and apportioned bytes per project, splitting each fileset's bytes among its projects.

    Apportioned bytes are integers that sum to the overall total: the division remainder goes to the lowest
    project id, and filesets without a project are attributed to the null project.
    """
    filesets, anchors, extras = _build_project_reach(catalog)
    anchor_stats = anchors.groupBy("anchor").agg(
        *aliased_exprs(anchored="count(*)", lowest_anchored="min(project_id)")
    )
    extra_stats = extras.groupBy("fileset_id").agg(
        *aliased_exprs(extras="count(*)", lowest_extra="min(project_id)")
    )
    allocations = checkpoint(
        lookup(
            filesets.join(extra_stats, "fileset_id", "left"),
            anchor_stats,
            "anchor",
            "left",
        ).selectExpr(
            "fileset_id",
            "anchor",
            "1 AS filesets",
            "total_bytes AS reachable_bytes",
            "coalesce(anchored, 1) + coalesce(extras, 0) AS parts",
            "total_bytes DIV parts AS apportioned_bytes",
            "least(lowest_anchored, lowest_extra) AS lowest",
        )
    )
    measures = ["filesets", "reachable_bytes", "apportioned_bytes"]
    sum_exprs = aliased_exprs(**{measure: f"sum({measure})" for measure in measures})
    anchor_allocations = lookup(
        allocations.groupBy("anchor").agg(*sum_exprs), anchors, "anchor", "left"
    )
    return (
        anchor_allocations.selectExpr("project_id", *measures)
        .union(
            lookup(extras, allocations, "fileset_id").selectExpr(
                "project_id", *measures
            )
        )
        .union(
            allocations.selectExpr("lowest", "0", "0", "mod(reachable_bytes, parts)")
        )
        .groupBy("project_id")
        .agg(*sum_exprs)
        .join(catalog.projects, "project_id", "left")
        .selectExpr("project_id", "project_name", *measures)
    )


def project_overlap(catalog: Catalog) -> DataFrame:
    """Return project pairs that share filesets, with the shared fileset count, bytes and Jaccard similarity.

    Avoids a fileset-level self-join. Project pairs are generated once per distinct anchor and distinct set of
    extras, and each extra is joined once to each anchor it co-occurs with. Every such pair appears in the
    result. The join is salted on `lane`, so no single task has to pair all of a set's projects.
    """
    filesets, anchors, extras = _build_project_reach(catalog)
    agg_exprs = aliased_exprs(filesets="count(*)", total_bytes="sum(total_bytes)")
    extra_sets = (
        extras.withColumn("digest", row_digest("'project'", "project_id"))
        .groupBy("fileset_id")
        .agg(multiset_fingerprint("digest").alias("set"))
        .join(filesets, "fileset_id")
        .groupBy("set")
        .agg(*agg_exprs, *aliased_exprs(fileset_id="min(fileset_id)"))
    )
    columns = ["project_id", "filesets", "total_bytes"]
    set_members = checkpoint(
        lookup(anchors, filesets.groupBy("anchor").agg(*agg_exprs), "anchor")
        .selectExpr("anchor AS set", *columns)
        .union(lookup(extras, extra_sets, "fileset_id").select("set", *columns))
    )
    extras_by_anchor = (
        lookup(extras, filesets, "fileset_id")
        .groupBy(*aliased_exprs(set="anchor"), "project_id")
        .agg(*agg_exprs)
    )

    salt_counts = set_members.groupBy("set").agg(
        *aliased_exprs(lanes=f"ceil(count(*) / {PROJECTS_PER_LANE})")
    )
    projects_to_pair = set_members.withColumn("is_guest", lit(False)).union(
        extras_by_anchor.withColumn("is_guest", lit(True))
    )
    replicated_members = lookup(set_members, salt_counts, "set").selectExpr(
        "set", "project_id AS partner", "explode(sequence(0, lanes - 1)) AS lane"
    )
    # The join has a small input but high fan-out, so set the partition count explicitly, not by shuffle size.
    num_partitions = int(catalog.spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = (
        lookup(projects_to_pair, salt_counts, "set")
        .withColumn("lane", expr("pmod(xxhash64(project_id), lanes)"))
        .repartition(num_partitions, "set", "lane")
        .join(replicated_members, ["set", "lane"])
        .filter("is_guest OR project_id < partner")
        .groupBy(
            *aliased_exprs(
                project_a="least(project_id, partner)",
                project_b="greatest(project_id, partner)",
            )
        )
        .agg(
            *aliased_exprs(
                shared_filesets="sum(filesets)", shared_bytes="sum(total_bytes)"
            )
        )
    )
    fileset_counts = set_members.groupBy(*aliased_exprs(project_a="project_id")).agg(
        *aliased_exprs(filesets_a="sum(filesets)")
    )
    return lookup(
        lookup(pairs, fileset_counts, "project_a"),
        fileset_counts.toDF("project_b", "filesets_b"),
        "project_b",
    ).selectExpr(
        "project_a",
        "project_b",
        "shared_filesets",
        "shared_bytes",
        "shared_filesets / (filesets_a + filesets_b - shared_filesets) AS overlap",
    )


def _build_project_reach(catalog: Catalog) -> Reachability:
    """Compute fileset-to-project reachability. `items` contains every fileset with its bytes and nullable anchor."""
    fileset_datasets = filter_existing_filesets(
        get_fileset_dataset_pairs(catalog), catalog
    )
    reachability = compute_two_hop_reachability(
        fileset_datasets, checkpoint(get_dataset_projects(catalog))
    )
    filesets = (
        sized_filesets(catalog)
        .select("fileset_id", "total_bytes")
        .join(reachability.items, "fileset_id", "left")
    )
    return reachability._replace(items=checkpoint(filesets))
