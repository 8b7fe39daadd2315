"""Two-hop reachability (item -> container -> target) without materializing every (item, target) pair.

One container may hold a third of all items and link to a third of all targets, so a direct join would produce
their Cartesian product. Instead, each item has an *anchor*, the set of its high-fan-out containers, and
*extras*, the targets reachable only through its other containers. Items can then be aggregated per anchor,
and each anchor is expanded to its targets once.

A fan-out is high if it is at least the square root of the largest among the item's containers. Low-fan-out
containers are excluded from the anchor because they are often unique to an item and would prevent anchor sharing.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from stowledger.functions.columns import aliased_exprs
from stowledger.functions.fingerprints import multiset_fingerprint, row_digest
from stowledger.operators.joins import lookup
from stowledger.sources.scratch import checkpoint


class Reachability(NamedTuple):
    """Holds (item, anchor) for items with any target, (anchor, target) for anchors, and (item, target) for extras."""

    items: DataFrame
    anchors: DataFrame
    extras: DataFrame


def compute_two_hop_reachability(
    memberships: DataFrame, container_targets: DataFrame
) -> Reachability:
    """Compute reachability from distinct (item, container) and (container, target) pairs, preserving column names."""
    (item_col, container_col), (_, target_col) = (
        memberships.columns,
        container_targets.columns,
    )
    memberships = lookup(
        memberships,
        container_targets.groupBy(container_col).agg(*aliased_exprs(width="count(*)")),
        container_col,
    )
    max_fanout = memberships.groupBy(item_col).agg(*aliased_exprs(widest="max(width)"))
    memberships = checkpoint(
        lookup(memberships, max_fanout, item_col).selectExpr(
            item_col, container_col, "width * width >= widest AS wide"
        )
    )

    high_fanout = memberships.filter("wide").withColumn(
        "digest", row_digest(container_col)
    )
    items = checkpoint(
        high_fanout.groupBy(item_col).agg(
            multiset_fingerprint("digest").alias("anchor")
        )
    )
    representatives = items.groupBy("anchor").agg(
        *aliased_exprs(**{item_col: f"min({item_col})"})
    )
    anchors = checkpoint(
        lookup(
            lookup(high_fanout, representatives, item_col),
            container_targets,
            container_col,
        )
        .select("anchor", target_col)
        .distinct()
    )
    extras = (
        lookup(
            lookup(memberships.filter("NOT wide"), items, item_col),
            container_targets,
            container_col,
        )
        .select(item_col, "anchor", target_col)
        .distinct()
        .transform(lookup, anchors, ["anchor", target_col], "left_anti")
        .drop("anchor")
    )
    return Reachability(items, anchors, checkpoint(extras))
