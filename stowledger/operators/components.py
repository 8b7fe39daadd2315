"""Connected components of a graph of any size and diameter."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, collect_set

from stowledger.operators.joins import lookup
from stowledger.operators.kernels import label_pieces
from stowledger.sources.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node that has a neighbour, given non-null undirected edges (a, b).

    Each component is identified by one of its nodes; which one is unspecified.

    The graph is contracted iteratively until no edges remain. In each iteration, every task finds the local
    components of its own edges and labels each with its lowest-hash node. Labels that share a node form the
    edges of the next iteration. As in randomised contraction (Bögeholz, Brand and Todor, 2020), each iteration
    removes a constant fraction of the nodes in expectation regardless of topology, so long chains need only
    a logarithmic number of iterations. A high-degree node's edges are spread across tasks, and it collects
    only one label for each million-edge chunk that it appears in.
    """
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        labelled = (
            _label_local_components(edges, seed=len(mappings))
            .groupBy("node")
            .agg(collect_set("label").alias("labels"))
        )
        labelled = checkpoint(labelled.withColumn("target", array_min("labels")))
        mappings.append(labelled.select("node", "target"))
        edges = labelled.selectExpr("target AS a", "explode(labels) AS b").filter(
            "a <> b"
        )

    components = mappings.pop().toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = lookup(
            mapping, components.toDF("target", "component"), "target", "left"
        )
        components = resolved.selectExpr(
            "node", "coalesce(component, target) AS component"
        )
    return components


def with_component(rows: DataFrame, node_sql: str, labels: DataFrame) -> DataFrame:
    """Add each row's `component`, given a SQL expression for its node. An isolated node is its own component."""
    labelled = rows.selectExpr("*", f"{node_sql} AS node").join(
        labels.toDF("node", "label"), "node", "left"
    )
    return labelled.selectExpr("*", "coalesce(label, node) AS component").drop(
        "node", "label"
    )


def _label_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Return (node, label) for each local component that contains the node.

    A node and its lower-hash neighbours end up in the same local component. Edges are fully sorted within
    each partition, so a retried task finds the same components.
    """
    a_is_lower = f"xxhash64({seed}, a) < xxhash64({seed}, b)"
    return (
        edges.filter("a <> b")
        .selectExpr(
            f"IF({a_is_lower}, b, a) AS node", f"IF({a_is_lower}, a, b) AS lower"
        )
        .hint("rebalance", "node")
        .sortWithinPartitions("node", "lower")
        .selectExpr("node", "lower", f"xxhash64({seed}, lower) AS rank")
        .mapInArrow(label_pieces, edges.toDF("node", "label").schema.toNullable())
    )
