"""Distributed connected components over an edge list, without collecting any component."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from fleetwake.llm.frames import aggregate_for_skew_join
from fleetwake.sources.workspace import save


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to its ``root``, the smallest reachable node.

    Roots themselves are omitted. In each iteration, every node takes its smallest neighbour as its
    parent and all edges are redirected to the parents (Liu and Tarjan, 2019). Path lengths halve,
    so the iteration count is logarithmic in component size, and the edge count never grows.
    """
    current = save(
        _canonicalize_edges(edges.withColumn("moved", lit(True))), moved=count("*")
    )
    while current.metrics["moved"]:
        previous = current
        current = save(_contract_edges(current.rows), moved=count_if("moved"))
        previous.discard()
    return current.rows.select(col("high").alias("node"), col("low").alias("root"))


def label_components(nodes: DataFrame, edges: DataFrame, label_col: str) -> DataFrame:
    """Add ``component``, the smallest reachable ``label_col`` value, to each distinct ``node``."""
    with_roots = nodes.join(find_component_roots(edges), "node", "left")
    with_roots = save(with_roots.withColumn("root", coalesce("root", "node"))).rows
    return with_roots.join(
        aggregate_for_skew_join(with_roots, ["root"], component=F.min(label_col)),
        "root",
    ).drop("root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(col("a") != col("b"))
        .groupBy(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
        .agg(F.max("moved").alias("moved"))
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    parents = aggregate_for_skew_join(edges, ["high"], above_high=F.min("low"))
    joined = edges.join(parents, "high", "left").join(
        parents.toDF("low", "above_low"), "low", "left"
    )
    is_parent_edge = col("low") == col("above_high")
    return _canonicalize_edges(
        joined.select(
            when(is_parent_edge, col("high")).otherwise(col("above_high")).alias("a"),
            coalesce("above_low", "low").alias("b"),
            (~is_parent_edge | isnotnull("above_low")).alias("moved"),
        )
    )
