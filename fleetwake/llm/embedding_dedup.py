"""Detect near-duplicate embeddings by collision counting over one-dimensional random projections.

In a random projection, a near-duplicate almost always falls within a small window around a vector,
while an unrelated vector rarely does. Projections are sorted, window collisions are counted per
pair, and cosine similarity is computed only for pairs that reach a calibrated threshold (Huang et
al., 2015).

A window covers a fixed fraction of a label's vectors, so counting is distributed over bounded
tiles. Each label is partitioned into cells by the signs of additional projections, using as many
grids as the target recall requires, and cells skewed by near-duplicates are split into blocks.
Tiles return counts and spanning edges rather than all pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    sequence,
    size,
    xxhash64,
)

from fleetwake.functions.columns import is_finite, or_zero
from fleetwake.llm.components import label_components
from fleetwake.llm.frames import aggregate_for_skew_join
from fleetwake.llm.kernels import projections
from fleetwake.llm.kernels.projections import CollisionRule
from fleetwake.operators.joins import broadcast_if_small
from fleetwake.session import parallelism
from fleetwake.sources.workspace import save

# Target number of vectors per cell, and the approximate maximum per block.
BLOCK_ROWS = 2048

_GROUP_KEYS = ["label", "n_dimensions"]
_CELL_KEYS = [*_GROUP_KEYS, "grid", "cell"]
_TILE_KEYS = [*_CELL_KEYS, "query_block", "stored_block"]


def cluster_embeddings(
    embeddings: DataFrame,
    rule: CollisionRule = CollisionRule(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster rows of ``(vec_id, embedding, label)`` into near-duplicate components.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row. Vectors with the
    same label and dimension are linked if their double-precision cosine similarity meets the rule's
    threshold. Exact duplicates are always linked. A row is never linked if its label is null or its
    vector is null, empty, all zeros or contains a null or non-finite value. ``component_id`` is the
    smallest id in the component, and ``kept`` marks the rows with that id. Duplicate rows are each
    returned and linked to each other, and other columns are ignored.
    """
    vector = col("embedding")
    is_valid = (
        isnotnull("label")
        & forall(vector, lambda x: is_finite(x))
        & exists(vector, lambda x: x != 0)
    ).eqNullSafe(True)
    valid = embeddings.filter(is_valid).select(
        "vec_id", "label", vector.alias("vector")
    )
    distinct = valid.groupBy("label", "vector").agg(
        F.min("vec_id").alias("first_id"), count("*").alias("n_copies")
    )
    nodes = save(distinct.withColumn("node", monotonically_increasing_id())).rows

    tiles = _assign_tiles(nodes, rule, block_rows).repartition(
        parallelism(nodes.sparkSession), *_TILE_KEYS
    )
    tile_edges = tiles.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: projections.find_tile_edges(tile, rule),
        "node long, peer long, n_links long",
    )
    tile_edges = save(tile_edges).rows
    edges = tile_edges.select(col("node").alias("a"), col("peer").alias("b"))
    components = label_components(nodes.select("node", "first_id"), edges, "first_id")
    degrees = tile_edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    node_results = nodes.join(components.drop("first_id"), "node").join(
        degrees, "node", "left"
    )

    clustered = valid.join(node_results, ["label", "vector"]).select(
        "vec_id",
        (or_zero("n_links") + col("n_copies") - 1).alias("n_links"),
        col("component").alias("component_id"),
    )
    invalid = embeddings.filter(~is_valid).select(
        "vec_id",
        lit(0).cast("long").alias("n_links"),
        col("vec_id").alias("component_id"),
    )
    is_representative = col("vec_id").eqNullSafe(col("component_id"))
    return clustered.unionByName(invalid).withColumn("kept", is_representative)


def _assign_tiles(nodes: DataFrame, rule: CollisionRule, block_rows: int) -> DataFrame:
    """Replicate each node once per tile that it belongs to."""

    def with_block_count(df: DataFrame, keys: list[str]) -> DataFrame:
        n_blocks = ceil(count("*") / block_rows)
        return df.join(
            broadcast_if_small(aggregate_for_skew_join(df, keys, n_blocks=n_blocks)),
            keys,
        )

    with_counts = with_block_count(
        nodes.withColumn("n_dimensions", size("vector")), _GROUP_KEYS
    )
    cells_udf = arrow_udf(
        lambda vectors, n_bits: projections.cells(vectors, n_bits, rule), "array<long>"
    )
    with_cells = with_counts.withColumn(
        "cells", cells_udf("vector", ceil(log2("n_blocks")))
    )
    with_cells = with_cells.drop("n_blocks", "first_id")
    with_cells = with_cells.select("*", posexplode_outer("cells").alias("grid", "cell"))
    return (
        with_block_count(with_cells, _CELL_KEYS)
        .withColumn("block", pmod(xxhash64("node"), "n_blocks"))
        .withColumn("other", explode(sequence(lit(0), col("n_blocks") - 1)))
        .withColumn("query_block", least("block", "other"))
        .withColumn("stored_block", greatest("block", "other"))
        .drop("n_blocks", "other")
    )
