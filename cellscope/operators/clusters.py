"""Connected groups of grid squares.

Squares are nodes; two squares are adjacent when they differ by one in
exactly one index. Components are found by iterated minimum-label
propagation with pointer jumping (hook and shortcut): each round every
square takes the smallest label among itself and its neighbours, then
jumps to the label of that label. Labels only decrease and stay inside
the component, so the loop ends when a round changes nothing; jumping
makes long thin components converge in far fewer rounds than their
length. Every round is a pair of equi-joins and an aggregation on the
square table, and the labels are checkpointed each round so the lineage
stays short and a lost executor only repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.operators.grid import Grid, square_indexes
from cellscope.session import shared_dir


def adjacency(squares: DataFrame, grid: Grid) -> DataFrame:
    """Directed edges ``(src, dst)`` between edge-adjacent squares of the
    set: each square looks up its four possible neighbours by id."""
    x, y = square_indexes(grid)
    nodes = squares.select("id").distinct().withColumn("_x", x).withColumn("_y", y)
    steps = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                      for dx, dy in ((1, 0), (-1, 0), (0, 1), (0, -1))])
    probes = nodes.select("id", "_x", "_y", F.inline(steps)) \
        .select(F.col("id").alias("src"), (F.col("_x") + F.col("dx")).alias("_nx"),
                (F.col("_y") + F.col("dy")).alias("_ny"))
    probes = probes.where((F.col("_nx") >= 0) & (F.col("_nx") < grid.nx)
                          & (F.col("_ny") >= 0) & (F.col("_ny") < grid.ny))
    probes = probes.withColumn("dst", (F.lit(grid.nx) * F.col("_ny") + F.col("_nx") + 1).cast("int"))
    return probes.join(nodes.select(F.col("id").alias("dst")), "dst").select("src", "dst")


def component_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, label)``: the smallest id of each node's component."""
    shared_dir(nodes.sparkSession)
    labels = nodes.select("id", F.col("id").alias("label")).checkpoint()
    while True:
        via_edges = edges.join(labels.withColumnRenamed("id", "dst"), "dst") \
            .groupBy(F.col("src").alias("id")).agg(F.min("label").alias("_nbr"))
        hooked = labels.join(via_edges, "id", "left").select(
            "id", F.least("label", F.coalesce("_nbr", "label")).alias("label"))
        parent = hooked.select(F.col("id").alias("label"), F.col("label").alias("_grand"))
        jumped = hooked.join(parent, "label", "left").select(
            "id", F.least("label", F.coalesce("_grand", "label")).alias("label")).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "id") \
            .where(F.col("label") != F.col("_old")).limit(1).count()
        labels = jumped
        if not changed:
            return labels


def connected_squares(squares: DataFrame, grid: Grid) -> DataFrame:
    """Each square with ``cluster_id`` (smallest id in its edge-connected
    group) and ``cluster_size``."""
    nodes = squares.select("id").distinct()
    labels = component_labels(nodes, adjacency(nodes, grid))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "id", F.col("label").cast("int").alias("cluster_id"), F.col("cluster_size").cast("long"))
