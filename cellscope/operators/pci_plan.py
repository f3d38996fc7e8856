"""Planning physical cell ids (PCIs) that neighbours can be told apart by.

Cells on the same carrier at most ``max_distance`` apart are close, and no
two close cells may share a PCI. Cells are decided in ascending order of
their id: first every cell keeps its PCI unless an earlier close cell keeps
the same one; then each remaining cell, in that order, takes the smallest
number that no close cell has.

The order is a chain on paper, yet a cell only waits for earlier cells
close to it, so each round decides all cells that wait for nobody and the
number of rounds is the length of the longest chain of waiting, not the
number of cells. Cells of one square stand in the same place of that order
towards everybody else. They are therefore handled by square: rounds join
squares with the squares around them (a number that ``max_distance`` bounds),
never cell with cell, however many cells a square has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellscope.operators.sites import close_pairs
from cellscope.session import shared_dir

#: PCIs run from 0 to 503.
PCI_COUNT = 504

SQUARE = ["earfcn", "xIndex", "yIndex"]


def keeping_cells(cells: DataFrame, max_distance: int) -> DataFrame:
    """The cells that keep their PCI.

    Of several cells with one PCI in one square only the first can keep it:
    whatever keeps the first from it also stands before the others.
    """
    first = cells.groupBy(*SQUARE, "pci").agg(F.min("ecgi").alias("ecgi"))
    waits = close_pairs(first, first, ["earfcn", "pci"], max_distance).where(F.col("a_ecgi") < F.col("b_ecgi")) \
        .select(F.col("a_ecgi").alias("earlier"), F.col("b_ecgi").alias("later")).checkpoint()
    lost = waits.select(F.col("later").alias("ecgi")).limit(0)
    while not waits.isEmpty():
        waiting = waits.select(F.col("later").alias("ecgi")).distinct()
        # Whoever waits for nobody keeps its PCI, so those waiting for it lose theirs.
        losing = waits.join(waiting, waits["earlier"] == waiting["ecgi"], "left_anti") \
            .select(F.col("later").alias("ecgi")).distinct().checkpoint()
        lost = lost.unionByName(losing)
        waits = waits.join(losing, waits["later"] == losing["ecgi"], "left_anti") \
            .join(losing, waits["earlier"] == losing["ecgi"], "left_anti").checkpoint()
    return first.join(lost, "ecgi", "left_anti")


def _around(squares: DataFrame, numbered: DataFrame, max_distance: int) -> DataFrame:
    """Per square, the PCIs that ``numbered`` cells close to it have."""
    return close_pairs(squares, numbered.select(*SQUARE, "pci").distinct(), ["earfcn"], max_distance) \
        .groupBy(*[F.col(f"a_{c}").alias(c) for c in SQUARE]).agg(F.collect_set("b_pci").alias("taken"))


def replan_pcis(cells: DataFrame, max_distance: int = 400) -> DataFrame:
    """``ecgi, earfcn, old_pci, new_pci`` of each cell; ``new_pci`` is null if
    close cells use up all numbers.

    ``cells`` has one row per ``ecgi`` with ``earfcn``, ``pci``, ``xIndex`` and
    ``yIndex``. No two close cells share a new PCI, and planning again from
    the new PCIs changes nothing.
    """
    shared_dir(cells.sparkSession)
    cells = cells.select("ecgi", "pci", *SQUARE).checkpoint()
    planned = keeping_cells(cells, max_distance).select("ecgi", *SQUARE, "pci").checkpoint()
    left = cells.join(planned, "ecgi", "left_anti").select("ecgi", *SQUARE).checkpoint()
    squares = left.select(*SQUARE).distinct()
    near = close_pairs(squares, squares, ["earfcn"], max_distance).select(
        *[F.col(f"a_{c}").alias(c) for c in SQUARE],
        *[F.col(f"b_{c}").alias(f"near_{c}") for c in SQUARE[1:]], F.col("distance")).checkpoint()
    numbers = F.sequence(F.lit(0), F.lit(PCI_COUNT - 1))
    free = squares.join(_around(squares, planned, max_distance), SQUARE, "left").select(
        *SQUARE, F.array_except(numbers, F.coalesce("taken", F.array().cast("array<int>"))).alias("free")).checkpoint()
    while not left.isEmpty():
        # A square's cells are decided up to the first undecided cell of another close square.
        heads = left.groupBy(F.col("earfcn"), F.col("xIndex").alias("near_xIndex"), F.col("yIndex").alias("near_yIndex")) \
            .agg(F.min("ecgi").alias("head"))
        limits = near.where(F.col("distance") > 0).join(heads, ["earfcn", "near_xIndex", "near_yIndex"]) \
            .groupBy(*SQUARE).agg(F.min("head").alias("limit"))
        marked = left.join(limits, SQUARE, "left").withColumn(
            "ready", F.coalesce(F.col("ecgi") < F.col("limit"), F.lit(True))).checkpoint()
        place = F.row_number().over(Window.partitionBy(*SQUARE).orderBy("ecgi"))
        given = marked.where("ready").withColumn("place", place).where(F.col("place") <= PCI_COUNT) \
            .join(free, SQUARE).select("ecgi", *SQUARE, F.get("free", F.col("place") - 1).alias("pci")) \
            .where(F.col("pci").isNotNull()).checkpoint()
        planned = planned.unionByName(given)
        left = marked.where(~F.col("ready")).select("ecgi", *SQUARE)
        used = near.join(given.select("earfcn", F.col("xIndex").alias("near_xIndex"),
                                      F.col("yIndex").alias("near_yIndex"), "pci"),
                         ["earfcn", "near_xIndex", "near_yIndex"]) \
            .groupBy(*SQUARE).agg(F.collect_set("pci").alias("used"))
        free = free.join(used, SQUARE, "left").select(
            *SQUARE, F.when(F.col("used").isNull(), F.col("free"))
            .otherwise(F.array_except("free", "used")).alias("free")).checkpoint()
    return cells.join(planned.select("ecgi", F.col("pci").alias("new_pci")), "ecgi", "left").select(
        "ecgi", "earfcn", F.col("pci").alias("old_pci"), "new_pci")
