"""Mixing sources to target weights, as a budget that flows down a tree.

The tree has one level per attribute, such as domain, language and source.  A
node's budget is shared among its children by weight.  A child that cannot use
its share, because its documents may repeat only so often, leaves the rest to
its siblings; only what no sibling can use goes back to the level above.  Each
leaf then takes whole epochs of its documents and a prefix of one more epoch in
a seeded random order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.text import whole
from ledgerline.workspace import cut_lineage

# Places are positive 63-bit numbers.  Their top 12 bits name one of 4096 ranges;
# the last 20 set rows with the same id apart.
RANGE_SHIFT = 51
ROW_BITS = 20


def mixed_documents(
    docs: DataFrame,
    levels: Mapping[str, Column],
    tokens: Column,
    weights: Mapping[tuple[str, ...], float],
    *,
    budget_tokens: int | None = None,
    max_epochs: int = 4,
    alpha: float = 0.7,
    seed: int = 1,
    id_col: str = "doc_id",
) -> DataFrame:
    """Every document with its path in the tree and the number of copies to train on.

    ``weights`` names nodes by their path from the top, with their share of the
    parent's budget.  Children without a weight share what is left in
    proportion to their tokens to the power ``alpha``.  Without a budget the
    mixture is as large as the input.

    Returns ``doc`` (the whole input row), ``path`` (one text per level, a null
    as empty), ``n_tokens`` and ``copies`` (0: left out).  The order of an epoch depends on ``seed`` and the
    id; rows with equal or missing ids are told apart by where they stand in
    ``docs``, which should be a stored table, as it is read twice.  A budget is never
    exceeded by a leaf; it may fall short by less than one document.  No documents give no rows.
    """
    path = F.array(*(whole(level) for level in levels.values()))
    keyed = docs.select(
        F.struct("*").alias("doc"),
        path.alias("path"),
        F.greatest(F.coalesce(tokens.cast("long"), F.lit(0)), F.lit(0)).alias("n_tokens"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("key"),
        F.monotonically_increasing_id().alias("row_no"),
    )
    slim = cut_lineage(keyed.select("path", "n_tokens", "key", "row_no"))
    leaves = slim.groupBy("path").agg(F.sum("n_tokens").alias("tokens"))
    budgets = leaf_budgets(leaves, len(levels), weights, budget_tokens, max_epochs, alpha)
    cuts = cut_lineage(_epoch_cuts(slim, budgets))
    copies = F.col("epochs") + F.when(_place() <= F.col("last_place"), 1).otherwise(0)
    return keyed.join(cuts, "path").select("doc", "path", "n_tokens", copies.cast("int").alias("copies"))


def leaf_budgets(
    leaves: DataFrame,
    depth: int,
    weights: Mapping[tuple[str, ...], float],
    budget_tokens: int | None,
    max_epochs: int,
    alpha: float,
) -> DataFrame:
    """Tokens granted to each leaf; one row per leaf goes in and comes out."""
    spark = leaves.sparkSession
    stated = spark.createDataFrame([(list(k), float(v)) for k, v in weights.items()], "node array<string>, stated double")
    nodes = leaves.select(
        F.col("path").alias("node"), "tokens", (F.col("tokens") * F.lit(float(max_epochs))).alias("capacity")
    )
    tree = []
    for level in range(depth, 0, -1):
        parent = F.slice("node", 1, level - 1).alias("parent")
        nodes = cut_lineage(_weighted(nodes.join(F.broadcast(stated), "node", "left").select("*", parent), alpha))
        tree.append(nodes)
        # A child without weight gets nothing, so its documents are no capacity of the parent's.
        usable = F.sum(F.when(F.col("weight") > 0, F.col("capacity")).otherwise(0.0)).alias("capacity")
        nodes = nodes.groupBy(F.col("parent").alias("node")).agg(F.sum("tokens").alias("tokens"), usable)
    total = F.col("tokens").cast("double") if budget_tokens is None else F.lit(float(budget_tokens))
    granted = nodes.select("node", total.alias("granted"))
    for nodes in reversed(tree):
        granted = _shared(nodes.join(granted.withColumnRenamed("node", "parent"), "parent"))
    return leaves.join(granted.withColumnRenamed("node", "path"), "path")


def _weighted(nodes: DataFrame, alpha: float) -> DataFrame:
    """Each node's share of its parent: as stated, else what is left by size."""
    siblings = Window.partitionBy("parent")
    size = F.when(F.col("stated").isNull(), F.pow(F.col("tokens").cast("double"), F.lit(alpha))).otherwise(0.0)
    left = F.greatest(1 - F.coalesce(F.sum("stated").over(siblings), F.lit(0.0)), F.lit(0.0))
    weight = F.coalesce("stated", left * F.try_divide(size, F.sum(size).over(siblings)), F.lit(0.0))
    return nodes.withColumn("weight", weight).drop("stated")


def _shared(nodes: DataFrame) -> DataFrame:
    """Share each parent's budget among its children, none above its capacity.

    Children are taken in the order in which a rising common level fills them.
    The level that remains for the others rises as long as children are full
    and falls afterwards, so its maximum is the one that uses up the budget.
    """
    siblings = Window.partitionBy("parent")
    filling = siblings.orderBy(F.try_divide("capacity", "weight").asc_nulls_last(), "node")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = F.try_divide(
        F.col("granted") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0)), F.sum("weight").over(onward)
    )
    nodes = nodes.withColumn("level", level)
    share = F.col("weight") * F.coalesce(F.max("level").over(siblings), F.lit(0.0))
    return nodes.select("node", F.greatest(F.least("capacity", share), F.lit(0.0)).alias("granted"))


def _place() -> Column:
    """A document's place in the random order of the epoch after the whole ones."""
    by_id = F.shiftrightunsigned(F.xxhash64("epochs", "key"), ROW_BITS + 1)
    return F.shiftleft(by_id, ROW_BITS) + F.pmod(F.xxhash64("epochs", "row_no"), F.lit(1 << ROW_BITS))


def _epoch_cuts(slim: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per leaf: whole epochs, and the last place that the next epoch's prefix takes.

    Tokens are summed by range of places first, so that only the range in which
    the budget ends is ever sorted, however large the leaf.
    """
    plan = cut_lineage(
        budgets.withColumn("epochs", F.coalesce(F.floor(F.try_divide("granted", "tokens")), F.lit(0))).select(
            "path", "epochs", (F.col("granted") - F.col("epochs") * F.col("tokens")).alias("rest")
        )
    )
    placed = slim.join(plan, "path").withColumn("place", _place())
    placed = placed.withColumn("range", F.shiftright("place", RANGE_SHIFT))
    ranges = placed.groupBy("path", "range").agg(F.sum("n_tokens").alias("in_range"))
    up_to = F.sum("in_range").over(Window.partitionBy("path").orderBy("range"))
    ends = (
        ranges.withColumn("up_to", up_to)
        .join(plan, "path")
        .where("up_to > rest")
        .groupBy("path")
        .agg(F.min_by(F.struct("range", (F.col("up_to") - F.col("in_range")).alias("before")), "range").alias("end"))
        .select("path", "end.*")
    )
    taken = F.col("before") + F.sum("n_tokens").over(Window.partitionBy("path").orderBy("place"))
    last = (
        placed.join(ends, ["path", "range"])
        .groupBy("path", "before", "rest", "place")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn("taken", taken)
        .where("taken <= rest")
        .groupBy("path")
        .agg(F.max("place").alias("last"))
    )
    # Where the first document of the range is too long already, the prefix ends before the range.
    before_range = F.shiftleft("range", RANGE_SHIFT) - 1
    return (
        plan.join(ends, "path", "left")
        .join(last, "path", "left")
        .select("path", "epochs", F.coalesce("last", before_range, F.lit(-1)).alias("last_place"))
    )
