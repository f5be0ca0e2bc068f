"""Mixing sources to target weights.

Sources are the leaves of a tree, such as domain, language and source.  A token budget
flows down the tree by weight.  A node that has too few tokens passes its share to its
siblings, and only what all of them together cannot hold reaches the next level.  A leaf
then takes whole epochs and a prefix of one more, each epoch in its own seeded order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlabels.llm.columns import document_key
from gridlabels.operators.common import broadcast_dimension
from gridlabels.session import checkpointed

# Parts of a leaf's order that are summed first, so that no task sorts a whole leaf.
_PARTS = 4096

Path = tuple[str, ...]


def share_budget(leaves: DataFrame, levels: list[str], weights: dict[Path, float], kept_share: float, epochs: int = 1) -> DataFrame:
    """Leaves with ``given``: the tokens that each gives, at most ``epochs`` times the ``tokens`` it holds.

    The budget is ``kept_share`` of all tokens.  ``weights`` names nodes by their path from the
    top; nodes without a weight have 1.  Each level is shared out by one set of grouped tables.
    """
    leaves = leaves.withColumn("top", F.lit(0))
    shared = leaves.groupBy("top").agg((F.sum("tokens") * kept_share).alias("given"))
    for depth in range(1, len(levels) + 1):
        parent, node = ["top", *levels[:depth - 1]], ["top", *levels[:depth]]
        nodes = leaves.groupBy(*node).agg((F.sum("tokens") * epochs).alias("room")).join(shared.withColumnRenamed("given", "amount"), parent)
        named = [(0, *path, float(weight)) for path, weight in weights.items() if len(path) == depth]
        if named:
            schema = ", ".join(["top int", *(f"{c} string" for c in levels[:depth]), "weight double"])
            nodes = nodes.join(leaves.sparkSession.createDataFrame(named, schema), node, "left").fillna(1.0, ["weight"])
        else:
            nodes = nodes.withColumn("weight", F.lit(1.0))
        shared = checkpointed(_fill(nodes, parent).select(*node, "given"))
    return leaves.join(shared, ["top", *levels]).drop("top")


def _fill(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Share the ``amount`` of each parent by weight, passing on what a node has no room for.

    Like water in vessels as wide as their weights: all stand at one level, or are full below it.
    If the vessels that are full first were all full, the others would stand at some level; the
    highest such level is the true one.  Vessels that are full at the same level count as one, so
    the rows of a parent are its different sizes, however many nodes it has.
    """
    nodes = nodes.withColumn("full_at", F.when((F.col("weight") > 0) & (F.col("room") > 0), F.col("room") / F.col("weight")))
    sizes = nodes.where("full_at IS NOT NULL").groupBy(*parent, "full_at").agg(
        F.first("amount").alias("amount"), F.sum("room").alias("room"), F.sum("weight").alias("weight"))
    order = Window.partitionBy(*parent).orderBy("full_at")
    full = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wide = F.sum("weight").over(Window.partitionBy(*parent).orderBy(F.desc("full_at")).rowsBetween(Window.unboundedPreceding, 0))
    level = sizes.withColumn("level", (F.col("amount") - full) / wide).groupBy(*parent).agg(F.max("level").alias("level"))
    given = F.when(F.col("level") >= F.col("full_at"), F.col("room")).otherwise(F.col("weight") * F.col("level"))
    return nodes.join(level, parent, "left").withColumn("given", F.when(F.col("full_at").isNull(), 0.0).otherwise(given))


def mix_sources(docs: DataFrame, levels: list[str], weights: dict[Path, float], kept_share: float, epochs: int = 1,
                seed: int = 0, id_col: str = "doc_id", text_col: str = "text", tokens_col: str | None = None) -> DataFrame:
    """How often each document enters the mixture.

    The budget is ``kept_share`` of all tokens.  ``tokens_col`` holds the tokens of each document;
    without it, words between white space are counted, which are longer in some languages.
    Returns one row per input row: the id, the ``levels``, ``n_tokens`` and ``copies`` (0 to
    ``epochs``).  A prefix ends between the two documents where it is nearest to its budget.

    Missing levels count as an empty name.  Null and empty texts hold no tokens; they come with
    the part of the order they fall in.  Equal rows are ordered next to each other.
    """
    counted = F.col(tokens_col) if tokens_col else F.regexp_count(F.col(text_col).cast("string"), F.lit(r"[^\x20\x09-\x0D]+"))
    key = F.xxhash64(F.lit(seed), document_key(id_col, text_col))
    # stored, as counting is most of the work
    rows = checkpointed(docs.select(F.col(id_col).alias("id"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"level{i}") for i, c in enumerate(levels)],
                                    F.coalesce(counted, F.lit(0)).cast("long").alias("n_tokens"), key.alias("draw")))
    leaf = [f"level{i}" for i in range(len(levels))]
    leaves = checkpointed(rows.groupBy(*leaf).agg(F.sum("n_tokens").alias("tokens")))
    whole = F.floor(F.col("given") / F.greatest("tokens", F.lit(1)))
    plan = share_budget(leaves, leaf, weights, kept_share, epochs).select(*leaf, whole.cast("int").alias("whole"), (F.col("given") - whole * F.col("tokens")).alias("rest"))
    # each epoch of a leaf has its own order; only the one that is cut short, after the whole ones, needs it
    rows = rows.join(broadcast_dimension(checkpointed(plan)), leaf).withColumn("draw", F.xxhash64("draw", "whole")).withColumn("part", _part(F.col("draw")))
    sums = rows.groupBy(*leaf, "part").agg(F.sum("n_tokens").alias("tokens"))
    before = F.coalesce(F.sum("tokens").over(Window.partitionBy(*leaf).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # one narrow row per leaf and part
    starts = sums.select(*leaf, "part", before.alias("before"))
    running = F.sum("n_tokens").over(Window.partitionBy(*leaf, "part").orderBy("draw", "id").rowsBetween(Window.unboundedPreceding, 0))
    taken = F.col("whole") + F.when(F.col("before") + F.col("running") - F.col("n_tokens") / 2 <= F.col("rest"), 1).otherwise(0)
    return (rows.withColumn("running", running).join(starts, [*leaf, "part"])
            .select(F.col("id").alias(id_col), *[F.col(f"level{i}").alias(c) for i, c in enumerate(levels)], "n_tokens",
                    F.least(taken, F.lit(epochs)).cast("int").alias("copies")))


def _part(draw):
    return F.pmod(F.shiftright(draw, 20), F.lit(_PARTS))
