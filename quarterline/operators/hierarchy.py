"""Ownership trees of any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterline.sources.sinks import run_dir, stage


def _staged(df: DataFrame) -> DataFrame:
    return stage(df, run_dir(df.sparkSession, "hierarchy"))


def _circle_tops(links: DataFrame, members: int) -> DataFrame:
    """(id, top) of nodes whose way up runs into a circle: the smallest id of that circle.

    Each round doubles the stretch of the way that a node knows: where it ends and
    the smallest id on it. Once the stretch is as long as there are nodes, it ends
    on the circle, and that end's own stretch goes all the way round.
    """
    ways = links.select("id", F.col("up"), F.col("id").alias("least"))
    length = 1
    while length < members:
        beyond = ways.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("least").alias("_least"))
        ways = _staged(ways.join(beyond, "up").select("id", F.col("_up").alias("up"), F.least("least", "_least").alias("least")))
        length *= 2
    ends = ways.select(F.col("id").alias("up"), F.col("least").alias("top"))
    return ways.select("id", "up").join(ends, "up").select("id", "top")


def topmost(owners: DataFrame, id_col: str = "id", parent_col: str = "parent_id") -> DataFrame:
    """(id, top): the end of the way up from every node of ``owners``, one row per id.

    The way ends at a node without a parent (NULL or empty) or without a row. One
    that runs into a circle ends at the circle's smallest id. Rows with a NULL id are
    left out; of repeated ids, the greatest parent counts.

    Each round doubles the steps that a node has taken, so the number of rounds grows
    with the logarithm of the depth. Nodes that have arrived don't take part in later
    rounds, so those below one very large owner aren't joined with it again and again.
    """
    parent = F.when(F.col(parent_col) != "", F.col(parent_col))
    links = _staged(owners.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(parent).alias("parent"))
                    .select("id", F.coalesce("parent", "id").alias("up")))
    ways = links.withColumn("arrived", F.col("id") == F.col("up"))
    open_before = None
    while True:
        still_open = ways.filter("NOT arrived")
        n = still_open.count()
        if n in (0, open_before):
            break
        open_before = n
        beyond = ways.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("arrived").alias("_arrived"))
        moved = still_open.select("id", "up").join(beyond, "up", "left").select(
            "id", F.coalesce("_up", "up").alias("up"), F.coalesce("_arrived", F.lit(True)).alias("arrived"))
        ways = _staged(ways.filter("arrived").unionByName(moved))
    tops = ways.filter("arrived").select("id", F.col("up").alias("top"))
    if not n:
        return tops
    # No node arrived in the last round, so there are only ways into circles left.
    in_circles = _staged(links.join(still_open.select("id"), "id", "left_semi"))
    return tops.unionByName(_circle_tops(in_circles, n))
