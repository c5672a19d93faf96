"""Numbering the rows of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterline.sources.sinks import run_dir, stage

# Rows that are equal in group and order are dealt over so many parts, each numbered on its own.
PARTS = 256


def join_facts(rows: DataFrame, facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with the columns of ``facts``, which has one row per combination of ``keys``; NULL keys meet.

    ``facts`` is written first. Spark can then split a key that very many rows have
    over several tasks, which it can't while the facts are still being grouped by it.
    """
    facts = stage(facts, run_dir(rows.sparkSession, "facts"))
    same = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(facts[k]) for k in keys])
    return rows.join(facts, same).drop(*[facts[k] for k in keys])


def number_in_groups(rows: DataFrame, group: str, order: str, number: str, size: str, parts: int = PARTS) -> DataFrame:
    """``rows`` with their ``number`` (1, 2, ...) by ``order`` within their ``group``, and the group's ``size``.

    Rows are counted per group, value of ``order`` and part. Sums over these counts
    tell where each part's numbers start, and the parts are numbered in parallel. So
    a group that holds a third of all rows is never sorted in one task. Rows of equal
    order are numbered in any order.
    """
    dealt = stage(rows.withColumn("_part", (F.rand(1) * parts).cast("int")), run_dir(rows.sparkSession, "dealt"))
    own = Window.partitionBy(group)
    before = own.orderBy(order, "_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy(group, order, "_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(group, order, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                           F.sum("_n").over(own).cast("int").alias(size))
    inside = F.row_number().over(Window.partitionBy(group, order, "_part").orderBy(F.lit(1)))
    placed = join_facts(dealt.withColumn("_inside", inside), starts, [group, order, "_part"])
    return placed.select(*rows.columns, (F.col("_inside") + F.col("_before")).cast("int").alias(number), size)
