"""Exact deduplication by deterministic block naming.

Each text is cut into blocks of a fixed number of characters. The distinct
blocks are sorted and numbered, so that each block has an integer name. Then
neighbouring names are paired, the distinct pairs are sorted and numbered in
turn, and so on, halving the sequence each time, until every document is left
with a single name. Two documents get the same name exactly when their texts
are equal, whatever their length.

Only the first numbering moves text, once, with repeated blocks merged before
the shuffle. A block finds its name through a 64-bit print of its content. If
two different blocks share a print, which the numbered blocks show, those
blocks are numbered and joined by their full content instead.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterline.llm.rows import ROW, numbered, staged, table
from quarterline.operators.joins import broadcast_checked

BLOCK_CHARS = 4096


def _blocks(text: Column, chars: int) -> Column:
    """``text`` as an array of blocks; an empty text is one empty block."""
    return F.when(text == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{chars}}}"), F.lit(0)))


def _name_sorted(df: DataFrame, *cols: str) -> DataFrame:
    """The distinct values of ``cols``, sorted within partitions, each with an integer ``name``."""
    return df.select(*cols).distinct().sortWithinPartitions(*cols).withColumn("name", F.monotonically_increasing_id())


def _named_blocks(docs: DataFrame, rows: DataFrame, chars: int, fingerprint: Callable[[Column], Column]) -> DataFrame:
    """(row, blocks, position, name) of every block of every document."""
    names = staged(
        _name_sorted(docs.select(F.explode(_blocks(F.col("text"), chars)).alias("block")), "block")
        .select(fingerprint(F.col("block")).alias("print"), "name"), "block-names")
    places = rows.select(ROW, F.size("prints").alias("blocks"), F.posexplode("prints").alias("position", "print"))
    shared = names.groupBy("print").count().filter("count > 1").select("print")
    if not shared.head(1):
        return places.join(names, "print").select(ROW, "blocks", "position", "name")

    shared = broadcast_checked(staged(shared, "shared-prints"))
    plain = places.join(shared, "print", "left_anti").join(names, "print").select(ROW, "blocks", "position", "name")
    full = (docs.select(ROW, _blocks(F.col("text"), chars).alias("all"))
            .select(ROW, F.size("all").alias("blocks"), F.posexplode("all").alias("position", "block"))
            .withColumn("print", fingerprint(F.col("block"))).join(shared, "print", "left_semi"))
    # Negative names can't meet those given above.
    by_text = _name_sorted(full, "block").withColumn("name", -F.col("name") - 1)
    return plain.unionByName(full.join(by_text, "block").select(ROW, "blocks", "position", "name"))


def document_names(docs: DataFrame, rows: DataFrame, chars: int, fingerprint: Callable[[Column], Column]) -> DataFrame:
    """(row, level, name): the identity of each document's text."""
    current = staged(_named_blocks(docs, rows, chars, fingerprint), "names")
    longest = current.agg(F.max("blocks")).head()[0] or 1
    done, level = [], 0
    while True:
        done.append(current.filter("blocks = 1").select(ROW, F.lit(level).alias("level"), "name"))
        if longest == 1:
            return reduce(DataFrame.unionByName, done)
        odd = F.col("position") % 2 == 1
        pairs = (current.filter("blocks > 1")
                 .groupBy(ROW, F.ceil(F.col("blocks") / 2).alias("blocks"), F.floor(F.col("position") / 2).alias("position"))
                 .agg(F.max(F.when(~odd, F.col("name"))).alias("left"),
                      F.max(F.when(odd, F.col("name"))).alias("right"), F.count("*").alias("parts")))
        # A last name without a neighbour is marked by parts = 1; its right side is filled so that it can be joined.
        pairs = pairs.withColumn("right", F.coalesce("right", F.lit(0)))
        keys = ["left", "right", "parts"]
        current = staged(pairs.join(_name_sorted(pairs, *keys), keys).select(ROW, "blocks", "position", "name"), "names")
        longest, level = -(-longest // 2), level + 1


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", chars: int = BLOCK_CHARS,
                 fingerprint: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per document with its group of equal texts; the largest id of a group stays.

    Returns ``id_col``, ``keep_id`` (id of the row that stays), ``group_size``,
    ``kept``, ``text_sha256`` and ``ROW``, the row's number in ``numbered(docs)``.
    A NULL text counts as empty, and empty texts are equal to each other. A NULL
    id is smaller than any other. Of rows that repeat the largest id, the first
    in the table stays. An empty table gives an empty result. Other columns of
    ``docs`` are not read.
    """
    source = numbered(docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")))
    rows = staged(source.select(
        ROW, "id", F.sha2(F.col("text"), 256).alias("text_sha256"),
        F.transform(_blocks(F.col("text"), chars), lambda block: fingerprint(block)).alias("prints")), "documents")
    members = document_names(source, rows, chars, fingerprint).join(rows.drop("prints"), ROW)
    keepers = members.groupBy("level", "name").agg(
        F.max(F.struct("id", (-F.col(ROW)).alias("row"))).alias("keep"), F.count("*").alias("group_size"))
    return members.join(keepers, ["level", "name"]).select(
        F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), "group_size",
        (F.col(ROW) == -F.col("keep.row")).alias("kept"), "text_sha256", ROW)


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of equal texts in table ``documents``, one row per document."""
    return exact_groups(table(spark, folder, "documents"))
