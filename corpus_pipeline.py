"""From raw documents to packed training sequences, in four stages.

Each stage takes the documents that the one before it kept. The first three
return documents, the last one the places of their tokens in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterline.llm.exact_dedup import exact_groups
from quarterline.llm.near_dedup import near_duplicate_groups
from quarterline.llm.packing import pack_documents
from quarterline.llm.rows import ROW, numbered, staged, table
from quarterline.llm.toxicity import THRESHOLD, labelled_documents, score_toxicity, train_toxicity
from quarterline.operators.joins import broadcast_checked

# Percent of all their shingles that two documents must share for one of them to go.
NEAR = 80


def _without(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """``docs`` without the rows whose decision is not ``kept``; decisions know rows by their number."""
    dropped = staged(decisions.filter("not kept").select(ROW), "dropped-rows")
    return numbered(docs).join(broadcast_checked(dropped), ROW, "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold, by a classifier learnt from table ``labels``.

    Each row is judged by its own text, so repeated rows share their fate. NULL and
    empty texts are scored like texts without any known feature. An empty table stays empty.
    """
    model = train_toxicity(labelled_documents(docs, table(spark, sf_dir, "labels")))
    scored = score_toxicity(numbered(docs.select("text")), model, keep=[ROW])
    return _without(docs, scored.select(ROW, (F.col("score") < THRESHOLD).alias("kept")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, that with the largest id; of repeated ids, the first row.

    NULL and empty texts are equal to each other, so one of them stays. An empty table stays empty.
    """
    return _without(docs, exact_groups(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates. Texts without words are no duplicates and stay."""
    return _without(docs, near_duplicate_groups(docs, similarity=NEAR))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The places of all documents' tokens in sequences of fixed length.

    A NULL or empty text is its end token alone, repeated rows are packed each, and
    an empty table has no places. Texts are encoded in small portions: the workers
    share their executor's memory with what the earlier stages left in it.
    """
    return pack_documents(docs, text_bytes=3 << 20)


STAGES = [("toxicity", drop_toxic), ("exact_dedup", drop_exact_copies), ("near_dedup", drop_near_copies), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to table ``documents``; each result is written and read back for the next stage."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
