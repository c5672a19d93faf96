"""Near-duplicate groups by MinHash bands and sequential Bayesian verification.

Texts with equal shingle sets form a class and are treated as one. Classes that
share a band of their signatures are candidates. Their signatures are compared
batch by batch; after each batch, a pair is dropped once the probability that it
is similar enough falls below a chosen bound. What is left is verified on the full
shingle sets.

Only groups are asked for, not pairs. So each bucket of candidates is first
compared with its most shared member, which joins most of a large group in one
step. Then only members that are still in different groups are compared with
each other, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterline.llm.components import components
from quarterline.llm.rows import ROW, numbered, staged, table
from quarterline.llm.shingles import SIGNATURE, band_values, bands_for, set_name, shingle_sets, signature
from quarterline.llm.words import slices
from quarterline.operators.joins import broadcast_checked

# Two texts are linked if 100 * shared shingles >= similarity * all their shingles; this is the usual similarity.
SIMILARITY = 85
# A pair is dropped once it is similar enough with less than this probability.
MISS = 1e-5
BATCH = 64
BLOCK = 256


@cache
def least_matches(similarity: int) -> list[int]:
    """After each batch, the matches of signature bytes that a pair needs in order to stay.

    With similarity s, two bytes are equal with probability s + (1 - s) / 256. The
    posterior of s starts out uniform and is summed on a grid.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    p, similar, needed = s + (1 - s) / 256, s >= similarity / 100, []
    for n in range(BATCH, SIGNATURE + 1, BATCH):
        for m in range(needed[-1] if needed else 0, n + 1):
            log = m * np.log(p) + (n - m) * np.log1p(-p)
            weight = np.exp(log - log.max())
            if weight[similar].sum() >= MISS * weight.sum():
                break
        needed.append(m)
    return needed


def likely_similar(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray, similarity: int) -> np.ndarray:
    """Which pairs (left[a[i]], right[b[i]]) of signatures withstand every batch."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for k, needed in enumerate(least_matches(similarity)):
        part = slice(k * BATCH, (k + 1) * BATCH)
        matches = matches + (left[a[alive], part] == right[b[alive], part]).sum(axis=1)
        stays = matches >= needed
        alive, matches = alive[stays], matches[stays]
    return alive


def _profile(similarity: int):
    """Batches of (row, id, text) to (row, id, shingles, set_name, bands, signature)."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"))
            full = np.array([signature(s) if len(s) else np.zeros(SIGNATURE, np.uint32) for s in sets], np.uint32).reshape(-1, SIGNATURE)
            yield pa.record_batch([
                batch.column(ROW), batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_name(s) for s in sets], pa.binary()),
                pa.array(list(band_values(full, *bands_for(similarity))), pa.list_(pa.int64())), pa.array([s.tobytes() for s in full.astype(np.uint8)], pa.binary())],
                names=[ROW, "id", "shingles", "set_name", "bands", "signature"])

    return profile


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, SIGNATURE)


def _keep_likely(similarity: int):
    """Batches of (a, b, left, right) to the pairs (a, b) whose signatures are likely similar."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = np.arange(batch.num_rows)
            alive = likely_similar(_signatures(batch.column("left")), _signatures(batch.column("right")), each, each, similarity)
            yield batch.select(["a", "b"]).take(pa.array(alive))

    return keep


def _compare_blocks(similarity: int):
    """Batches of two blocks of members each to the likely pairs of members that are in different groups.

    A pair that shares several bands is compared under the first of them only.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty((0, 2), np.int64)]
            for band, left, right in zip(batch.column("band").to_pylist(), batch.column("left"), batch.column("right")):
                left, right = left.values, right.values
                of = lambda block, name: block.field(name).to_numpy(zero_copy_only=False)
                size_a, size_b = of(left, "shingles")[:, None], of(right, "shingles")[None, :]
                open_pairs = of(left, "component")[:, None] != of(right, "component")[None, :]
                open_pairs &= 100 * np.minimum(size_a, size_b) >= similarity * np.maximum(size_a, size_b)
                a, b = np.nonzero(open_pairs)
                bands = [block.field("bands").flatten().to_numpy(zero_copy_only=False).reshape(len(block), -1) for block in (left, right)]
                first = (bands[0][a, :band] != bands[1][b, :band]).all(axis=1)
                a, b = a[first], b[first]
                if len(a):
                    alive = likely_similar(_signatures(left.field("signature")), _signatures(right.field("signature")), a, b, similarity)
                    pairs = np.stack([of(left, "class")[a[alive]], of(right, "class")[b[alive]]], axis=1)
                    found.append(np.unique(np.sort(pairs, axis=1), axis=0))
            pairs = np.concatenate(found)
            yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return compare


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        yield pa.record_batch([batch.column(ROW), pa.array([s.tobytes() for s in shingle_sets(batch.column("text"))], pa.binary())],
                              names=["class", "set"])


def _verify(similarity: int):
    """Batches of (a, b, left, right) to the pairs (a, b) whose full sets are similar."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch, linked = whole.slice(at, 200), []
                for left, right in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist()):
                    left, right = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                    shared = len(np.intersect1d(left, right, assume_unique=True))
                    linked.append(100 * shared >= similarity * (len(left) + len(right) - shared))
                yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return verify


def _verified(pairs: DataFrame, docs: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) of classes that are linked, by their full shingle sets."""
    pairs = staged(pairs.distinct(), "likely-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias(ROW)).distinct()
    texts = docs.select(ROW, "text").join(broadcast_checked(staged(wanted, "classes-to-verify")), ROW, "left_semi")
    sets = staged(texts.mapInArrow(_sets, "class long, set binary"), "shingle-sets")
    # ``a`` may be shared by many pairs, so its set joins last and isn't shuffled with each of them.
    right = pairs.join(sets.select(F.col("class").alias("b"), F.col("set").alias("right")), "b")
    both = right.join(sets.select(F.col("class").alias("a"), F.col("set").alias("left")), "a").select("a", "b", "left", "right")
    return staged(both.mapInArrow(_verify(similarity), "a long, b long"), "links")


def _links(profiles: DataFrame, classes: DataFrame, docs: DataFrame, similarity: int) -> DataFrame:
    """Links (a, b) between classes that join each group of near duplicates."""
    bucket = ["band", "value"]
    members = (profiles.join(classes.select(F.col("class").alias(ROW)), ROW, "left_semi")
               .select(F.col(ROW).alias("class"), F.posexplode("bands").alias("band", "value")))
    sizes = members.groupBy(bucket).agg(F.count("*").alias("members")).filter("members > 1")
    members = staged(members.join(sizes, bucket), "candidates")
    signatures = (profiles.select(F.col(ROW).alias("class"), "shingles", "bands", "signature")
                  .join(broadcast_checked(staged(members.select("class").distinct(), "candidate-classes")), "class", "left_semi"))
    signatures = staged(signatures, "candidate-signatures")

    shared = members.groupBy("class").agg(F.sum("members").alias("shared"))
    centres = (members.join(shared, "class").groupBy(bucket)
               .agg(F.max(F.struct("shared", (-F.col("class")).alias("class"))).alias("centre"))
               .select(*bucket, (-F.col("centre.class")).alias("a")))
    spokes = members.join(centres, bucket).filter("a <> class").select("a", F.col("class").alias("b")).distinct()
    right = spokes.join(signatures.select(F.col("class").alias("b"), F.col("signature").alias("right"), F.col("shingles").alias("n")), "b")
    near_size = 100 * F.least("n", "shingles") >= similarity * F.greatest("n", "shingles")
    both = (right.join(signatures.select(F.col("class").alias("a"), F.col("signature").alias("left"), "shingles"), "a").filter(near_size)
            .select("a", "b", "left", "right"))
    first = _verified(both.mapInArrow(_keep_likely(similarity), "a long, b long"), docs, similarity)

    grouped = members.join(components(first).withColumnRenamed("node", "class"), "class", "left").withColumn(
        "component", F.coalesce("component", "class"))
    mixed = grouped.groupBy(bucket).agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high")
    blocks = (grouped.join(mixed.select(bucket), bucket).join(signatures, "class")
              .withColumn("blocks", F.ceil(F.col("members") / BLOCK)).withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")))
              .groupBy(*bucket, "blocks", "block")
              .agg(F.collect_list(F.struct("class", "component", "shingles", "bands", "signature")).alias("left")))
    blocks = staged(blocks, "blocks")
    single = blocks.filter("blocks = 1").select("band", "left", F.col("left").alias("right"))
    several = blocks.filter("blocks > 1")
    other = several.select(*bucket, F.col("block").alias("other"), F.col("left").alias("right"))
    pairs = single.unionByName(several.join(other, bucket).filter("block <= other").select("band", "left", "right"))
    second = _verified(pairs.mapInArrow(_compare_blocks(similarity), "a long, b long"), docs, similarity)
    return first.unionByName(second)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: int = SIMILARITY) -> DataFrame:
    """One row per document with its group of near duplicates; the smallest id of a group stays.

    Two texts are near duplicates if they share at least ``similarity`` percent of
    all their shingles.

    Returns ``id_col``, n_shingles, component_id (the smallest id of the group),
    kept (whether this row stays) and ``ROW``, the row's number in
    ``numbered(docs)``. A text of fewer than five words is one shingle; a NULL
    text and one without words have none and are linked with nothing. A NULL id
    comes after all others. Of rows that repeat the smallest id, the first in the
    table stays. An empty table gives an empty result. Other columns of ``docs``
    are not read.
    """
    source = numbered(docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")))
    id_type = source.schema["id"].dataType.simpleString()
    profiles = staged(source.select(ROW, "id", "text").mapInArrow(
        _profile(similarity), f"{ROW} long, id {id_type}, shingles long, set_name binary, bands array<long>, signature binary"), "profiles")
    classes = staged(profiles.filter("shingles > 0").groupBy("set_name").agg(F.min(ROW).alias("class")), "classes")
    groups = components(_links(profiles, classes, source, similarity)).withColumnRenamed("node", "class")

    named = classes.join(groups, "class", "left").select("set_name", F.coalesce("component", "class").alias("component"))
    # Texts without shingles stand alone, each under its own row.
    members = (profiles.select(ROW, "id", "shingles", "set_name").join(named, "set_name", "left")
               .select(ROW, "id", "shingles", F.when(F.col("shingles") > 0, F.col("component")).otherwise(-F.col(ROW) - 1).alias("component")))
    first = members.groupBy("component").agg(
        F.min(F.struct(F.col("id").isNull().alias("unknown"), "id", ROW)).alias("first"))
    return members.join(first, "component").select(
        F.col("id").alias(id_col), F.col("shingles").alias("n_shingles"), F.col("first.id").alias("component_id"),
        (F.col(ROW) == F.col(f"first.{ROW}")).alias("kept"), ROW)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of near-duplicate texts in table ``documents``, one row per document."""
    return near_duplicate_groups(table(spark, folder, "documents"))
