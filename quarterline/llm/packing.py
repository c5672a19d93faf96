"""Best-fit packing of tokenised documents into sequences of a fixed length.

How many pieces have which length is all that packing depends on, and there are
at most as many lengths as a sequence has tokens. So the plan is made from these
counts: pieces above one third of a sequence go at most two to a sequence and
are matched greedily, the longest with the longest that still fits. Smaller
pieces, longest first, go where they leave the smallest gap. The plan says for
each length which places its first, second, ... pieces take; the pieces, numbered
within their length in parallel, then take them through a join.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterline.llm.rows import staged, table
from quarterline.llm.words import WordEncoder, slices, tokenizer_json

CAPACITY = 4096
# Token written after each document.
END_ID = 1
# Text bytes encoded at once: the more, the fewer words are looked up again.
TEXT_BYTES = 12 << 20

PIECES = pa.schema([("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids_crc32", pa.int64()), ("task", pa.int32()), ("nth", pa.int64())])
PLACES = "length long, first long, past long, per_sequence long, sequence long, at long"


def plan_places(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length.

    A row (length, first, past, per_sequence, sequence, at) says that pieces
    number ``first`` to ``past - 1`` of this length go ``per_sequence`` to a
    sequence, from sequence ``sequence`` on, the first of each at offset ``at``.
    """
    left, places, sequences = dict(counts), [], 0
    gaps: list[int] = []  # sorted; runs[gap] lists (first sequence, number of sequences) with this gap at the end
    runs: dict[int, list[tuple[int, int]]] = {}

    def put(length: int, n: int, per: int, sequence: int, at: int) -> None:
        first = counts[length] - left[length]
        places.append((length, first, first + n, per, sequence, at))
        left[length] -= n

    def leave(gap: int, sequence: int, n: int) -> None:
        if gap and n:
            if gap not in runs:
                insort(gaps, gap)
                runs[gap] = []
            runs[gap].append((sequence, n))

    large = sorted(length for length in counts if 3 * length > capacity)
    while large:
        longest = large[-1]
        fit = bisect_left(large, capacity - longest + 1) - 1
        partner = large[fit] if fit >= 0 else None
        n = left[longest]
        if partner == longest:
            if n > 1:
                put(longest, n // 2 * 2, 2, sequences, 0)
                leave(capacity - 2 * longest, sequences, n // 2)
                sequences += n // 2
                if left[longest]:
                    # The odd one out still takes the longest shorter partner.
                    continue
            elif fit > 0:
                partner = large[fit - 1]
            else:
                partner = None
        if partner is not None and partner != longest:
            n = min(n, left[partner])
            put(longest, n, 1, sequences, 0)
            put(partner, n, 1, sequences, longest)
            leave(capacity - longest - partner, sequences, n)
            sequences += n
        elif left[longest]:
            put(longest, n, 1, sequences, 0)
            leave(capacity - longest, sequences, n)
            sequences += n
        large = [length for length in large if left[length]]

    for length in sorted((length for length in counts if 3 * length <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):  # no gap is wide enough
                per = capacity // length
                leave(capacity, sequences, -(-left[length] // per))
                sequences += -(-left[length] // per)
                continue
            gap = gaps[at]
            sequence, n = runs[gap].pop()
            if not runs[gap]:
                del runs[gap], gaps[at]
            per = gap // length
            full = min(n, left[length] // per)
            if full:
                put(length, full * per, per, sequence, capacity - gap)
                leave(gap - per * length, sequence, full)
            if full < n and 0 < left[length] < per:  # the last sequence of this length takes fewer
                last = left[length]
                put(length, last, last, sequence + full, capacity - gap)
                leave(gap - last * length, sequence + full, 1)
                full += 1
            leave(gap, sequence + full, n - full)
    return places


def _cut(tokenizer, capacity: int, text_bytes: int):
    """Batches of (id, text) to pieces, each numbered within its task and length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer.value)
        seen = np.zeros(capacity + 1, np.int64)
        task = TaskContext.get().partitionId()
        for batch in slices(batches, "text", text_bytes):
            ids, starts = encoder.encode(batch.column("text"))
            doc, piece, begin, length, crc = [], [], [], [], []
            for i, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
                tokens = np.append(ids[a:b], np.uint32(END_ID)).astype("<u4")
                for k, at in enumerate(range(0, len(tokens), capacity)):
                    part = tokens[at:at + capacity]
                    doc.append(i), piece.append(k), begin.append(at), length.append(len(part)), crc.append(zlib.crc32(part))
            sizes = np.array(length)
            # Number among the pieces of equal length: those of earlier batches, then those before it in this one.
            order = np.argsort(sizes, kind="stable")
            ordered = sizes[order]
            nth = np.empty(len(sizes), np.int64)
            nth[order] = np.arange(len(sizes)) - np.searchsorted(ordered, ordered)
            nth += seen[sizes]
            seen += np.bincount(sizes, minlength=capacity + 1)
            yield pa.record_batch([batch.column("id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(begin, pa.int64()),
                                   pa.array(sizes, pa.int64()), pa.array(crc, pa.int64()),
                                   pa.array(np.full(len(sizes), task, np.int32)), pa.array(nth)], schema=PIECES)

    return cut


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY,
                   id_col: str = "doc_id", text_col: str = "text", text_bytes: int = TEXT_BYTES) -> DataFrame:
    """Pack the token ids of all documents, each ended by ``END_ID``, into sequences.

    Returns one row per piece: ``id_col``, piece, start, length, ids_crc32,
    sequence_id and offset. Only documents longer than ``capacity`` are cut. A
    NULL or empty text is its end token alone. Repeated rows are packed each,
    NULL ids are kept, an empty table gives an empty result, and other columns
    of ``docs`` are not read. A task encodes ``text_bytes`` of text at once; fewer
    take less memory and more time.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(tokenizer_json(tokenizer_path))
    schema = "id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
    pieces = staged(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
                    .mapInArrow(_cut(tokenizer, capacity, text_bytes), schema), "pieces", batch=2 * text_bytes)

    by_task = pieces.groupBy("task", "length").count()
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_task.select("task", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    # One count per length: at most ``capacity`` rows.
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = spark.createDataFrame(plan_places(counts, capacity), PLACES).withColumnRenamed("length", "place_length")

    number = F.col("nth") + F.col("before")
    ranked = pieces.join(offsets, ["task", "length"]).withColumn("number", number)
    fits = (F.col("length") == F.col("place_length")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("past"))
    # The plan has a few rows per length, so its size is bounded by the capacity.
    placed, within = ranked.join(F.broadcast(places), fits), F.col("number") - F.col("first")
    return placed.select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + F.floor(within / F.col("per_sequence"))).cast("long").alias("sequence_id"),
        (F.col("at") + within % F.col("per_sequence") * F.col("length")).cast("long").alias("offset"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Table ``documents`` packed into sequences of 4096 tokens."""
    return pack_documents(table(spark, folder, "documents"))
