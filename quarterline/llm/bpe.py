"""Byte-pair encoding through a table of distinct words, and decoding through a table of pieces.

Texts are split once, in blocks: each block keeps its distinct words and, for
every position, the number of the word there. Spark brings the words of all
blocks together, so that each distinct word is encoded once, however often it
occurs. The ids then go back to the blocks that have the word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarterline.llm.rows import staged, table
from quarterline.llm.vocabulary import FREQUENT_WORDS
from quarterline.llm.words import WordEncoder, gather, slices, split_words, tokenizer_json, word_hashes

# Text bytes of a block: the more, the fewer words are sent from several blocks.
BLOCK_BYTES = 8 << 20
# A block's words are sent in so many lists, by hash, and as many tasks can encode words at a time.
LISTS = 256
LISTS_AT_ONCE = 100
TEXTS_AT_ONCE = 500


def _squeeze(data: bytes) -> bytes:
    return len(data).to_bytes(4, "little") + pa.compress(data, "zstd", asbytes=True)


def _restore(data: bytes) -> bytes:
    size = int.from_bytes(data[:4], "little")
    return pa.decompress(data[4:], size, "zstd", asbytes=True) if size else b""


def _squeeze_numbers(numbers: np.ndarray) -> bytes:
    """Numbers below 2 ** 32, their bytes ordered by place, since the higher ones are mostly zero."""
    return _squeeze(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _restore_numbers(data: bytes) -> np.ndarray:
    return np.frombuffer(_restore(data), np.uint8).reshape(4, -1).T.copy().view("<u4")[:, 0].astype(np.int64)


def _by_count(times: np.ndarray) -> np.ndarray:
    """Places of a block's words, the commonest first: these get the smallest numbers, which take least room."""
    return np.argsort(-times, kind="stable")


def _split(block_bytes: int):
    """Batches of (id, text) to one row per block."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for nth, batch in enumerate(slices(batches, "text", block_bytes)):
            words = split_words(batch.column("text"))
            times = np.bincount(words.codes, minlength=len(words.distinct)).astype(np.int64)
            lists = (word_hashes(words.distinct) % LISTS).astype(np.int16)
            # Like words follow each other in a list, which then takes less room.
            order = pc.sort_indices(words.distinct).to_numpy()
            order = order[times[order] > 0]
            order = order[np.argsort(lists[order], kind="stable")]
            numbers = np.zeros(len(words.distinct), np.int64)
            numbers[order[_by_count(times[order])]] = np.arange(len(order))

            bounds = np.searchsorted(lists[order], np.arange(LISTS + 1))
            sorted_words = words.distinct.take(pa.array(order)).cast(pa.string())
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), sorted_words), "\n")
            yield pa.record_batch([
                pa.array([first + nth]), pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("id")),
                pa.array([_squeeze_numbers(np.diff(words.starts))], pa.binary()), pa.array([_squeeze_numbers(times[order])], pa.binary()),
                pa.array([_squeeze_numbers(numbers[words.codes])], pa.binary()),
                pa.array([[{"list": i, "words": _squeeze(text.encode())} for i, text in enumerate(joined.to_pylist()) if text]],
                         pa.list_(pa.struct([("list", pa.int32()), ("words", pa.binary())])))],
                names=["block", "texts", "lengths", "times", "numbers", "lists"])

    return split


def _encode_lists(tokenizer, frequent_words: int):
    """Batches of (block, list, words) to (block, list, n_ids, ids), with the number of ids of each word."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer.value, frequent_words)
        for batch in batches:
            for at in range(0, batch.num_rows, LISTS_AT_ONCE):
                part = batch.slice(at, LISTS_AT_ONCE)
                words = split_words(pa.array([_restore(w).decode() for w in part.column("words").to_pylist()], pa.large_string()))
                ids, starts = encoder.word_ids(words.distinct)
                n_ids, found = [], []
                for a, b in zip(words.starts[:-1].tolist(), words.starts[1:].tolist()):
                    codes = words.codes[a:b]
                    lengths = starts[codes + 1] - starts[codes]
                    n_ids.append(_squeeze_numbers(lengths))
                    found.append(_squeeze_numbers(gather(ids, starts[codes], lengths)))
                yield pa.record_batch([part.column("block"), part.column("list"), pa.array(n_ids, pa.binary()), pa.array(found, pa.binary())],
                                      names=["block", "list", "n_ids", "ids"])

    return encode


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks with the ids of their words to (id, ids)."""
    for batch in batches:
        for i in range(batch.num_rows):
            texts, found = batch.column("texts")[i].values, batch.column("found")[i].values
            words, times, numbers = (_restore_numbers(batch.column(c)[i].as_py()) for c in ("lengths", "times", "numbers"))
            n_ids, ids = (np.concatenate([np.empty(0, np.int64), *map(_restore_numbers, found.field(c).to_pylist())]) for c in ("n_ids", "ids"))
            starts, places = np.cumsum(n_ids) - n_ids, _by_count(times)
            ends = np.concatenate([[0], np.cumsum(words)])
            for a in range(0, len(texts), TEXTS_AT_ONCE):
                bounds = ends[a:a + TEXTS_AT_ONCE + 1]
                at = places[numbers[bounds[0]:bounds[-1]]]
                before = np.concatenate([[0], np.cumsum(n_ids[at])])[bounds - bounds[0]]
                lists = pa.ListArray.from_arrays(pa.array(before, pa.int32()), pa.array(gather(ids, starts[at], n_ids[at]), pa.int32()))
                yield pa.record_batch([texts.slice(a, TEXTS_AT_ONCE), lists], names=["id", "ids"])


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                     frequent_words: int = FREQUENT_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The token ids of every document: ``id_col`` and ``ids``.

    For tokenizers that drop white space, as those with word ends do. A NULL or
    empty text has no ids. Repeated rows and NULL ids are kept, an empty table
    gives an empty result, and other columns of ``docs`` are not read. A task that
    encodes words keeps the ids of about ``frequent_words`` of them, to look them
    up for the next blocks. A block has about ``block_bytes`` of text.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_path))
    blocks = staged(source.mapInArrow(_split(block_bytes), f"block long, texts array<{id_type}>, lengths binary, times binary, numbers binary, "
                                              "lists array<struct<list:int,words:binary>>"), "split-texts", batch=2 * block_bytes, by="block")
    # A block's lists are spread over all partitions here: grouping before the shuffle would only make rows longer.
    found = (blocks.select("block", F.inline("lists")).repartition("list")
             .mapInArrow(_encode_lists(tokenizer, frequent_words), "block long, list int, n_ids binary, ids binary")
             .repartition("block").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("list", "n_ids", "ids"))).alias("found")))
    joined = blocks.drop("lists").join(found, "block", "left").withColumn(
        "found", F.coalesce("found", F.array().cast("array<struct<list:int,n_ids:binary,ids:binary>>")))
    return joined.mapInArrow(_assemble, f"id {id_type}, ids array<int>").withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id") -> DataFrame:
    """``encoded`` with column ``decoded``: each id's piece, with a space between pieces.

    This is what a tokenizer without a decoder of its own does. The table of
    pieces has one entry per id of the vocabulary; ids outside it have no piece.
    """
    def pieces_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Tokenizer.from_str(tokenizer.value).get_vocab(with_added_tokens=True)
        pieces = np.full(max(vocabulary.values()) + 1, None, object)
        pieces[list(vocabulary.values())] = list(vocabulary)
        pieces = pa.array(pieces, pa.string())
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = part.column("ids")
                found = pieces.take(pc.if_else(pc.less(ids.flatten(), len(pieces)), ids.flatten(), None))
                starts = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False))])
                lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), found)
                if found.null_count:
                    lists = pa.array([[p for p in text if p is not None] for text in lists.to_pylist()], pa.list_(pa.string()))
                yield pa.record_batch([part.column(id_col), ids, pc.binary_join(lists, " ")],
                                      names=[id_col, "ids", "decoded"])

    tokenizer = encoded.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_path))
    id_type = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, "ids").mapInArrow(pieces_of, f"{id_col} {id_type}, ids array<int>, decoded string")


def round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every text of table ``documents``: number of ids and digests of ids and text."""
    decoded = decode_documents(encode_documents(table(spark, folder, "documents")))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
