"""Alignment of two tokenizers' tokens of the same texts.

Both tokenizers cut the bytes of a text. Where a token of each ends at the same
byte, the text falls into groups, which hold the same bytes in either vocabulary.
The ends of each are sorted lists. The shorter list is looked up in the longer one:
from the last place found, steps that double find a stretch that must hold the next
ends, and a binary search finds them there. The places of common ends cut both token
lists, and the differences between them are the groups' sizes.

The last tokens of a group end together and so are linked. How often each pair of
ids is linked in the whole corpus tells which id of one vocabulary stands for which
of the other.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quarterline.llm.rows import staged, table
from quarterline.llm.vocabulary import FREQUENT_WORDS, frequent
from quarterline.llm.words import gather, slices

# How the byte-level tokenizer parts a text before it merges bytes.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The pattern can't take longer runs of white space; texts with such runs go to the other, slower encoder.
LONG_SPACE = 10_000
TEXT_BYTES = 1 << 20
ENDS_AT_ONCE = 1024

ALIGNED = "n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>"


def common_ends(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in both ascending arrays of the values that are in both, by a galloping search in ``long``."""
    places, start = np.empty(len(short), np.int64), 0
    for at in range(0, len(short), ENDS_AT_ONCE):
        wanted, step = short[at:at + ENDS_AT_ONCE], 1
        while start + step < len(long) and long[start + step] < wanted[-1]:
            step *= 2
        found = start + np.searchsorted(long[start:start + step + 1], wanted)
        places[at:at + len(wanted)] = found
        start = int(found[-1])
    inside = np.flatnonzero(places < len(long))
    inside = inside[long[places[inside]] == short[inside]]
    return inside, places[inside]


def _byte_of() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones stand for themselves, the rest follow U+0100."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevel:
    """A byte-level tokenizer from its JSON file's content; texts are encoded with a space before them."""

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        model, byte_of = json.loads(content)["model"], _byte_of()
        self.pieces = [b""] * (max(model["vocab"].values()) + 1)
        for piece, i in model["vocab"].items():
            self.pieces[i] = bytes(byte_of[c] for c in piece)
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        if any(model["vocab"][piece] != 256 + i for i, piece in enumerate(merged)):
            raise ValueError("the ids of the byte-level vocabulary must follow its merges")
        self.ranked = tiktoken.Encoding("byte-level", pat_str=PARTS, special_tokens={},
                                        mergeable_ranks={piece: i for i, piece in enumerate(self.pieces) if piece})

    def encode(self, text: str) -> list[int]:
        if len(text) >= LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
            return self.tokenizer.encode(f" {text}", add_special_tokens=False).ids
        return self.ranked.encode_ordinary(f" {text}")


class Pieces:
    """A sentence-piece tokenizer from its model file's content; it puts a space before each text itself."""

    def __init__(self, content: bytes):
        self.tokenizer = SentencePieceProcessor(model_proto=content)
        self.pieces = []
        for i in range(self.tokenizer.get_piece_size()):
            piece = self.tokenizer.id_to_piece(i)
            byte = re.fullmatch("<0x([0-9A-F]{2})>", piece) if self.tokenizer.is_byte(i) else None
            self.pieces.append(bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode())

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text)


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids one after another, and where each list starts and the last ends."""
    starts = np.concatenate([[0], np.cumsum([len(ids) for ids in lists], dtype=np.int64)]).astype(np.int64)
    return np.fromiter(chain.from_iterable(lists), np.int64, int(starts[-1])), starts


def _group_texts(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, first_group: np.ndarray, decimals) -> pa.Array:
    """For each text, its groups as ``a1,a2|b1;a3|b2,b3``; group i ends with tokens ``a[last_a[i]]`` and ``b[last_b[i]]``."""
    # Tokens of both kinds in one row: those of a group in a, then those in b.
    size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    group_a, group_b = np.repeat(np.arange(len(last_a)), size_a), np.repeat(np.arange(len(last_b)), size_b)
    tokens = np.empty(len(a) + len(b), np.int64)
    tokens[np.arange(len(a)) + (last_b + 1 - size_b)[group_a]] = a
    tokens[np.arange(len(b)) + (last_a + 1)[group_b]] = b
    digits, starts, lengths = decimals
    text, ends = gather(digits, starts[tokens], lengths[tokens]), np.cumsum(lengths[tokens])
    # Every number came with a comma after it.
    text[ends[last_a + last_b + 1 - size_b] - 1] = ord("|")
    text[ends[last_a + last_b + 1] - 1] = ord(";")
    closes = np.concatenate([[0], ends[last_a + last_b + 1]])[first_group]
    lengths = np.maximum(np.diff(closes) - 1, 0)
    kept = gather(text, closes[:-1], lengths)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(kept)))


def _align(byte_level, pieces):
    """Batches of (id, text) to rows of ``ALIGNED``."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = ByteLevel(byte_level.value.decode()), Pieces(pieces.value)
        sizes = [np.array([len(p) for p in t.pieces], np.int64) for t in (first, second)]
        numbers = [f"{i},".encode() for i in range(max(map(len, sizes)))]
        lengths = np.array([len(n) for n in numbers], np.int64)
        decimals = np.frombuffer(b"".join(numbers), np.uint8), np.cumsum(lengths) - lengths, lengths
        for batch in slices(batches, "text", TEXT_BYTES):
            lists = [], []
            for text in batch.column("text").to_pylist():
                found = [], []
                if text:
                    whole = f" {text}".encode()
                    found = first.encode(text), second.encode(text)
                    if any(b"".join(map(t.pieces.__getitem__, ids)) != whole for t, ids in zip((first, second), found)):
                        found = [], []
                lists[0].append(found[0]), lists[1].append(found[1])
            (a, starts_a), (b, starts_b) = map(_flat, lists)
            ends_a, ends_b = np.cumsum(sizes[0][a]), np.cumsum(sizes[1][b])
            if len(a) <= len(b):
                last_a, last_b = common_ends(ends_a, ends_b)
            else:
                last_b, last_a = common_ends(ends_b, ends_a)
            first_group = np.searchsorted(last_a, starts_a)
            linked = a[last_a] * len(second.pieces) + b[last_b]
            pairs = [np.unique(linked[x:y], return_counts=True) for x, y in zip(first_group[:-1].tolist(), first_group[1:].tolist())]
            offsets = pa.array(np.concatenate([[0], np.cumsum([len(p) for p, _ in pairs])]), pa.int32())
            pairs, times = (pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.empty(0, np.int64), *part]), pa.int64()))
                            for part in zip(*pairs))
            yield pa.record_batch([batch.column("id"), pa.array(np.diff(starts_a)), pa.array(np.diff(starts_b)), pa.array(np.diff(first_group)),
                                   _group_texts(a, b, last_a, last_b, first_group, decimals), pairs, times],
                                  names=["id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"])

    return align


def _content(path: str | None, name: str) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def align_tokens(docs: DataFrame, byte_level_path: str | None = None, pieces_path: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The tokens of every text under two tokenizers, in groups that hold the same bytes.

    The tokenizers are a byte-level one (a) and a sentence-piece one (b); by default
    byte_bpe_50k.json and piece_bpe_32k.model in folder TOKENIZER_DIR. A text is
    encoded with a space before it and without special tokens.

    Returns ``id_col``, n_a and n_b (numbers of tokens), n_groups, groups (ids as
    ``a1,a2|b1;a3|b2,b3``), and the links: pairs (a * size of vocabulary b + b) and
    times (how often each is linked in the text). NULL and empty texts, and texts that
    a tokenizer changes, have no tokens. Very long texts are encoded whole. Repeated
    rows and NULL ids are kept, an empty table gives an empty result, and other columns
    of ``docs`` are not read.
    """
    context = docs.sparkSession.sparkContext
    files = context.broadcast(_content(byte_level_path, "byte_bpe_50k.json")), context.broadcast(_content(pieces_path, "piece_bpe_32k.model"))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(_align(*files), f"id {id_type}, {ALIGNED}").withColumnRenamed("id", id_col)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs are merged within a batch, so a common pair is shuffled once per batch."""
    for batch in batches:
        pairs, at = np.unique(batch.column("pairs").flatten().to_numpy(), return_inverse=True)
        times = np.bincount(at, batch.column("times").flatten().to_numpy(), len(pairs)).astype(np.int64)
        yield pa.record_batch([pa.array(pairs), pa.array(times)], names=["pair", "n"])


def link_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """(pair, n, best): how often each pair is linked, and whether no other pair of its b id is linked more often."""
    counts = staged(aligned.select("pairs", "times").mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")),
                    "link-counts").withColumn("b", F.col("pair") % size_b)
    # One row per id of vocabulary b.
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return staged(counts.join(F.broadcast(most), "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "links")


def _known_places(known: pa.Table, batch: pa.RecordBatch):
    """The rows' pairs and times, each pair's place in ``known``, and whether it is there."""
    pairs, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
    codes = known.column("pair").to_numpy()
    at = np.minimum(np.searchsorted(codes, pairs), max(len(codes) - 1, 0))
    row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column("pairs")).to_numpy(zero_copy_only=False))
    return row, pairs, times, at, codes[at] == pairs if len(codes) else np.zeros(len(pairs), bool)


def score_links(aligned: DataFrame, size_b: int, frequent_pairs: int = FREQUENT_WORDS) -> DataFrame:
    """``aligned``, a stored table, with n_best (links whose pair is its b id's most frequent) and count_sum (of the links' counts).

    The most frequent pairs, at most ``frequent_pairs``, are looked up in the
    tasks; the others, which are rare, find their counts through a join.
    """
    links = link_counts(aligned, size_b)
    common = frequent(links, "n", frequent_pairs)
    known = aligned.sparkSession.sparkContext.broadcast(common.toArrow().sort_by("pair"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, best = known.value.column("n").to_numpy(), known.value.column("best").to_numpy()
        for batch in batches:
            row, _, times, at, there = _known_places(known.value, batch)
            row, times, at = row[there], times[there], at[there]
            sums = [np.bincount(row, times * values[at], batch.num_rows) if len(row) else np.zeros(batch.num_rows) for values in (best, n)]
            kept = [batch.column(c) for c in columns]
            yield pa.record_batch([*kept, *(pa.array(s.astype(np.int64)) for s in sums)], names=[*columns, "n_best", "count_sum"])

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, pairs, times, _, there = _known_places(known.value, batch)
            yield pa.record_batch([batch.column("text_row").take(pa.array(row[~there])), pa.array(pairs[~there]), pa.array(times[~there])],
                                  names=["text_row", "pair", "times"])

    columns = [c for c in aligned.columns if c not in ("pairs", "times")]
    types = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in columns)
    scored = aligned.mapInArrow(score, f"{types}, n_best long, count_sum long")
    if links.count() == known.value.num_rows:
        return scored.drop("text_row")
    rare = (aligned.select("text_row", "pairs", "times").mapInArrow(others, "text_row long, pair long, times long").join(links, "pair")
            .groupBy("text_row").agg(F.sum(F.col("times") * F.col("best").cast("long")).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more")))
    return scored.join(rare, "text_row", "left").withColumns({
        "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("more", F.lit(0))
    }).drop("text_row", "more_best", "more")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment and links of every text of table ``documents``, with a digest of its groups."""
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align_tokens(table(spark, folder, "documents")).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), digest.alias("groups_sha256"), "pairs", "times",
        F.monotonically_increasing_id().alias("text_row"))
    return score_links(staged(aligned, "aligned"), len(Pieces(_content(None, "piece_bpe_32k.model")).pieces))
