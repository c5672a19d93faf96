"""Removal of passages that occur more than once, by level-wise doubling.

A window of w words is repeated only if every shorter window inside it is. So the
search starts with short windows, keeps those that occur again anywhere, and extends
these alone to twice their length, and so on until the wanted length is reached or
nothing is left.

The first level needs no window at every word. Among the short windows inside each
wanted one, the one with the least hash is taken. Equal passages take the same, so no
repeat is missed, while about one word in fourteen starts a window that is shuffled.

Windows are known by 128-bit hashes, which are counted with one place each. So a
passage that a third of all texts share is merged before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterline.llm.rows import ROW, numbered, staged, table
from quarterline.llm.words import Words, slices, split_words, word_hashes

WINDOW = 35
# Shorter windows are repeated too often to tell passages apart.
SHORTEST = 8

WINDOWS = f"{ROW} long, windows array<struct<at:int,a:long,b:long>>"
# Odd factors of the left and right half of a window, for each part of its name.
_FACTORS = [(np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)), (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F))]
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def window_lengths(window: int) -> list[int]:
    """The lengths of the levels: each is at most twice the one before it, the last is ``window``."""
    lengths = [window]
    while (half := -(-lengths[0] // 2)) >= SHORTEST:
        lengths.insert(0, half)
    return lengths


def _word_names(words: Words) -> np.ndarray:
    """A 64-bit hash of the word at each place."""
    return word_hashes(words.distinct)[words.codes] if len(words.codes) else np.empty(0, np.uint64)


def _window_names(names: np.ndarray, length: int, part: int = 0) -> np.ndarray:
    """One part of the name of the ``length`` words from each place on, made from those of windows of half that length."""
    size, (left, right) = 1, _FACTORS[part]
    while size < length:
        step = min(size, length - size)
        first = names[:-step]
        names = (first ^ (first >> np.uint64(31))) * left + names[step:] * right
        names = (names ^ (names >> np.uint64(29))) * _MIX
        names ^= names >> np.uint64(32)
        size += step
    return names


def _least_places(names: np.ndarray, run: int) -> np.ndarray:
    """The first place of the least hash in each run of ``run`` places."""
    places, size = np.arange(len(names)), 1
    while size < run:
        step = min(size, run - size)
        places = np.where(names[step:] < names[:-step], places[step:], places[:-step])
        names = np.minimum(names[step:], names[:-step])
        size += step
    return places


def _text_ends(words: Words) -> np.ndarray:
    """For each place, where its text ends."""
    return np.repeat(words.starts[1:], np.diff(words.starts))


def _listed(rows: pa.Array, words: Words, names: np.ndarray, chosen: np.ndarray, length: int) -> pa.RecordBatch:
    """The windows of ``length`` words that start at the ``chosen`` places and end inside their text."""
    at = np.flatnonzero(chosen)
    at = at[at + length <= _text_ends(words)[at]]
    offsets = np.searchsorted(at, words.starts)
    inside = at - np.repeat(words.starts[:-1], np.diff(offsets))
    parts = [pa.array(_window_names(names, length, part)[at].view(np.int64)) for part in range(2)]
    windows = pa.StructArray.from_arrays([pa.array(inside, pa.int32()), *parts], names=["at", "a", "b"])
    return pa.record_batch([rows, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), windows)], names=[ROW, "windows"])


def _first_windows(length: int, window: int):
    """Batches of (row, text) to the windows of ``length`` words that stand for those of ``window`` words."""
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            names, chosen = _word_names(words), np.zeros(len(words.codes), bool)
            places = _least_places(_window_names(names, length), window - length + 1)
            whole = np.arange(len(places)) + window <= _text_ends(words)[:len(places)]
            chosen[places[whole]] = True
            yield _listed(batch.column(ROW), words, names, chosen, length)

    return first


def _places(batch: pa.RecordBatch, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The places of all texts' repeated windows among the batch's words, and where the text of each starts."""
    n = pc.fill_null(pc.list_value_length(batch.column("places")), 0).to_numpy(zero_copy_only=False)
    starts = np.repeat(words.starts[:-1], n)
    return starts + batch.column("places").flatten().to_numpy(zero_copy_only=False), starts


def _longer_windows(length: int, longer: int, window: int):
    """Batches of (row, text, places of repeated windows of ``length`` words) to the windows of ``longer`` words to look at next.

    A window is extended to the right and to the left; one of the two lies inside any
    window of the final length around it. At the final length, all windows around it count.
    """
    shifts = (0, longer - length) if longer < window else range(window - length + 1)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            places, starts = _places(batch, words)
            chosen = np.zeros(len(words.codes), bool)
            for shift in shifts:
                chosen[(places - shift)[places - shift >= starts]] = True
            yield _listed(batch.column(ROW), words, _word_names(words), chosen, longer)

    return extend


def _repeated(windows: DataFrame) -> DataFrame:
    """(row, places) of the windows that occur more than once, for the texts that have any.

    A window that occurs once is found with its only place, without a join; all others are repeated.
    """
    once = (windows.select(ROW, F.inline("windows")).groupBy("a", "b").agg(F.count("*").alias("n"), F.min(ROW).alias(ROW), F.min("at").alias("at"))
            .filter("n = 1").groupBy(ROW).agg(F.collect_list("at").alias("once")))
    places = F.array_except("at", F.coalesce("once", F.array().cast("array<int>")))
    return staged(windows.filter("size(windows) > 0").select(ROW, "windows.at").join(once, ROW, "left")
                  .select(ROW, places.alias("places")).filter("size(places) > 0"), "repeated-places")


def _cut(window: int):
    """Batches of (id, text, places of repeated windows) to the texts without the words in these windows."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            places, n = _places(batch, words)[0], len(words.codes) + 1
            kept = np.cumsum(np.bincount(places, minlength=n) - np.bincount(places + window, minlength=n))[:-1] == 0
            before = np.concatenate([[0], np.cumsum(kept)])[words.starts]
            left = pa.ListArray.from_arrays(pa.array(before, pa.int32()), words.distinct.take(pa.array(words.codes[kept])))
            texts = pc.binary_join(left, pa.scalar(" ", pa.large_string())).cast(pa.string())
            n_words = np.diff(words.starts)
            yield pa.record_batch([batch.column("id"), pa.array(n_words), pa.array(n_words - np.diff(before)), texts],
                                  names=["id", "n_words", "n_removed", "text"])

    return cut


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Every text without the passages of at least ``window`` words that occur more than once, in any text.

    All occurrences are removed, the first one too, and what is repeated is judged on
    the whole input. Returns ``id_col``, n_words, n_removed and ``text_col``, the words
    that are left, joined by one space. Words are parted by ASCII white space and
    compared unchanged.

    A NULL text and one without words give an empty text; a text of fewer than
    ``window`` words loses nothing. Very long texts are searched whole. Repeated rows have the same words, so they lose every passage that is
    long enough. NULL ids are kept, an empty table gives an empty result, and other
    columns of ``docs`` are not read.
    """
    if window < 1:
        raise ValueError(f"window must be at least one word, not {window}")
    source = numbered(docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")))
    lengths = window_lengths(window)
    places = _repeated(staged(source.select(ROW, "text").mapInArrow(_first_windows(lengths[0], window), WINDOWS), "windows"))
    for length, longer in pairwise(lengths):
        if not places.head(1):
            break
        texts = source.select(ROW, "text").join(places, ROW).select(ROW, "text", "places")
        places = _repeated(staged(texts.mapInArrow(_longer_windows(length, longer, window), WINDOWS), "windows"))
    id_type = source.schema["id"].dataType.simpleString()
    return (source.join(places, ROW, "left").select("id", "text", "places")
            .mapInArrow(_cut(window), f"id {id_type}, n_words long, n_removed long, text string")
            .withColumnsRenamed({"id": id_col, "text": text_col}))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every text of table ``documents``, as a digest."""
    return remove_repeats(table(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
