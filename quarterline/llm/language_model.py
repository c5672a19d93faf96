"""Hashed maximum-entropy language model with a class-factored softmax.

P(word | history) = P(class | history) * P(word | class, history). The class comes
from a softmax over hashed features of the history: the word before, the two words
before, and the word before that one (a skip). The word within its class comes
from n-gram features: pairs of the word with the word before, and with the two
words before. Both factors sum to one, so scores are true log probabilities, with
one share per slot for unseen words.

* Every task fits the class softmax on its part of the training texts from the
  shared weights, and the results are averaged, each feature weighted by how often
  a task has seen it.
* The n-gram features grow with the corpus, so they are never in one place: tokens
  are dealt by class and word before, and each part of them has all that its
  histories need. Words are told apart by hashed slots of their class.
* Counts are looked up in the tasks for frequent words and joined for all others.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterline.llm.rows import ROW, bucket_of, numbered, staged, table
from quarterline.llm.vocabulary import FREQUENT_WORDS, frequent, word_counts
from quarterline.llm.words import Words, slices, split_words, word_hashes

CLASSES = 32
FEATURES = 1 << 14  # a power of two
BATCH = 1 << 14
RATE = 0.4
# Rows of the weight table that are averaged together.
BLOCK = 256
END = 0  # class of the token that ends every text
# Words of all classes share at most two to this power slots.
SLOT_BITS = 18
# Tokens whose n-gram features are weighed together in one task.
PART_TOKENS = 1_000_000
# Taken from the count of each n-gram feature and given to the words that have not followed its history.
DISCOUNT = 0.75


def word_classes(distinct: pa.Array) -> np.ndarray:
    """Class of each word, from its last two letters; such endings tell languages and parts of speech apart."""
    bare = pc.utf8_rtrim(distinct, ".,;:!?\"')")
    return (word_hashes(pc.utf8_slice_codeunits(bare, -2)) % np.uint64(CLASSES - 1)).astype(np.int64) + 1


def word_slots(hashes: np.ndarray, classes: np.ndarray, per_class: int) -> np.ndarray:
    """Slot of each word: one of ``per_class`` that its class has."""
    return classes * per_class + ((hashes >> np.uint64(20)) % np.uint64(per_class)).astype(np.int64)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(class of each token, [3, tokens] feature numbers, first token of each text); every text ends with an end token."""
    texts = len(words.starts) - 1
    firsts = words.starts + np.arange(texts + 1)
    is_end = np.zeros(firsts[-1], bool)
    is_end[firsts[1:] - 1] = True
    hashes, classes = np.zeros(len(is_end) + 2, np.uint64), np.full(len(is_end), END)
    hashes[2:][~is_end] = word_hashes(words.distinct)[words.codes]
    classes[~is_end] = word_classes(words.distinct)[words.codes]
    # End tokens hash to 0, so the text before gives no history to the first word of the next; the second word back is masked.
    before, second = hashes[1:-1], hashes[:-2].copy()
    second[firsts[:-1][firsts[:-1] < len(second)]] = 0
    features = np.empty((3, len(is_end)), np.uint16)
    for place, mixed in enumerate((before * np.uint64(0x9E3779B97F4A7C15),
                                   before * np.uint64(0xC2B2AE3D27D4EB4F) + second * np.uint64(0x165667B19E3779F9),
                                   second * np.uint64(0xD6E8FEB86659FD93) + np.uint64(1))):
        features[place] = (mixed >> np.uint64(40)) & np.uint64(FEATURES - 1)
    return classes, features, firsts


class ClassSoftmax:
    """The softmax over classes; its arrays for one batch of tokens are reused, as making them anew would take most of the time."""

    def __init__(self, weights: np.ndarray, prior: np.ndarray):
        self.weights, self.prior = weights, prior
        self.buffers = np.empty((3, BATCH, CLASSES), np.float32)
        self.ones = np.ones(CLASSES, np.float32)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """[tokens, CLASSES]: logarithms of the odds of each class, the largest at 0."""
        scores, more = self.buffers[:2, :features.shape[1]]
        np.take(self.weights, features[0], axis=0, out=scores, mode="clip")
        for column in features[1:]:
            scores += np.take(self.weights, column, axis=0, out=more, mode="clip")
        scores += self.prior
        scores -= scores.max(axis=1, keepdims=True)
        return scores

    def log_probabilities(self, features: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each token's class."""
        out = np.empty(len(classes))
        for at in range(0, len(classes), BATCH):
            truth = classes[at:at + BATCH]
            scores = self.scores(features[:, at:at + BATCH])
            out[at:at + BATCH] = scores[np.arange(len(truth)), truth]
            out[at:at + BATCH] -= np.log(np.exp(scores, out=scores) @ self.ones)
        return out

    def learn(self, features: np.ndarray, classes: np.ndarray, squares: np.ndarray, seen: np.ndarray) -> None:
        """One gradient step for each batch of tokens, with a step size per feature that shrinks as gradients add up."""
        for at in range(0, len(classes), BATCH):
            found, truth = features[:, at:at + BATCH], classes[at:at + BATCH]
            error = self.scores(found)
            np.exp(error, out=error)
            error /= (error @ self.ones)[:, None]
            error[np.arange(len(truth)), truth] -= 1
            ordered, total = self.buffers[1:, :len(truth)]
            for column in found:
                order = np.argsort(column, kind="stable")
                rows, first, times = np.unique(column[order], return_index=True, return_counts=True)
                # Sums of runs as differences of a running sum, which is faster than summing each run.
                np.cumsum(np.take(error, order, axis=0, out=ordered, mode="clip"), axis=0, out=total)
                grad = np.take(total, first + times - 1, axis=0, out=ordered[:len(rows)], mode="clip")
                grad[1:] -= grad[:-1].copy()
                squares[rows] += np.einsum("ij,ij->i", grad, grad)
                grad *= (RATE / np.sqrt(squares[rows] + 1e-6)).astype(np.float32)[:, None]
                self.weights[rows] -= grad
                seen[rows] += times


def _fit_part(shared):
    """Batches of (text) to (task, block, weights, seen): the weights that this task arrives at, times how often it saw each row."""
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, prior = shared.value
        weights = weights.copy()
        softmax = ClassSoftmax(weights, prior)
        squares, seen = np.zeros(FEATURES), np.zeros(FEATURES, np.int64)
        for batch in slices(batches, "text"):
            classes, features, _ = _tokens(split_words(batch.column("text"), lower=True))
            softmax.learn(features, classes, squares, seen)
        if seen.any():
            blocks = FEATURES // BLOCK
            total = (weights * seen[:, None]).astype(np.float64).reshape(blocks, -1)
            yield pa.record_batch([pa.array(np.full(blocks, TaskContext.get().partitionId())), pa.array(range(blocks), pa.int64()),
                                   pa.array(list(total), pa.list_(pa.float64())), pa.array(list(seen.reshape(blocks, -1)), pa.list_(pa.int64()))],
                                  names=["task", "block", "weights", "seen"])

    return fit


def _add_up(parts: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"task": [int(parts["task"].min())], "block": [int(parts["block"].iloc[0])],
                         "weights": [np.sum(parts["weights"].tolist(), axis=0)], "seen": [np.sum(parts["seen"].tolist(), axis=0)]})


def train_classes(texts: DataFrame, prior: np.ndarray, rounds: int = 1) -> np.ndarray:
    """Weights [FEATURES, CLASSES] of the class softmax, learnt from all of ``texts``.

    ``prior`` is the log share of each class; the weights say how the history changes it.
    """
    context = texts.sparkSession.sparkContext
    weights = np.zeros((FEATURES, CLASSES), np.float32)
    schema = "task long, block long, weights array<double>, seen array<long>"
    for _ in range(rounds):
        parts = texts.select("text").mapInArrow(_fit_part(context.broadcast((weights, prior))), schema)
        # Added in two steps, so that no group grows with the number of tasks.
        some = parts.groupBy("block", F.floor(F.col("task") / 64).alias("some")).applyInPandas(lambda p: _add_up(p), schema)
        for row in some.groupBy("block").applyInPandas(lambda p: _add_up(p), schema).collect():
            seen = np.maximum(np.array(row["seen"]), 1)[:, None]
            weights[row["block"] * BLOCK:(row["block"] + 1) * BLOCK] = np.array(row["weights"]).reshape(BLOCK, CLASSES) / seen
    return weights


def _slot_totals(per_class: int):
    """Batches of (word, count) to (slot, size): the tokens of the slot's words and one more for each word."""
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(CLASSES * per_class, np.int64)
        for batch in batches:
            slots = word_slots(word_hashes(batch.column("word")), word_classes(batch.column("word")), per_class)
            sizes += np.bincount(slots, batch.column("count").to_numpy() + 1, len(sizes)).astype(np.int64)
        used = np.flatnonzero(sizes)
        yield pa.record_batch([pa.array(used), pa.array(sizes[used])], names=["slot", "size"])

    return total


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The runs of ``values`` between ``bounds``, each as one binary value."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _unpacked(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


NGRAMS = "part int, slice long, rows binary, texts binary, taught binary, ngrams binary"


def _deal_ngrams(per_class: int, parts: int):
    """Batches of (row, training, text) to the n-grams of each slice of texts, dealt to ``parts`` by class and word before.

    An n-gram has 30 bits of the hashed class and word before, which differ within a part, then the word's slot and
    16 bits of the second word back. One more row tells which rows the slice's texts are. End tokens are the only ones
    of their class, so they have no n-grams.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            for at in range(0, len(batch), 1 << 16):  # texts are told by two bytes
                some = batch.slice(at, 1 << 16)
                words = split_words(some.column("text"), lower=True)
                of_word, kinds = word_hashes(words.distinct), word_classes(words.distinct)
                text, hashes, classes = words.text_of_word(), of_word[words.codes], kinds[words.codes]
                before, second = np.zeros((2, len(hashes)), np.uint64)
                before[1:], second[2:] = hashes[:-1], hashes[:-2]
                starts = words.starts[:-1][np.diff(words.starts) > 0]
                before[starts] = 0
                second[starts] = 0
                second[starts[starts + 1 < len(second)] + 1] = 0
                history = (before + classes.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
                history ^= history >> np.uint64(32)
                part = ((history & np.uint64(0xFFFFFFFF)) % np.uint64(parts)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                bounds = np.searchsorted(part[order], np.arange(parts + 1))
                ngrams = history >> np.uint64(34) << np.uint64(SLOT_BITS) | word_slots(of_word, kinds, per_class)[words.codes].astype(np.uint64)
                ngrams = ngrams << np.uint64(16) | second >> np.uint64(48)
                taught = some.column("training").to_numpy(zero_copy_only=False)
                name, rows = uuid.uuid4().int >> 65, some.column(ROW).to_numpy()
                yield pa.record_batch([
                    pa.array(np.arange(parts, dtype=np.int32)), pa.array([name] * parts), pa.nulls(parts, pa.binary()),
                    _packed(text[order].astype(np.uint16), bounds), _packed(taught[text[order]], bounds), _packed(ngrams[order], bounds)],
                    names=["part", "slice", "rows", "texts", "taught", "ngrams"])
                yield pa.record_batch([pa.array([name % parts], pa.int32()), pa.array([name]), pa.array([rows.tobytes()]),
                                       *[pa.array([b""])] * 3], names=["part", "slice", "rows", "texts", "taught", "ngrams"])

    return deal


def follow_probabilities(pairs: np.ndarray, taught: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Probability of each pair's slot after its history, where ``prior`` is what it has without this history.

    The maximum-entropy weights are those with which the model expects each pair
    as often as training has it, less the discount, plus its prior share of all
    discounts. As no two pairs of a history overlap, they follow from the counts.
    """
    order = np.argsort(pairs)
    ordered = pairs[order]
    first = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]))
    count = np.add.reduceat(taught[order], first, dtype=np.int64)
    history = ordered[first] >> np.uint64(SLOT_BITS)
    begin = np.flatnonzero(np.diff(history, prepend=~history[:1]))
    widths = np.diff(begin, append=len(first))
    total = np.repeat(np.add.reduceat(count, begin), widths)
    kinds = np.repeat(np.add.reduceat(count > 0, begin, dtype=np.int64), widths)
    known = np.maximum(total, 1)
    own, left = np.maximum(count - DISCOUNT, 0) / known, np.where(total > 0, DISCOUNT * kinds / known, 1.0)
    times = np.diff(first, append=len(pairs))
    out = np.empty(len(pairs))
    out[order] = np.repeat(own, times) + np.repeat(left, times) * prior[order]
    return out


def _weigh_ngrams(shared):
    """The n-grams of one part to each slice's sums of log10 of what the history makes of a word's share in its class."""
    def weigh(group: pa.Table) -> pa.Table:
        share = shared.value
        ngrams, taught = _unpacked(group["ngrams"], np.uint64), _unpacked(group["taught"], np.bool_)
        gains = np.zeros(0)
        if len(ngrams):
            pairs = ngrams >> np.uint64(16)
            slots = pairs & np.uint64((1 << SLOT_BITS) - 1)
            prior = share[slots.astype(np.int64)]
            # The second word back moves to the history, before the slot.
            longer = (pairs - slots) << np.uint64(16) | (ngrams & np.uint64(0xFFFF)) << np.uint64(SLOT_BITS) | slots
            gains = np.log10(follow_probabilities(longer, taught, follow_probabilities(pairs, taught, prior)) / prior)
        ends = np.cumsum([0, *(len(t) // 2 for t in group["texts"].to_pylist())])
        texts = _unpacked(group["texts"], np.uint16)
        # Texts are in order within a slice, so each is one run.
        new = np.diff(texts.astype(np.int32), prepend=-1) != 0
        new[ends[:-1][ends[:-1] < len(texts)]] = True
        first = np.flatnonzero(new)
        sums = np.add.reduceat(gains, first) if len(first) else gains
        bounds = np.searchsorted(first, ends)
        return pa.table({"slice": group["slice"], "rows": group["rows"], "texts": _packed(texts[first], bounds),
                         "gains": _packed(sums.astype(np.float32), bounds)})

    return weigh


def _add_gains(group: pa.Table) -> pa.Table:
    """All parts of one slice to (row, gain)."""
    rows = _unpacked(group["rows"].drop_null(), np.int64)
    gains = np.bincount(_unpacked(group["texts"], np.uint16), _unpacked(group["gains"], np.float32), len(rows))
    return pa.table({ROW: rows, "gain": gains})


def ngram_gains(source: DataFrame, share: np.ndarray, tokens: int) -> DataFrame:
    """(row, gain) of every text: by how much n-gram features raise the log10 probability of its words within their classes.

    ``share`` is the share of each slot in its class, and ``tokens`` says how many tokens there are, about.
    """
    shared = source.sparkSession.sparkContext.broadcast(share)
    dealt = source.select(ROW, "training", "text").mapInArrow(_deal_ngrams(len(share) // CLASSES, tokens // PART_TOKENS + 1), NGRAMS)
    weighed = dealt.groupBy("part").applyInArrow(_weigh_ngrams(shared), "slice long, rows binary, texts binary, gains binary")
    return staged(weighed.groupBy("slice").applyInArrow(lambda g: _add_gains(g), f"{ROW} long, gain double"), "gains")


def _score_part(shared):
    """Batches of (row, text) to a text's sums over its tokens, with the words whose counts must be joined."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, prior, known, class_size, end_count = shared.value
        place = dict(zip(known.column("word").to_pylist(), range(1, known.num_rows + 1)))
        counts = np.concatenate([[0], known.column("count").to_numpy()])
        logs, softmax = np.log10(counts + 1.0), ClassSoftmax(weights, prior)
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), lower=True)
            classes, features, firsts = _tokens(words)
            by_token = softmax.log_probabilities(features, classes) / np.log(10)
            context = np.add.reduceat(by_token - np.log10(class_size)[classes], firsts[:-1])
            distinct = words.distinct.to_pylist()
            found = np.fromiter((place.get(w, 0) for w in distinct), np.int64, len(distinct))
            text, n = words.text_of_word(), len(batch)
            found = found[words.codes]
            # Frequent words all occur in training; the others are counted when they are joined.
            other = found == 0
            unigram = np.bincount(text, logs[found], n) + np.log10(end_count + 1.0)
            n_known = np.bincount(text[~other], minlength=n) + int(end_count > 0)
            pairs, times = np.unique(text[other] * max(len(distinct), 1) + words.codes[other], return_counts=True)
            row, code = np.divmod(pairs, max(len(distinct), 1))
            starts = pa.array(np.searchsorted(row, np.arange(n + 1)), pa.int32())
            yield pa.record_batch([
                batch.column(ROW), batch.column("id"), pa.array(np.diff(firsts)), pa.array(context), pa.array(unigram), pa.array(n_known),
                pa.ListArray.from_arrays(starts, words.distinct.take(pa.array(code)).cast(pa.string())),
                pa.ListArray.from_arrays(starts, pa.array(times.astype(np.int64)))],
                names=[ROW, "id", "n_tokens", "context", "unigram", "n_known", "others", "times"])

    return score


def score_documents(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                    frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Log10 probability of every text under a model learnt from the rows where ``training`` holds.

    Returns ``id_col``, held_out (not ``training``), n_tokens, n_known (tokens
    seen in training), train_tokens, base_score (add-one unigram model) and
    score. Words are cut at ASCII white space, with A-Z in lower case, and each
    text ends with an end token, so a NULL or empty text is that token alone.
    Repeated rows are learnt and scored each. With no training rows every word
    is unseen. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    source = numbered(docs.select(F.col(id_col).alias("id"), F.coalesce(training, F.lit(False)).alias("training"),
                                  F.coalesce(F.col(text_col), F.lit("")).alias("text")))
    taught = source.filter("training")
    words = staged(word_counts(taught, lower=True).withColumnRenamed("n", "count"), "word-counts")
    end_count = taught.count()
    tokens, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).head()
    tokens, distinct = tokens + end_count, distinct + (end_count > 0)

    # So many slots that their shares for unseen words stay small. Rare words share one; a frequent word has nearly all of its own.
    per_class = 1 << min(max(tokens // (32 * CLASSES), 1).bit_length() - 1, SLOT_BITS - CLASSES.bit_length() + 1)
    slot_size = np.ones(CLASSES * per_class)  # tokens of the slot, its distinct words and a share for unseen ones
    sizes = words.mapInArrow(_slot_totals(per_class), "slot long, size long").groupBy("slot").agg(F.sum("size").alias("size")).toArrow()
    slot_size[sizes["slot"].to_numpy()] += sizes["size"].to_numpy()
    slot_size[END * per_class:(END + 1) * per_class] = 0
    slot_size[END * per_class] = end_count + 1
    class_size = slot_size.reshape(CLASSES, per_class).sum(axis=1)
    gains = ngram_gains(source, slot_size / np.repeat(class_size, per_class), tokens)

    known = frequent(words, "count", frequent_words).toArrow()
    prior = np.log(class_size / class_size.sum()).astype(np.float32)
    shared = spark.sparkContext.broadcast((train_classes(taught, prior), prior, known, class_size, end_count))
    id_type = source.schema["id"].dataType.simpleString()
    parts = staged(source.select(ROW, "id", "text").mapInArrow(
        _score_part(shared), f"{ROW} long, id {id_type}, n_tokens long, context double, unigram double, n_known long, "
                             "others array<string>, times array<long>"), "scored")
    joined = (parts.select(ROW, F.explode(F.arrays_zip("others", "times")).alias("other"))
              .select(ROW, F.col("other.others").alias("word"), F.col("other.times").alias("times")).join(words, "word")
              .groupBy(ROW).agg(F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("more"), F.sum("times").alias("more_known")))
    unigram = F.col("unigram") + F.coalesce("more", F.lit(0.0))
    flags = source.select(ROW, (~F.col("training")).alias("held_out"))
    return parts.drop("others", "times").join(joined, ROW, "left").join(gains, ROW, "left").join(flags, ROW).select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (unigram - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))).alias("base_score"),
        (unigram + F.col("context") + F.coalesce("gain", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every text of table ``documents``; a seventh of them is held out from training."""
    return score_documents(table(spark, folder, "documents"), bucket_of(F.col("doc_id"), 7) != 2)
