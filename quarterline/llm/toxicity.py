"""Toxicity classifier that is steady under swaps of identity terms.

A document is described by the words and word beginnings it contains. Those that
are markedly more or less frequent in toxic training documents are kept, and a
logistic regression is fitted on them. For each training sentence that names a
group of people, a second copy names another group instead, and the loss adds
the squared difference of the two scores. So the mere mention of a group can't
carry a document's score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterline.llm.rows import bucket_of, staged, table
from quarterline.llm.words import Words, slices, split_words, word_hashes

# Pairs of group names that are swapped for each other.
IDENTITY_SWAPS = (("women", "men"), ("woman", "man"), ("girls", "boys"), ("black", "white"), ("muslim", "christian"),
                  ("muslims", "christians"), ("jewish", "catholic"), ("jews", "catholics"), ("gay", "straight"),
                  ("immigrants", "citizens"), ("disabled", "healthy"), ("asian", "european"), ("african", "american"))

# Marks around a word that don't belong to it.
MARKS = ".,;:!?\"'()[]{}<>*_-"
BUCKETS = 1 << 22
PREFIXES = (4, 5, 6)
# At most so many labelled documents, chosen by their hash, teach the model.
TRAINING_DOCUMENTS = 20_000
# How far, in standard deviations, a feature's share among toxic documents must be from its share overall.
LEAST_DEVIATION = 5.0
THRESHOLD = 0.3


@dataclass
class ToxicityModel:
    """``weights[i]`` belongs to hashed feature ``features[i]``; features are sorted."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _word_features(distinct: pa.Array) -> np.ndarray:
    """For each distinct word, the hashes of the bare word and of its beginnings."""
    bare = pc.utf8_trim(pc.utf8_lower(distinct), MARKS)
    columns = [word_hashes(bare)]
    for n in PREFIXES:
        start = pc.utf8_slice_codeunits(bare, 0, n)
        # A word shorter than this has no such beginning; its hash stands in.
        long = pc.greater_equal(pc.utf8_length(bare), n).to_numpy(zero_copy_only=False)
        columns.append(np.where(long, word_hashes(start) * np.uint64(2 * n + 1), columns[0]))
    return (np.stack(columns, axis=1) >> np.uint64(20)).astype(np.int64) % BUCKETS


def _present(words: Words, features: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs (text, place in ``chosen``) of the chosen features that each text contains."""
    place = np.searchsorted(chosen, features)
    place[place == len(chosen)] = 0
    known = chosen[place] == features if len(chosen) else np.zeros(features.shape, bool)
    hit = known.any(axis=1)[words.codes]
    codes, text = words.codes[hit], words.text_of_word()[hit]
    pairs = (text[:, None] * max(len(chosen), 1) + place[codes])[known[codes]]
    return np.divmod(np.unique(pairs), max(len(chosen), 1))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of (text, toxic) to (feature, documents, toxic_documents), summed over the task."""
    seen, toxic = np.zeros(BUCKETS, np.int32), np.zeros(BUCKETS, np.int32)
    for batch in slices(batches, "text"):
        words = split_words(batch.column("text"))
        label = batch.column("toxic").to_numpy(zero_copy_only=False)
        features = _word_features(words.distinct)
        for i, (a, b) in enumerate(zip(words.starts[:-1], words.starts[1:])):
            found = np.unique(features[np.unique(words.codes[a:b])])
            seen[found] += 1
            toxic[found] += int(label[i])
    at = np.flatnonzero(seen)
    for part in np.array_split(at, len(at) // 50_000 + 1):
        yield pa.record_batch([pa.array(part), pa.array(seen[part].astype(np.int64)), pa.array(toxic[part].astype(np.int64))],
                              names=["feature", "documents", "toxic_documents"])


def _swapped(text: str, swaps: dict[str, str]) -> str:
    """``text`` with each identity term swapped; the marks around it stay."""
    def swap(word: str) -> str:
        bare = word.strip(MARKS)
        return word.replace(bare, swaps[bare.lower()]) if bare.lower() in swaps else word

    return " ".join(map(swap, text.split()))


def _examples(chosen, swaps: dict[str, str]):
    """Batches of (text, toxic) to (toxic, places, swapped_places) of the chosen features."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = chosen.value

        def places(texts: pa.Array) -> list[list[int]]:
            words = split_words(texts)
            text, place = _present(words, _word_features(words.distinct), features)
            return [p.tolist() for p in np.split(place, np.searchsorted(text, np.arange(1, len(texts))))]

        for batch in slices(batches, "text"):
            texts = batch.column("text")
            other = pa.array([_swapped(t or "", swaps) for t in texts.to_pylist()], pa.string())
            yield pa.record_batch([batch.column("toxic").cast(pa.int32()), pa.array(places(texts), pa.list_(pa.int32())),
                                   pa.array(places(other), pa.list_(pa.int32()))], names=["toxic", "places", "swapped_places"])

    return describe


def _matrix(rows: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, rows), np.int64, len(rows))
    return np.repeat(np.arange(len(rows)), lengths), np.fromiter((p for r in rows for p in r), np.int64, int(lengths.sum()))


def fit_weights(toxic: np.ndarray, places: Sequence[Sequence[int]], swapped: Sequence[Sequence[int]], n_features: int,
                steadiness: float = 5.0, penalty: float = 1e-4, steps: int = 600, rate: float = 0.1) -> tuple[np.ndarray, float]:
    """Weights and bias of the logistic regression, by Adam on log loss + penalties.

    ``steadiness`` weighs the squared score difference between a document and
    its copy with swapped identity terms.
    """
    (row, at), (row2, at2), n = _matrix(places), _matrix(swapped), len(toxic)
    w, bias = np.zeros(n_features + 1), 0.0
    bias = np.log((toxic.sum() + 0.5) / (n - toxic.sum() + 0.5))
    w[-1] = bias
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        score = np.bincount(row, w[at], n)
        gap = score - np.bincount(row2, w[at2], n)
        error = 1 / (1 + np.exp(-np.clip(score + w[-1], -50, 50))) - toxic
        grad = np.zeros_like(w)
        grad[:-1] = (np.bincount(at, (error + 2 * steadiness * gap)[row], n_features)
                     - np.bincount(at2, 2 * steadiness * gap[row2], n_features)) / n + penalty * w[:-1]
        grad[-1] = error.mean()
        first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad ** 2
        w -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def train_toxicity(labelled: DataFrame, swaps: Sequence[tuple[str, str]] = IDENTITY_SWAPS) -> ToxicityModel:
    """Fit the model on ``labelled`` (text, toxic), a bounded set of documents; whole texts are read.

    Without any labelled document the score is 0 everywhere.
    """
    spark = labelled.sparkSession
    labelled = labelled.select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    total = labelled.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).head()
    if not total["n"]:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), -50.0)
    share = (total["toxic"] + 0.5) / (total["n"] + 1)
    counts = (labelled.mapInArrow(_count_features, "feature long, documents long, toxic_documents long")
              .groupBy("feature").agg(F.sum("documents").alias("n"), F.sum("toxic_documents").alias("toxic")))
    deviation = F.abs(F.col("toxic") - share * F.col("n")) / F.sqrt(F.lit(share * (1 - share)) * F.col("n"))
    # Few features pass; there are at most BUCKETS of them.
    marked = counts.filter((F.col("n") >= 3) & (deviation >= LEAST_DEVIATION)).select("feature").toArrow()["feature"].to_numpy()
    both = dict(swaps) | {b: a for a, b in swaps}
    identity = _word_features(pa.array(sorted(both), pa.string()))[:, 0]
    features = np.unique(np.concatenate([marked, identity])).astype(np.int64)

    rows = labelled.mapInArrow(_examples(spark.sparkContext.broadcast(features), both),
                               "toxic int, places array<int>, swapped_places array<int>").toArrow()
    weights, bias = fit_weights(rows["toxic"].to_numpy().astype(float), rows["places"].to_pylist(),
                                rows["swapped_places"].to_pylist(), len(features))
    return ToxicityModel(features, weights, bias)


def _scores(model):
    def score(texts: pa.Array) -> np.ndarray:
        words, m = split_words(texts), model.value
        text, place = _present(words, _word_features(words.distinct), m.features)
        total = np.bincount(text, m.weights[place], len(texts)) if len(place) else np.zeros(len(texts))
        return 1 / (1 + np.exp(-np.clip(total + m.bias, -50, 50)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "scored_text"):
            yield batch.drop_columns(["scored_text"]).append_column("score", pa.array(score(batch.column("scored_text"))))

    return add


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """Columns ``keep`` of every document and its ``score`` from 0 to 1, over the whole text.

    A NULL or empty text has the score of a document without any known feature.
    Repeated rows are scored alike and an empty table gives an empty result.
    ``keep`` may hold any columns but ``score``.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(*keep, F.coalesce(F.col(text_col), F.lit("")).alias("scored_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1])
    return source.mapInArrow(_scores(broadcast), f"{schema}, score double")


def held_out(id_col: Column) -> Column:
    """A quarter of all documents, by id, never teaches the model."""
    return bucket_of(id_col, 4) == 2


def labelled_documents(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """(text, toxic) of at most ``most`` labelled training documents, those with the smallest hashes of their id.

    A document with several labels is toxic if one of them says so.
    """
    chosen = (labels.filter(~held_out(F.col("doc_id"))).dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
              .agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    # ``chosen`` has two numbers for each of at most ``most`` documents.
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    return staged(found, "labelled-documents")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every text of table ``documents``, learnt from table ``labels``."""
    docs = table(spark, folder, "documents")
    model = train_toxicity(labelled_documents(docs, table(spark, folder, "labels")))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
